"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`feedlens.plans.hashtags`."""

from feedlens.plans.common_sql import (
    ACCOUNTS,
    NEWEST_FIRST,
    DISPLAY_TIME_EXPR,
    TIMED_POSTS,
    build_tags_cte,
)

HASHTAG_ROLLUP = f"""
WITH {TIMED_POSTS}, {build_tags_cte("timed")}
SELECT grain, date_trunc(grain, created_ts)::TIMESTAMP AS period_start, tag, count(*) AS cnt,
    count(DISTINCT post_id) AS post_count, count(DISTINCT username) AS authors
FROM tags, unnest(['hour', 'day', 'week']) AS grains(grain)
WHERE created_ts IS NOT NULL GROUP BY ALL
"""

HASHTAG_PAIRS = f"""
WITH {build_tags_cte("posts")},
held AS (
    SELECT post_id, tag, count(*) OVER (PARTITION BY tag) AS n
    FROM (SELECT DISTINCT post_id, tag FROM tags)
), pairs AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS both_posts, a.n AS a_posts, b.n AS b_posts
    FROM held a JOIN held b ON a.post_id = b.post_id AND a.tag < b.tag GROUP BY ALL
)
SELECT *, both_posts * (SELECT count(DISTINCT post_id) FROM tags) / (a_posts * b_posts) AS lift
FROM pairs WHERE both_posts >= 3
"""

HASHTAG_PAGES = f"""
WITH {TIMED_POSTS}, {build_tags_cte("timed")}
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY {NEWEST_FIRST}) AS rnk,
    post_id, username, {DISPLAY_TIME_EXPR} AS display_time, text
FROM (SELECT DISTINCT * FROM tags) QUALIFY rnk <= 10
"""

HASHTAG_REACH = f"""
WITH {ACCOUNTS}, {build_tags_cte("posts")}
SELECT tag, count(DISTINCT post_id) AS post_count, count(follower) AS impressions,
    count(DISTINCT follower) AS reach
FROM (SELECT DISTINCT * FROM tags) LEFT JOIN follows ON followee = username GROUP BY tag
"""

PERSONAL_TRENDS = f"""
WITH {ACCOUNTS}, {build_tags_cte("posts")}
SELECT follower AS viewer, tag, count(*) AS cnt, count(DISTINCT username) AS authors,
    row_number() OVER (PARTITION BY follower ORDER BY cnt DESC, tag) AS rnk
FROM tags JOIN follows ON followee = username GROUP BY follower, tag QUALIFY rnk <= 10
"""

MENTION_COUNTS = f"""
WITH {ACCOUNTS},
pieces AS (SELECT post_id, username, unnest(string_split(text, ' ')) AS piece FROM posts)
SELECT p.username, a.username AS mentioned, count(*) AS cnt,
    count(DISTINCT post_id) AS post_count, follower IS NOT NULL AS is_following
FROM pieces p JOIN account a ON piece = '@' || a.username
LEFT JOIN follows ON follower = p.username AND followee = a.username
WHERE p.username IS NOT NULL GROUP BY ALL
"""
