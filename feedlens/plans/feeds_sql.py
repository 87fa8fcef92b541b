"""DuckDB reference SQL for the queries in :mod:`feedlens.plans.feeds`."""

from feedlens.plans.common_sql import (
    ACCOUNTS,
    FOLLOW_LOG,
    LIVE_POSTS,
    NEWEST_FIRST,
    DISPLAY_TIME_EXPR,
    TIMED_POSTS,
    log,
)

_BY_AUTHOR = f"""{TIMED_POSTS},
by_author AS (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY {NEWEST_FIRST}) AS time_rnk
    FROM timed WHERE username IS NOT NULL
)"""

_TIMELINES = f"""{ACCOUNTS}, {TIMED_POSTS},
timelines AS (
    SELECT follower AS viewer, timed.*,
        row_number() OVER (PARTITION BY follower ORDER BY {NEWEST_FIRST}) AS rnk
    FROM follows JOIN timed ON username = followee
)"""

_HOME_REQUESTS = f"""{ACCOUNTS}, {LIVE_POSTS}, {log("page_requests", "asked")},
home AS (SELECT * FROM asked WHERE route = 'home' AND viewer IN (SELECT username FROM account))"""

FEED_ROWS = f"""
WITH {TIMED_POSTS} SELECT post_id, username, {DISPLAY_TIME_EXPR} AS display_time, text FROM timed
"""

RECENT_POSTS = f"""
WITH {_BY_AUTHOR}
SELECT username, time_rnk AS rnk, post_id, created_ts, text FROM by_author WHERE time_rnk <= 10
"""

RECENT_POSTS_TEXT_ORDER = f"""
WITH {_BY_AUTHOR}
SELECT username,
    row_number() OVER (PARTITION BY username ORDER BY created_at DESC NULLS LAST, post_id DESC) rnk,
    post_id, created_at, time_rnk
FROM by_author QUALIFY rnk <= 10
"""

FOLLOWED_POSTS = f"WITH {_TIMELINES} SELECT viewer, post_id, username FROM timelines"

ORDER_FEED = f"WITH {_TIMELINES} SELECT viewer, rnk, post_id, created_ts FROM timelines"

HOME_TIMELINE = f"""
WITH {_TIMELINES}
SELECT viewer, account.name AS viewer_name, rnk, post_id, timelines.username,
    {DISPLAY_TIME_EXPR} AS display_time, text
FROM timelines JOIN account ON account.username = viewer
WHERE viewer IN (SELECT viewer FROM page_requests WHERE route = 'home')
"""

PROFILE_VIEW = f"""
WITH {ACCOUNTS}, {_BY_AUTHOR},
visits AS (
    SELECT DISTINCT viewer, owner_name FROM page_requests
    WHERE route = 'profile' AND viewer IS NOT NULL
)
SELECT viewer, owner_name, account.name AS fullname, follower IS NOT NULL AS is_following,
    CASE WHEN viewer = owner_name THEN 'none' WHEN is_following THEN 'unfollow'
         ELSE 'follow' END AS action,
    coalesce(time_rnk, 0) AS rnk, post_id,
    CASE WHEN post_id IS NOT NULL THEN {DISPLAY_TIME_EXPR} END AS display_time, text
FROM visits JOIN account ON account.username = owner_name
LEFT JOIN follows ON follower = viewer AND followee = owner_name
LEFT JOIN (SELECT * FROM by_author WHERE time_rnk <= 10) shown ON shown.username = owner_name
"""

POSTS_WITH_PROFILE = f"""
WITH {ACCOUNTS}
SELECT username, account.name AS fullname, post_id, posts.name AS posted_name, text,
    coalesce(posts.name <> account.name, posts.name IS NOT NULL) AS name_changed
FROM account LEFT JOIN posts USING (username)
"""

TIMELINE_FIRST_PAGE = f"""
WITH {_TIMELINES}
SELECT viewer, rnk, post_id, username, created_ts, text FROM timelines WHERE rnk <= 10
"""

TIMELINE_SIZES = f"""
WITH {ACCOUNTS},
shares AS (
    SELECT follower, followee, count(*) AS n FROM follows JOIN posts ON username = followee
    GROUP BY ALL
)
SELECT username, coalesce(sum(n), 0)::BIGINT AS timeline_posts,
    first(followee ORDER BY n DESC, followee) AS largest_author,
    coalesce(max(n), 0) AS largest_author_posts,
    (SELECT count(*) FROM posts WHERE posts.username = account.username)
        * (SELECT count(*) FROM follows WHERE follows.followee = account.username) AS deliveries
FROM account LEFT JOIN shares ON follower = username GROUP BY username
"""

TIMELINE_AT_REQUEST = f"""
WITH {_HOME_REQUESTS}, {FOLLOW_LOG},
known AS (
    SELECT request_id, followee, NULL AS seq, 'follow' AS op
    FROM home JOIN follows ON follower = viewer
    UNION ALL
    SELECT request_id, followee, seq, op
    FROM home JOIN requests ON follower = viewer AND requests.ts < home.ts
), followed AS (
    SELECT request_id, followee FROM known GROUP BY ALL
    HAVING first(op ORDER BY seq DESC NULLS LAST) = 'follow'
)
SELECT request_id, viewer,
    row_number() OVER (PARTITION BY request_id ORDER BY live.ts DESC, draft_id DESC) AS rnk,
    draft_id, username
FROM home JOIN followed USING (request_id) JOIN live ON username = followee AND live.ts < home.ts
QUALIFY rnk <= 10
"""

UNREAD_COUNTS = f"""
WITH {_HOME_REQUESTS},
spans AS (
    SELECT *, lag(ts) OVER (PARTITION BY viewer ORDER BY ts, request_id) AS previous_ts FROM home
), news AS (
    SELECT request_id, count(*) AS n
    FROM spans JOIN follows ON follower = viewer JOIN live ON username = followee
    WHERE live.ts < spans.ts AND (previous_ts IS NULL OR live.ts >= previous_ts) GROUP BY ALL
)
SELECT request_id, viewer, previous_ts, coalesce(n, 0) AS unread
FROM spans LEFT JOIN news USING (request_id)
"""
