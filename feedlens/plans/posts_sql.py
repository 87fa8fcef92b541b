"""DuckDB reference SQL for the queries in :mod:`feedlens.plans.posts`."""

from feedlens.plans.common_sql import (
    ACCOUNTS,
    LIVE_POSTS,
    DISPLAY_TIME_EXPR,
    STORED_TIME_FORMAT,
    TIMED_POSTS,
)

PARSE_CREATED_AT = f"""
WITH {TIMED_POSTS}
SELECT post_id, created_ts, strftime(created_ts, {STORED_TIME_FORMAT}) AS stored_time,
    {DISPLAY_TIME_EXPR} AS display_time
FROM timed
"""

DISPLAY_TIME = f"""
WITH {TIMED_POSTS} SELECT post_id, created_at, {DISPLAY_TIME_EXPR} AS display_time FROM timed
"""

FORMAT_CREATED_AT = f"""
WITH {LIVE_POSTS} SELECT draft_id, ts, strftime(ts, {STORED_TIME_FORMAT}) AS created_at FROM drafts
"""

CHECK_POST_LENGTH = r"""
WITH measured AS (
    SELECT post_id,
        coalesce(length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '..', 'g')), 0) AS units
    FROM posts
)
SELECT post_id, 140 - units AS chars_left, units BETWEEN 1 AND 140 AS is_valid FROM measured
"""

POSTS_BY_AUTHOR = """
SELECT * FROM posts WHERE username IN (SELECT owner_name FROM page_requests WHERE route = 'profile')
"""

STAMP_POSTS = f"""
WITH {ACCOUNTS}, {LIVE_POSTS}
SELECT draft_id AS post_id, username, name, text, strftime(ts, {STORED_TIME_FORMAT}) AS created_at,
    ts AS created_ts, ts::DATE AS created_date
FROM live JOIN account USING (username)
"""

PUBLISH_POSTS = """
SELECT post_id, 'tweets' AS topic, 0 AS msg_partition, NULL::BLOB AS msg_key,
    encode(text) AS msg_value
FROM posts
"""
