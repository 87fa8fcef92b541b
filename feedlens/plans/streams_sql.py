"""DuckDB reference SQL for the final results of the exact jobs in :mod:`feedlens.plans.streams`."""

from feedlens.plans.common_sql import (
    ACCOUNTS,
    FOLLOW_LOG,
    LIVE_POSTS,
    MESSAGE_WINDOWS,
    TIMED_POSTS,
    WINDOWS,
    log,
    build_tags_cte,
)
from feedlens.plans.posts_sql import STAMP_POSTS
from feedlens.plans.trends_sql import TOP_HASHTAGS, TREND_REPORT

_EDGE_STATES = f"""{ACCOUNTS}, {FOLLOW_LOG},
latest AS (
    SELECT * FROM requests QUALIFY seq = max(seq) OVER (PARTITION BY follower, followee)
), pairs AS (
    SELECT follower, followee, seq AS last_seq, coalesce(op = 'follow', true) AS present
    FROM follows FULL JOIN latest USING (follower, followee)
)"""

READ_POST_STREAM = f"WITH {log('post_messages', 'messages')} SELECT * FROM messages"

RUN_STREAM = f"WITH {MESSAGE_WINDOWS} SELECT msg_offset, ts, tag FROM tags"

TRENDING_STREAM = TOP_HASHTAGS

WRITE_LATEST_TRENDS = f"""
WITH {log("post_messages", "messages")},
shown AS (
    SELECT date_trunc('minute', max(ts)) + INTERVAL 1 MINUTE AS window_end
    FROM messages WHERE epoch(ts) <= epoch(now())
)
SELECT coalesce(report, chr(10) || 'Top 10 hashtags:' || chr(10)) || chr(10) AS report
FROM shown LEFT JOIN ({TREND_REPORT}) USING (window_end)
"""

PRINT_TRENDS = TREND_REPORT

TRENDING_STREAM_ON_TIME = f"""
WITH {MESSAGE_WINDOWS},
clock AS (
    SELECT msg_offset, max(ts) OVER (
        ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM messages
)
SELECT window_end, tag, count(*) AS cnt,
    row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, tag) AS rnk
FROM windowed JOIN clock USING (msg_offset)
WHERE seen IS NULL OR seen < window_end + INTERVAL 2 MINUTE
GROUP BY window_end, tag QUALIFY rnk <= 10
"""

STREAM_BURST_ALERTS = f"""
WITH {MESSAGE_WINDOWS},
slots AS (SELECT window_end AS slot_end, tag, cnt FROM counts WHERE minute(window_end) % 10 = 0)
SELECT *, (sum(cnt) OVER (PARTITION BY tag ORDER BY slot_end
    RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND CURRENT ROW) - cnt)::BIGINT AS prior_cnt
FROM slots QUALIFY cnt >= 5 AND 2 * cnt > prior_cnt
"""

INGEST_POSTS = f"SELECT * EXCLUDE (created_ts) FROM ({STAMP_POSTS})"

POSTS_TO_TRENDS = f"""
WITH {LIVE_POSTS}, {build_tags_cte("live")}, {WINDOWS} SELECT * FROM ranks WHERE rnk <= 10
"""

STREAM_TIMELINE_FANOUT = f"""
WITH {ACCOUNTS}, {LIVE_POSTS}
SELECT follower AS viewer, draft_id, username, ts FROM live JOIN follows ON followee = username
"""

STREAM_RECENT_POSTS = f"""
WITH {LIVE_POSTS}
SELECT username, row_number() OVER (PARTITION BY username ORDER BY ts DESC, draft_id DESC) AS rnk,
    draft_id, ts, text
FROM live QUALIFY rnk <= 10
"""

STREAM_FOLLOWS = (
    f"WITH {_EDGE_STATES} SELECT follower, followee, last_seq FROM pairs WHERE present"
)

STREAM_FOLLOWER_COUNTS = f"""
WITH {_EDGE_STATES},
names AS (SELECT follower AS username FROM pairs UNION SELECT followee FROM pairs)
SELECT username,
    (SELECT count(*) FROM pairs WHERE present AND followee = username) AS follower_count,
    (SELECT count(*) FROM pairs WHERE present AND follower = username) AS following_count
FROM names
"""

LIVE_FEEDS = f"""
WITH {_EDGE_STATES}, {LIVE_POSTS}, {TIMED_POSTS},
written AS (
    SELECT 'stored' AS origin, post_id, username, created_ts, text FROM timed
    UNION ALL SELECT 'live', draft_id, username, date_trunc('second', ts), text FROM live
), shown AS (
    SELECT follower AS owner_name, 'home' AS page, written.*
    FROM pairs JOIN written ON present AND followee = username
    UNION ALL SELECT username, 'profile', * FROM written
)
SELECT owner_name, page,
    row_number() OVER (PARTITION BY owner_name, page
        ORDER BY created_ts DESC NULLS LAST, post_id DESC, origin) AS rnk,
    origin, post_id, username, created_ts, text
FROM shown WHERE owner_name IN (SELECT username FROM accounts) QUALIFY page = 'home' OR rnk <= 10
"""

STREAM_VIEWER_SESSIONS = f"""
WITH {log("page_requests", "asked")},
pauses AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY viewer ORDER BY ts) + INTERVAL 30 MINUTE AS is_start
    FROM asked WHERE viewer IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY viewer ORDER BY ts) AS visit FROM pauses
)
SELECT viewer, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS request_count,
    count(*) FILTER (route = 'home') AS home_count,
    count(*) FILTER (route = 'profile') AS profile_count
FROM numbered GROUP BY viewer, visit
"""

STREAM_PROFILE_FOLLOWS = f"""
WITH {log("page_requests", "asked")}, {FOLLOW_LOG}
SELECT request_id, viewer, owner_name, seq AS follow_seq, requests.ts AS follow_ts
FROM asked LEFT JOIN requests ON op = 'follow' AND follower = viewer AND followee = owner_name
    AND requests.ts BETWEEN asked.ts AND asked.ts + INTERVAL 10 MINUTE
WHERE route = 'profile' AND viewer IS NOT NULL AND owner_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requests.ts, seq) = 1
"""
