"""DuckDB reference SQL for the queries in :mod:`feedlens.plans.follows`."""

from feedlens.plans.common_sql import ACCOUNTS, FOLLOW_LOG

_EDGES_BY_SIDE = f"""{ACCOUNTS},
claimed AS (
    SELECT DISTINCT follower, username AS followee
    FROM account, unnest(followers) AS entry(follower) WHERE follower IS NOT NULL
), recorded AS (SELECT * FROM follows UNION SELECT * FROM claimed)"""

_OUTCOMES = f"""{_EDGES_BY_SIDE}, {FOLLOW_LOG},
guarded AS (
    SELECT requests.*,
        coalesce(lag(op) OVER (PARTITION BY follower, followee ORDER BY seq) = 'follow',
                 recorded.follower IS NOT NULL)
        AND (follower IN (SELECT username FROM account)
             OR followee IN (SELECT username FROM account)) AS is_recorded
    FROM requests LEFT JOIN recorded USING (follower, followee)
), outcomes AS (
    SELECT *, CASE WHEN op = 'follow' AND is_recorded THEN 'already_following'
                   WHEN op = 'unfollow' AND NOT is_recorded THEN 'already_unfollowed'
                   ELSE 'applied' END AS outcome
    FROM guarded
)"""

_HISTORY = f"""{ACCOUNTS}, {FOLLOW_LOG},
changes AS (
    SELECT * FROM (SELECT * FROM requests UNION ALL BY NAME SELECT *, 'follow' AS op FROM follows)
    QUALIFY op <> lag(op, 1, 'unfollow')
        OVER (PARTITION BY follower, followee ORDER BY seq NULLS FIRST)
), history AS (
    SELECT follower, followee, (row_number() OVER pair + 1) // 2 AS period_no,
        seq AS start_seq, ts AS start_ts,
        lead(seq) OVER pair AS end_seq, lead(ts) OVER pair AS end_ts
    FROM changes WINDOW pair AS (PARTITION BY follower, followee ORDER BY seq NULLS FIRST)
    QUALIFY op = 'follow'
)"""


def _build_follow_list_query(list_col: str, element_col: str) -> str:
    return f"""
WITH {ACCOUNTS}
SELECT username, generate_subscripts({list_col}, 1) - 1 AS pos, unnest({list_col}) AS {element_col}
FROM account WHERE username IN (SELECT owner_name FROM page_requests WHERE route = '{list_col}')
"""


FOLLOWING_LIST = _build_follow_list_query("following", "followee")

FOLLOWERS_LIST = _build_follow_list_query("followers", "follower")

IS_FOLLOWING = f"""
WITH {ACCOUNTS}
SELECT DISTINCT viewer, owner_name, follower IS NOT NULL AS is_following
FROM page_requests LEFT JOIN follows ON follower = viewer AND followee = owner_name
WHERE route = 'profile' AND viewer IS NOT NULL AND owner_name IS NOT NULL
"""

EDGE_STATUS = f"""
WITH {_EDGES_BY_SIDE}
SELECT follower, followee, follows.follower IS NOT NULL AS in_following,
    claimed.follower IS NOT NULL AS in_followers
FROM follows FULL JOIN claimed USING (follower, followee)
"""

USER_DOCUMENTS = f"""
WITH {ACCOUNTS},
inward AS (
    SELECT username,
        list(follower ORDER BY list_position(followers, follower) NULLS LAST, follower) AS names
    FROM account JOIN follows ON followee = username GROUP BY username
), outward AS (
    SELECT username, list(followee ORDER BY list_position(following, followee)) AS names
    FROM account JOIN follows ON follower = username GROUP BY username
)
SELECT username, name, coalesce(inward.names, []) AS followers,
    coalesce(outward.names, []) AS following
FROM account LEFT JOIN inward USING (username) LEFT JOIN outward USING (username)
"""

APPLY_FOLLOW_REQUESTS = f"""
WITH {_OUTCOMES},
applied AS (
    SELECT *, op = 'follow' AND seq = max(seq) OVER (PARTITION BY follower, followee) AS stands
    FROM outcomes WHERE outcome = 'applied'
), inward AS (
    SELECT followee AS username, list(follower) FILTER (op = 'unfollow') AS pulled,
        list(follower ORDER BY seq) FILTER (stands) AS pushed
    FROM applied GROUP BY followee
), outward AS (
    SELECT follower AS username, list(followee) FILTER (op = 'unfollow') AS pulled,
        list(followee ORDER BY seq) FILTER (stands) AS pushed
    FROM applied GROUP BY follower
)
SELECT username, name,
    [x FOR x IN followers IF list_contains(inward.pulled, x) IS NOT TRUE]
        || coalesce(inward.pushed, []) AS followers,
    [x FOR x IN following IF list_contains(outward.pulled, x) IS NOT TRUE]
        || coalesce(outward.pushed, []) AS following
FROM account LEFT JOIN inward USING (username) LEFT JOIN outward USING (username)
"""

FOLLOW_OUTCOMES = f"""
WITH {_OUTCOMES}
SELECT seq, r.follower, r.followee, r.op, coalesce(outcome, 'invalid') AS outcome
FROM all_requests r LEFT JOIN outcomes USING (seq)
"""

ADD_FOLLOWS = f"""
WITH {ACCOUNTS}, {FOLLOW_LOG}
SELECT follower, followee, min(seq) AS seq
FROM requests ANTI JOIN follows USING (follower, followee) WHERE op = 'follow' GROUP BY ALL
UNION ALL SELECT follower, followee, NULL FROM follows
"""

REMOVE_FOLLOWS = f"""
WITH {ACCOUNTS}, {FOLLOW_LOG}
SELECT * FROM follows EXCEPT SELECT follower, followee FROM requests WHERE op = 'unfollow'
"""

REPLAY_FOLLOWS = f"""
WITH {_HISTORY} SELECT follower, followee, start_seq AS seq FROM history WHERE end_seq IS NULL
"""

FOLLOW_HISTORY = f"WITH {_HISTORY} SELECT * FROM history"

FOLLOWER_GROWTH = f"""
WITH {_HISTORY},
daily AS (
    SELECT followee, ts::DATE AS change_day, count(*) FILTER (op = 'follow') AS gained,
        count(*) FILTER (op = 'unfollow') AS lost
    FROM changes WHERE seq IS NOT NULL GROUP BY ALL
)
SELECT *, ((SELECT count(*) FROM follows WHERE follows.followee = daily.followee)
    + sum(gained - lost) OVER (PARTITION BY followee ORDER BY change_day))::BIGINT AS follower_count
FROM daily
"""

FOLLOW_CHURNERS = f"""
WITH {_HISTORY}
SELECT follower, count(*) AS added,
    count(*) FILTER (end_ts <= start_ts + INTERVAL 24 HOUR) AS undone,
    count(DISTINCT followee) FILTER (end_ts <= start_ts + INTERVAL 24 HOUR) AS followees
FROM history WHERE start_seq IS NOT NULL
GROUP BY follower HAVING undone >= 5 AND 2 * undone >= added
"""
