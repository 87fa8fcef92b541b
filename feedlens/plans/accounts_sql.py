"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`feedlens.plans.accounts`."""

from feedlens.plans.common_sql import ACCOUNTS, TIMED_POSTS, log

_JOINED_EXPR = """
    strftime(ts, '%B %-d')
    || CASE WHEN day(ts) BETWEEN 11 AND 13 OR day(ts) % 10 NOT BETWEEN 1 AND 3 THEN 'th'
            ELSE ['st', 'nd', 'rd'][day(ts) % 10] END
    || lower(strftime(ts, ' %Y, %-I:%M:%S %p'))"""

FIND_USERS = f"""
WITH {ACCOUNTS}
SELECT * FROM account
WHERE username IN (SELECT owner_name FROM page_requests WHERE route = 'profile')
"""

FORMAT_JOINED = f"WITH {log('signups', 'wishes')} SELECT seq, ts, {_JOINED_EXPR} AS joined FROM wishes"

_SIGNUP_DECISIONS = f"""
WITH {log("signups", "wishes")}
SELECT seq, username, name,
    CASE WHEN username IS NULL THEN 'invalid'
         WHEN username IN (SELECT username FROM accounts)
              OR seq > min(seq) OVER (PARTITION BY username) THEN 'username-taken'
         ELSE 'created' END AS status,
    ts
FROM wishes
"""

NEW_ACCOUNTS = f"""
SELECT * EXCLUDE (ts), CASE WHEN status = 'created' THEN {_JOINED_EXPR} END AS joined FROM ({_SIGNUP_DECISIONS})
"""

REGISTER_ACCOUNTS = NEW_ACCOUNTS

DANGLING_NAMES = """
WITH pointers AS (
    SELECT unnest(following) AS username, 1 AS kind FROM accounts
    UNION ALL SELECT unnest(followers), 2 FROM accounts
    UNION ALL SELECT username, 3 FROM posts
)
SELECT username, count(*) FILTER (kind = 1) AS following_refs,
    count(*) FILTER (kind = 2) AS followers_refs, count(*) FILTER (kind = 3) AS post_refs
FROM pointers ANTI JOIN accounts USING (username) WHERE username IS NOT NULL GROUP BY username
"""

ACCOUNT_STATS = f"""
WITH {ACCOUNTS}, {TIMED_POSTS}
SELECT a.username,
    (SELECT count(*) FROM edges WHERE followee = a.username) AS follower_count,
    (SELECT count(*) FROM edges WHERE follower = a.username) AS following_count,
    (SELECT count(*) FROM edges e JOIN edges back
        ON back.follower = e.followee AND back.followee = e.follower
     WHERE e.follower = a.username) AS mutual_count,
    count(post_id) AS post_count, min(created_ts) AS first_post_ts, max(created_ts) AS last_post_ts,
    count(DISTINCT created_ts::DATE) AS active_days
FROM account a LEFT JOIN timed ON timed.username = a.username GROUP BY a.username
"""

SIGNUP_COHORTS = rf"""
WITH {ACCOUNTS}, {TIMED_POSTS},
members AS (
    SELECT username, coalesce(strftime(try_strptime(regexp_replace(joined,
        '^([A-Z][a-z]+) \d\d?(?:st|nd|rd|th) (\d{{4}}), \d\d?:\d\d:\d\d [ap]m$', '\1/\2'),
        '%B/%Y'), '%Y-%m'), 'unknown') AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM account
)
SELECT cohort, date_trunc('week', created_ts)::DATE AS week_start, cohort_size,
    count(DISTINCT username) AS active_accounts, count(*) AS post_count,
    active_accounts / cohort_size AS active_share
FROM members JOIN timed USING (username) WHERE created_ts IS NOT NULL GROUP BY 1, 2, 3
"""
