"""DuckDB reference SQL for the queries in :mod:`feedlens.plans.loading`."""

from feedlens.plans.common_sql import ACCOUNTS, TIMED_POSTS, timed

# DuckDB accepts trailing commas, NaN and Infinity in JSON, so reject them outside string literals.
_FIELDS = r"""
lines AS (
    SELECT *, json_valid(line) AND NOT regexp_matches(
        regexp_replace(line, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf') AS is_json,
        is_json AND regexp_matches(line, '^\s*\{') AS is_object
    FROM (SELECT 'accounts' AS source, * FROM account_lines
          UNION ALL SELECT 'posts', * FROM post_lines)
), fields AS (
    SELECT source, line_no, entry.key AS field_name, entry.type AS kind, entry.value AS content
    FROM lines, json_each(CASE WHEN is_object THEN line ELSE '{}' END) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY source, line_no, entry.key)
)"""

CHECKED_LINES = f"""{_FIELDS},
records AS (
    SELECT source, line_no,
        max(content ->> '$') FILTER (field_name = 'username') AS username,
        max(content ->> '$') FILTER (field_name = 'name') AS name,
        max(content ->> '$') FILTER (field_name = 'text') AS text,
        max(content ->> '$') FILTER (field_name = 'created_at') AS created_at,
        coalesce(max(content ->> '$[*]') FILTER (field_name = 'followers'), []) AS followers,
        coalesce(max(content ->> '$[*]') FILTER (field_name = 'following'), []) AS following,
        bool_or(kind <> 'NULL' AND CASE
            WHEN field_name = 'username' OR source || ' ' || field_name
                IN ('accounts name', 'posts text', 'posts created_at') THEN kind <> 'VARCHAR'
            WHEN source = 'accounts' AND field_name IN ('followers', 'following') THEN
                kind <> 'ARRAY' OR NOT list_has_all(['VARCHAR', 'NULL'], json_type(content, '$[*]'))
            ELSE false END) AS has_wrong_type
    FROM fields GROUP BY ALL
), shaped AS (
    SELECT *, CASE
        WHEN regexp_full_match(line, '[ \\t\\r\\n]*') THEN 'blank'
        WHEN NOT is_json THEN 'not_json'
        WHEN NOT is_object OR has_wrong_type OR source = 'accounts' AND username IS NULL
            THEN 'wrong_shape' END AS fault
    FROM lines LEFT JOIN records USING (source, line_no)
), checked AS (
    SELECT *, coalesce(fault, CASE
        WHEN source = 'accounts'
            AND line_no > min(line_no) OVER (PARTITION BY source, fault, username)
        THEN 'username-taken' ELSE 'loaded' END) AS outcome
    FROM shaped
), dumped_accounts AS (SELECT * FROM checked WHERE source = 'accounts' AND fault IS NULL),
dumped_posts AS (SELECT * FROM checked WHERE source = 'posts' AND fault IS NULL)"""

READ_USERS = f"""
WITH {CHECKED_LINES} SELECT line_no, username, name, followers, following FROM dumped_accounts
"""

READ_POSTS = f"""
WITH {CHECKED_LINES}, {timed("dumped_posts")}
SELECT line_no, username, text, created_at, created_ts, created_ts::DATE AS created_date FROM timed
"""

REJECTED_LINES = f"""
WITH {CHECKED_LINES}
SELECT source, line_no, outcome AS reason, line
FROM checked WHERE outcome NOT IN ('blank', 'loaded')
"""

DUMP_FIELD_CENSUS = f"""
WITH {_FIELDS}
SELECT source, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
         ELSE 'number' END AS json_type,
    count(*) AS line_count
FROM fields GROUP BY ALL
"""

SCAN_TABLE = f"WITH {TIMED_POSTS} SELECT *, created_ts::DATE AS created_date FROM timed"

REPLACE_TABLE = f"WITH {ACCOUNTS} SELECT * FROM account"

LOAD_ACCOUNTS = f"""
WITH {CHECKED_LINES}
SELECT username, line_no, name, followers, following FROM dumped_accounts WHERE outcome = 'loaded'
"""

LOAD_POSTS = READ_POSTS

APPEND_POSTS = f"""
WITH {CHECKED_LINES},
everything AS (
    SELECT created_at, true AS was_stored FROM posts
    UNION ALL SELECT created_at, false FROM dumped_posts
), {timed("everything")}
SELECT coalesce(strftime(created_ts, '%Y-%m-%d'), 'unknown') AS post_day,
    count(*) FILTER (was_stored) AS before_count, count(*) FILTER (NOT was_stored) AS added_count,
    count(*) AS after_count
FROM timed GROUP BY ALL
"""

MERGE_ACCOUNT_DUMP = f"""
WITH {ACCOUNTS}, {CHECKED_LINES}
SELECT username, 'stored' AS origin, name, followers, following FROM account
UNION ALL
SELECT username, 'dump', name, followers, following
FROM dumped_accounts ANTI JOIN account USING (username) WHERE outcome = 'loaded'
"""
