"""Shared CTEs and expressions for the DuckDB reference queries.

The queries are written for clarity, not speed, and are independent of the Spark code. They
expect a view for each input table. Timestamps are timezone-naive and in UTC.
"""

NEWEST_FIRST = "created_ts DESC NULLS LAST, post_id DESC"

DISPLAY_TIME_EXPR = "coalesce(strftime(created_ts, '%a %b %d %Y %H:%M:%S GMT+0000 (UTC)'), 'Invalid Date')"
STORED_TIME_FORMAT = "'%a %b %d %H:%M:%S +00:00 %Y'"

ACCOUNTS = """
account AS (
    SELECT * REPLACE (coalesce(followers, []) AS followers, coalesce(following, []) AS following)
    FROM accounts WHERE username IS NOT NULL
    QUALIFY account_id = min(account_id) OVER (PARTITION BY username)
), follows AS (
    SELECT DISTINCT username AS follower, followee
    FROM account, unnest(following) AS entry(followee) WHERE followee IS NOT NULL
), edges AS (
    SELECT * FROM follows WHERE follower <> followee AND followee IN (SELECT username FROM account)
)"""

_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_MONTH_PATTERN = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"


def timed(source: str) -> str:
    """Build the ``timed`` CTE: ``source`` with ``created_at`` parsed into ``created_ts``."""
    return rf"""
time_forms AS (
    SELECT *,
        regexp_extract(created_at,
            '^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ((?:{_MONTH_PATTERN}) \d\d {_TIME_PATTERN})'
            ' ([+-]\d\d:?[0-5]\d) (\d{{4}})$', ['wall', 'zone', 'yyyy']) AS long_form,
        regexp_extract(created_at,
            '^(\d{{4}})(-\d\d-\d\dT{_TIME_PATTERN}(?:\.\d{{1,6}})?)(Z|[+-]\d\d:[0-5]\d)$',
            ['yyyy', 'wall', 'zone']) AS iso_form
    FROM {source}
), time_parts AS (
    SELECT *,
        coalesce(
            try_strptime(long_form.wall || ' ' || long_form.yyyy, '%b %d %H:%M:%S %Y'),
            try_cast(iso_form.yyyy || iso_form.wall AS TIMESTAMP)) AS wall_time,
        try_cast(translate(long_form.zone || iso_form.zone, 'Z:', '0') AS INT) AS hhmm
    FROM time_forms
), timed AS (
    SELECT * EXCLUDE (long_form, iso_form, wall_time, hhmm),
        CASE WHEN abs(hhmm) <= 1800 AND long_form.yyyy || iso_form.yyyy <> '0000'
             THEN wall_time - to_minutes(sign(hhmm) * (abs(hhmm) // 100 * 60 + abs(hhmm) % 100))
        END AS created_ts
    FROM time_parts
)"""


TIMED_POSTS = timed("posts")


def build_tags_cte(source: str) -> str:
    """Build the ``tags`` CTE: ``source`` exploded to one row per ``tag`` occurrence."""
    return f"""
tags AS (
    SELECT * FROM (SELECT *, unnest(string_split(text, ' ')) AS tag FROM {source})
    WHERE starts_with(tag, '#')
)"""


def log(table: str, cte_name: str) -> str:
    """Build a CTE named ``cte_name`` that deduplicates the rows of a request log."""
    return f"""
{cte_name} AS (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM {table})"""


# Hex patterns for well-formed UTF-8 sequences, per the table in chapter 3 of the Unicode standard.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8_THREE_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE})"
_UTF8_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION_BYTE})"
_UTF8_VALID_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|{_UTF8_THREE_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE}"
_UTF8_INVALID_SEQUENCE = f"{_UTF8_FOUR_BYTE_PREFIX}(?:{_UTF8_CONTINUATION_BYTE})?|{_UTF8_THREE_BYTE_PREFIX}|.."

MESSAGES = f"""
messages AS (
    SELECT msg_offset, make_timestamp(epoch_us(ts)) AS ts,
        decode(unhex(array_to_string([
            CASE WHEN regexp_full_match(unit, '{_UTF8_VALID_SEQUENCE}') THEN unit ELSE 'EFBFBD' END
            FOR unit IN regexp_extract_all(hex(msg_value), '{_UTF8_VALID_SEQUENCE}|{_UTF8_INVALID_SEQUENCE}')
        ], ''))) AS text
    FROM post_messages
)"""

WINDOWS = """
windowed AS (
    SELECT *, date_trunc('minute', ts) + to_minutes(age) AS window_end
    FROM tags, range(1, 11) AS ages(age) WHERE ts IS NOT NULL
), counts AS (
    SELECT window_end, tag, count(*) AS cnt FROM windowed GROUP BY ALL
), ranks AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, tag) AS rnk FROM counts
)"""

MESSAGE_WINDOWS = f"{MESSAGES}, {build_tags_cte('messages')}, {WINDOWS}"

LIVE_POSTS = f"""{log("post_drafts", "drafts")},
live AS (SELECT * FROM drafts WHERE username IN (SELECT username FROM accounts))"""

FOLLOW_LOG = f"""{log("follow_requests", "all_requests")},
requests AS (
    SELECT * FROM all_requests
    WHERE follower IS NOT NULL AND followee IS NOT NULL AND op IN ('follow', 'unfollow')
)"""
