"""DuckDB reference SQL for the queries in :mod:`feedlens.plans.trends`."""

from feedlens.plans.common_sql import (
    MESSAGE_WINDOWS,
    MESSAGES,
    TIMED_POSTS,
    WINDOWS,
    build_tags_cte,
)

_POST_WINDOWS = f"{TIMED_POSTS}, {build_tags_cte('(SELECT *, created_ts AS ts FROM timed)')}, {WINDOWS}"

MESSAGE_TEXT = f"WITH {MESSAGES} SELECT * FROM messages"

TOKENIZE = """
WITH cut AS (SELECT post_id, [t FOR t IN string_split(text, ' ') IF t <> ''] AS tokens FROM posts)
SELECT post_id, (generate_subscripts(tokens, 1) - 1)::INT AS pos, unnest(tokens) AS token FROM cut
"""

HASHTAGS = f"WITH {build_tags_cte('posts')} SELECT post_id, tag FROM tags"

HASHTAG_COUNTS = (
    f"WITH {build_tags_cte('posts')} SELECT tag, count(*) AS cnt FROM tags GROUP BY tag"
)

TRENDING = f"WITH {_POST_WINDOWS} SELECT * FROM ranks WHERE rnk <= 10"

TRENDING_BY_AUTHORS = f"""
WITH {_POST_WINDOWS}
SELECT window_end, tag, count(DISTINCT username) AS authors, count(*) AS cnt,
    row_number() OVER (PARTITION BY window_end ORDER BY authors DESC, tag) AS rnk
FROM windowed WHERE username IS NOT NULL GROUP BY window_end, tag QUALIFY rnk <= 10
"""

SLIDING_COUNTS = f"WITH {MESSAGE_WINDOWS} SELECT * FROM counts"

INCREMENTAL_COUNTS = f"""
WITH {MESSAGE_WINDOWS},
minutes AS (SELECT date_trunc('minute', ts) AS began, tag, count(*) AS n FROM tags GROUP BY ALL),
entering AS (SELECT began + INTERVAL 1 MINUTE AS window_end, tag, n FROM minutes),
leaving AS (SELECT began + INTERVAL 11 MINUTE AS window_end, tag, n FROM minutes)
SELECT window_end, tag, coalesce(cnt, 0) AS cnt,
    coalesce(entering.n, 0) AS entered, coalesce(leaving.n, 0) AS departed
FROM counts LEFT JOIN entering USING (window_end, tag) FULL JOIN leaving USING (window_end, tag)
"""

COUNTS_WITH_EXPIRED = f"""
WITH {MESSAGE_WINDOWS},
lives AS (
    SELECT tag, min(window_end) AS born, max(max(window_end)) OVER () AS ending
    FROM counts GROUP BY tag
), shown AS (
    SELECT tag, unnest(generate_series(born, ending, INTERVAL 1 MINUTE)) AS window_end FROM lives
)
SELECT window_end, tag, coalesce(cnt, 0) AS cnt FROM shown LEFT JOIN counts USING (window_end, tag)
"""

RANK_HASHTAGS = f"WITH {MESSAGE_WINDOWS} SELECT * FROM ranks"

TOP_HASHTAGS = f"{RANK_HASHTAGS} WHERE rnk <= 10"

TREND_REPORT = f"""
SELECT window_end,
    chr(10) || 'Top 10 hashtags:' || chr(10)
    || string_agg('(' || cnt || ',' || tag || ')' || chr(10), '' ORDER BY rnk) AS report
FROM ({TOP_HASHTAGS}) GROUP BY window_end
"""

TREND_SPELLS = f"""
WITH boards AS ({TOP_HASHTAGS}),
starts AS (
    SELECT *, lag(window_end) OVER (PARTITION BY tag ORDER BY window_end)
        IS DISTINCT FROM window_end - INTERVAL 1 MINUTE AS is_start
    FROM boards
), spells AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY tag ORDER BY window_end) AS spell FROM starts
)
SELECT tag, min(window_end) AS first_end, max(window_end) AS last_end, count(*) AS window_count,
    min(rnk) AS best_rnk, max(cnt) AS peak_cnt,
    first(window_end ORDER BY cnt DESC, window_end) AS peak_end
FROM spells GROUP BY tag, spell
"""
