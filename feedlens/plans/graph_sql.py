"""DuckDB reference SQL for the :mod:`feedlens.plans.graph` queries expressible in SQL."""

from feedlens.plans.common_sql import ACCOUNTS, TIMED_POSTS, build_tags_cte

FOLLOWERS_YOU_KNOW = f"""
WITH {ACCOUNTS},
visits AS (
    SELECT DISTINCT viewer, owner_name FROM page_requests
    WHERE route = 'profile' AND viewer <> owner_name
      AND viewer IN (SELECT username FROM account) AND owner_name IN (SELECT username FROM account)
), known AS (
    SELECT a.follower AS viewer, b.followee AS owner_name,
        list(a.followee ORDER BY a.followee) AS names
    FROM edges a JOIN edges b ON b.follower = a.followee GROUP BY ALL
)
SELECT viewer, owner_name, coalesce(len(names), 0) AS known_count,
    coalesce(names, []) AS known_names, follower IS NOT NULL AS follows_you
FROM visits LEFT JOIN known USING (viewer, owner_name)
LEFT JOIN edges ON follower = owner_name AND followee = viewer
"""

FOLLOW_SUGGESTIONS = f"""
WITH {ACCOUNTS},
paths AS (
    SELECT a.follower, b.followee, count(*) AS via_count
    FROM edges a JOIN edges b ON b.follower = a.followee AND b.followee <> a.follower GROUP BY ALL
)
SELECT follower AS username, followee AS candidate, via_count,
    row_number() OVER (PARTITION BY follower ORDER BY via_count DESC, followee) AS rnk
FROM paths ANTI JOIN edges USING (follower, followee) QUALIFY rnk <= 10
"""

SIMILAR_ACCOUNTS = f"""
WITH {ACCOUNTS},
sized AS (SELECT *, count(*) OVER (PARTITION BY followee) AS n FROM edges),
pairs AS (
    SELECT a.followee AS username, b.followee AS similar_name, count(*) AS shared,
        count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.follower = b.follower AND a.followee <> b.followee
    GROUP BY a.followee, b.followee, a.n, b.n
)
SELECT *, row_number() OVER (PARTITION BY username ORDER BY jaccard DESC, similar_name) AS rnk
FROM pairs WHERE shared >= 2 QUALIFY rnk <= 10
"""

APPROX_LOOKALIKE_FOLLOWERS = f"""
WITH {ACCOUNTS},
sized AS (SELECT *, count(*) OVER (PARTITION BY follower) AS n FROM edges QUALIFY n >= 10)
SELECT a.follower AS username_a, b.follower AS username_b, count(*) AS shared,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.followee = b.followee AND a.follower < b.follower
GROUP BY a.follower, b.follower, a.n, b.n HAVING 10 * count(*) >= 7 * (a.n + b.n - count(*))
"""

FOLLOW_TRIANGLES = f"""
WITH {ACCOUNTS},
links (a, b) AS (SELECT follower, followee FROM edges UNION SELECT followee, follower FROM edges),
degrees AS (SELECT a AS username, count(*) AS d FROM links GROUP BY a),
corners AS (
    SELECT x.a AS username, count(*) AS t
    FROM links x JOIN links y ON y.a = x.a AND x.b < y.b JOIN links z ON z.a = x.b AND z.b = y.b
    GROUP BY x.a
)
SELECT username, coalesce(d, 0) AS degree, coalesce(t, 0) AS triangles,
    coalesce(t / (d * (d - 1) / 2), 0) AS clustering
FROM account LEFT JOIN degrees USING (username) LEFT JOIN corners USING (username)
"""

HASHTAG_CASCADES = f"""
WITH RECURSIVE {ACCOUNTS}, {TIMED_POSTS}, {build_tags_cte("timed")},
firsts AS (
    SELECT tag, username, min(created_ts) AS first_ts FROM tags
    WHERE created_ts IS NOT NULL AND username IN (SELECT username FROM account) GROUP BY ALL
), parents AS (
    SELECT own.tag, own.username, first(followee ORDER BY other.first_ts DESC, followee) AS parent
    FROM firsts own JOIN edges ON follower = own.username
    JOIN firsts other ON other.username = followee AND other.tag = own.tag
    WHERE other.first_ts < own.first_ts AND own.first_ts <= other.first_ts + INTERVAL 24 HOUR
    GROUP BY ALL
), traced AS (
    SELECT tag, username, username AS root, 0::BIGINT AS depth
    FROM firsts ANTI JOIN parents USING (tag, username)
    UNION ALL
    SELECT parents.tag, parents.username, root, depth + 1
    FROM traced JOIN parents ON parents.tag = traced.tag AND parent = traced.username
)
SELECT tag, username, first_ts, parent, root, depth
FROM firsts JOIN traced USING (tag, username) LEFT JOIN parents USING (tag, username)
"""
