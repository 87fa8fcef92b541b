"""Build home timelines and profile pages for any number of viewers in one job.

A home timeline contains all posts by the users that the viewer follows, including posts that
predate the follow. The viewer's own posts appear only through a self-follow.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import distinct_names
from feedlens.functions.times import display_time
from feedlens.operators.accounts import (
    deduplicate_accounts,
    find_users,
    filter_by_username,
    get_distinct_usernames,
)
from feedlens.operators.follows import EDGE_KEYS, extract_follow_edges, is_following
from feedlens.operators.posts import LIVE, with_created_ts
from feedlens.scaling.hot_keys import ALL_HOT_KEYS, NO_HOT_KEYS, HotKeys
from feedlens.scaling.joins import (
    compute_loads_from_counts,
    join_many_to_many,
    join_lookup,
)
from feedlens.scaling.ordering import (
    rank_within_groups,
    get_top_k_per_key,
    with_row_index,
)
from feedlens.session import hot_rows, estimate_num_partitions
from feedlens.sources.scratch import ScratchTable, materialize

PAGE_SIZE = 10

PostOrder = Literal["time", "text"]
_SORT_COLUMNS = {"time": "created_ts", "text": "created_at"}
_FEW_AUTHORS_BYTES = 4 << 20
_POSTS_PER_BUNDLE = 256


def get_feed_sort_order(order: PostOrder = "time") -> list[Column]:
    """Return the feed sort order: descending, nulls last, ties broken by descending post id.

    ``time`` sorts by timestamp. ``text`` sorts the raw time string lexicographically, as a document
    store would; the string starts with the weekday, so Wednesdays come first.
    """
    return [F.desc_nulls_last(_SORT_COLUMNS[order]), F.desc("post_id")]


def get_request_params(
    page_requests: DataFrame, route: str, *columns: str
) -> DataFrame:
    """Return the distinct values of ``columns`` for ``route``, dropping rows with any null."""
    return (
        page_requests.filter(F.col("route") == route)
        .select(*columns)
        .dropna()
        .distinct()
    )


def add_display_time(posts: DataFrame) -> DataFrame:
    """Add ``display_time``, which a feed shows beside the author and the text."""
    return with_created_ts(posts).withColumn("display_time", display_time("created_ts"))


def recent_posts(
    posts: DataFrame, k: int = PAGE_SIZE, order: PostOrder = "time"
) -> DataFrame:
    """Return each author's top ``k`` posts in feed order, with their rank in ``rnk``."""
    authored_posts = with_created_ts(posts).filter("username IS NOT NULL")
    return get_top_k_per_key(
        authored_posts, ["username"], get_feed_sort_order(order), k
    )


def get_recent_posts_by_time_string(posts: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return each author's top ``k`` posts by time string, with the timestamp rank ``time_rnk``."""
    authored_posts = posts.filter("username IS NOT NULL")
    hot_authors = HotKeys.of(authored_posts, ["username"])
    ranked_by_time = rank_within_groups(
        with_created_ts(authored_posts).select(
            "username", "post_id", "created_at", "created_ts"
        ),
        ["username"],
        get_feed_sort_order(),
        hot_authors,
        name="time_rnk",
    )
    return recent_posts(ranked_by_time, k, "text").select(
        "username", "rnk", "post_id", "created_at", "time_rnk"
    )


def join_posts_to_followers(edges: DataFrame, posts: DataFrame) -> DataFrame:
    """Fan out each post to one row per ``viewer`` who follows its author."""
    subscriptions = edges.withColumnsRenamed(
        {"follower": "viewer", "followee": "username"}
    )
    return join_many_to_many(subscriptions, posts, "username")


def _get_source_keys(posts: DataFrame) -> list[str]:
    """Return the key columns of a timeline source: the author and, if present, the chunk id."""
    return [name for name in ("username", "_piece") if name in posts.columns]


def _count_posts_per_edge(edges: DataFrame, posts: DataFrame) -> DataFrame:
    post_counts = posts.groupBy(_get_source_keys(posts)).agg(
        F.count("*").alias("posts")
    )
    return join_lookup(
        edges, post_counts.withColumnRenamed("username", "followee"), "followee"
    )


def _rank_posts_by_author(posts: DataFrame, order: list[Column]) -> DataFrame:
    """Materialize the posts with ``_nth``, their rank per author, unless the column exists."""
    if "_nth" in posts.columns:
        return posts
    authored_posts = posts.filter("username IS NOT NULL")
    return materialize(
        rank_within_groups(authored_posts, ["username"], order, name="_nth")
    )


def _rank_posts_by_chunk(posts: DataFrame, order: list[Column]) -> DataFrame:
    """Materialize the posts with a chunk id, ``_piece``, and their rank in the chunk, ``_nth``.

    Only hot authors are salted into multiple chunks. Ranking across chunks would take two more
    passes over all posts, and a timeline can merge chunks the same way it merges authors.
    """
    authored_posts = posts.filter("username IS NOT NULL")
    hot_authors = HotKeys.of(authored_posts, ["username"])
    salt = F.lit(0)
    if hot_authors:
        authored_posts = hot_authors.with_pieces(authored_posts, ["username"])
        salt = F.expr("pmod(xxhash64(post_id), _pieces)")
    salted_posts = authored_posts.withColumn("_piece", salt)
    ranked_posts = rank_within_groups(
        salted_posts, ["username", "_piece"], order, NO_HOT_KEYS, name="_nth"
    )
    # The window emits a chunk's rows consecutively, so they all resolve to the first row's id.
    chunk_id = F.expr("monotonically_increasing_id() - (_nth - 1) AS _piece")
    return materialize(ranked_posts.select(*posts.columns, chunk_id, "_nth"))


def _build_timelines(
    edges: DataFrame, posts: DataFrame, order: list[Column]
) -> DataFrame:
    """Build ranked timelines, first counting posts per author to detect viewer and author skew."""
    spark = posts.sparkSession
    scratch_table = ScratchTable(spark)
    name_bytes = F.expr("coalesce(sum(octet_length(followee) + 8), 0)")
    edges = scratch_table.write(
        _count_posts_per_edge(edges, posts), name_bytes=name_bytes, size=F.sum("posts")
    )
    edges = edges.withColumnsRenamed({"follower": "viewer", "followee": "username"})
    if scratch_table.metrics["name_bytes"] <= _FEW_AUTHORS_BYTES:
        # With few viewers, a broadcast semi join filters out most posts before the shuffle.
        posts = posts.join(
            F.broadcast(edges.select("username")), "username", "left_semi"
        )
    hot_viewers = HotKeys.of(edges, ["viewer"], weight="posts")
    total_rows = scratch_table.metrics["size"] or 0
    if total_rows > 10 * hot_rows(spark):
        num_partitions = estimate_num_partitions(spark, total_rows)
        return _build_bundled_timelines(
            edges,
            _rank_posts_by_author(posts, order),
            order,
            hot_viewers,
            num_partitions,
        )
    source_keys = _get_source_keys(posts)
    hot_authors = compute_loads_from_counts(edges, source_keys, "posts")
    timeline_posts = join_many_to_many(
        edges.drop("posts"), posts, source_keys, hot_authors
    ).drop("_piece")
    return rank_within_groups(timeline_posts, ["viewer"], order, hot_viewers)


def _build_bundled_timelines(
    edges: DataFrame,
    posts: DataFrame,
    order: list[Column],
    hot_viewers: HotKeys,
    num_partitions: int,
) -> DataFrame:
    """Build timelines at large scale without shuffling each post once per follower.

    Each author's posts are fanned out to viewers as bundles (arrays) of global sort positions,
    which are converted to bundles of timeline ranks. Post content is joined in only at the end.
    """
    source_keys = _get_source_keys(posts)
    bundle_size = _POSTS_PER_BUNDLE
    bundle_keys = ["_piece" if "_piece" in source_keys else "username", "_bundle"]
    post_cols = [name for name in posts.columns if name not in (*source_keys, "_nth")]
    viewer_cols = [
        name for name in edges.columns if name not in (*source_keys, "posts")
    ]
    edges = edges.withColumn(
        "_bundle", F.expr(f"explode(sequence(0L, (posts - 1) div {bundle_size}))")
    )
    key_loads = compute_loads_from_counts(
        edges.withColumn("posts", F.least("posts", F.lit(bundle_size))),
        bundle_keys,
        "posts",
    )
    posts = posts.withColumn("_bundle", F.expr(f"(_nth - 1) div {bundle_size}"))

    positions = with_row_index(posts.select(bundle_keys), [*order, "_nth"], "_position")
    bundles = positions.groupBy(bundle_keys).agg(
        F.collect_list("_position").alias("_position")
    )
    non_hot_edges = edges
    if hot_viewers:
        # Hot viewers are ranked in extra passes; split them off to avoid recomputing the rest.
        edges, bundles = hot_viewers.with_pieces(edges, ["viewer"]), materialize(
            bundles
        )
        non_hot_edges = edges.filter("_pieces = 1")

    def join_bundles(follow_edges: DataFrame) -> DataFrame:
        return join_many_to_many(
            follow_edges.select(*bundle_keys, *viewer_cols),
            bundles,
            bundle_keys,
            key_loads,
        )

    def rank_bundles(viewer_positions: DataFrame, hot_keys: HotKeys) -> DataFrame:
        viewer_positions = viewer_positions.withColumn(
            "_position", F.explode("_position")
        )
        grouped_ranks = rank_within_groups(
            viewer_positions, ["viewer"], ["_position"], hot_keys
        ).groupBy(*bundle_keys, *viewer_cols)
        return grouped_ranks.agg(F.sort_array(F.collect_list("rnk")).alias("_ranks"))

    bundle_ranks = rank_bundles(
        join_bundles(non_hot_edges).repartition(num_partitions, "viewer"), NO_HOT_KEYS
    )
    if hot_viewers:
        bundle_ranks = bundle_ranks.union(
            rank_bundles(join_bundles(edges.filter("_pieces > 1")), ALL_HOT_KEYS)
        )
    rank = F.expr(f"_ranks[int((_nth - 1) % {bundle_size})] AS rnk")
    return join_many_to_many(bundle_ranks, posts, bundle_keys, key_loads).select(
        "username", *viewer_cols, *post_cols, rank
    )


def build_ranked_timelines(
    edges: DataFrame, posts: DataFrame, order: PostOrder = "time"
) -> DataFrame:
    """Build the full timeline of every follower in ``edges``, with each post's rank in ``rnk``."""
    return _build_timelines(edges, posts, get_feed_sort_order(order))


def _get_viewer_followees(
    viewers: DataFrame, accounts: DataFrame, edges: DataFrame | None
) -> DataFrame:
    """Return ``(follower, viewer_name, followee)`` for the viewers who have an account."""
    viewer_accounts = find_users(accounts, viewers)
    viewer_cols = [
        F.col("username").alias("follower"),
        F.col("name").alias("viewer_name"),
    ]
    if edges is None:
        return viewer_accounts.select(
            *viewer_cols, F.explode(distinct_names("following")).alias("followee")
        )
    return join_lookup(
        edges.select(EDGE_KEYS), viewer_accounts.select(viewer_cols), "follower"
    )


def build_home_timeline(
    viewers: DataFrame,
    accounts: DataFrame,
    posts: DataFrame,
    order: PostOrder = "time",
    edges: DataFrame | None = None,
) -> DataFrame:
    """Build the full home timeline of each viewer with an account. Empty timelines have no rows.

    Follows come from ``edges`` if provided, otherwise from the accounts' ``following`` lists.
    """
    post_cols = ["post_id", "username", "display_time", "text"]
    posts = add_display_time(posts).select(*post_cols, _SORT_COLUMNS[order])
    timelines = build_ranked_timelines(
        _get_viewer_followees(viewers, accounts, edges), posts, order
    )
    return timelines.select("viewer", "viewer_name", "rnk", *post_cols)


def build_account_pages(
    accounts: DataFrame, edges: DataFrame, posts: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Build the ``home`` and ``profile`` pages of every account, with one row per post on a page.

    ``posts`` must come from a store. Live posts are sorted at second precision, matching their time
    string, and precede stored posts with the same timestamp and id.
    """
    truncated_ts = "timestamp_seconds(unix_seconds(created_ts))"
    posts = posts.selectExpr(
        "coalesce(origin, 'stored') AS origin",
        "post_id",
        "username",
        f"if(origin = '{LIVE}', {truncated_ts}, created_ts) AS created_ts",
        "text",
    )
    order = [*get_feed_sort_order(), F.asc("origin")]
    edges = join_lookup(
        edges.select(EDGE_KEYS),
        get_distinct_usernames(accounts, "follower"),
        "follower",
        "left_semi",
    )
    post_cols = posts.columns
    posts = _rank_posts_by_chunk(posts, order)
    home_posts = _build_timelines(edges, posts, order)
    latest_posts = rank_within_groups(
        posts.filter(f"_nth <= {k}"), ["username"], order, NO_HOT_KEYS
    )
    profile_posts = filter_by_username(
        latest_posts.filter(f"rnk <= {k}"), get_distinct_usernames(accounts)
    )
    return home_posts.selectExpr(
        "viewer AS owner_name", "'home' AS page", "rnk", *post_cols
    ).union(profile_posts.selectExpr("username", "'profile'", "rnk", *post_cols))


def get_timeline_first_page(
    accounts: DataFrame, posts: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest ``k`` posts of each account's timeline without building it in full.

    Only the ``k`` followees who posted most recently can appear on the page, and the followee
    ranked ``n`` contributes at most ``k + 1 - n`` posts. The number of candidates per page is
    therefore bounded, regardless of how many users the viewer follows.
    """
    top_posts = recent_posts(posts, k).select(
        "username", "rnk", "post_id", "created_ts", "text"
    )
    top_posts = materialize(top_posts.withColumnRenamed("rnk", "nth"))
    subscriptions = extract_follow_edges(accounts).toDF("viewer", "username")
    latest_per_followee = join_lookup(
        subscriptions, top_posts.filter("nth = 1"), "username"
    )
    candidates = get_top_k_per_key(
        latest_per_followee, ["viewer"], get_feed_sort_order(), k
    ).selectExpr("viewer", "username", f"explode(sequence(1L, {k} + 1 - rnk)) AS nth")
    page = get_top_k_per_key(
        join_lookup(candidates, top_posts, ["username", "nth"]),
        ["viewer"],
        get_feed_sort_order(),
        k,
    )
    return page.select("viewer", "rnk", "post_id", "username", "created_ts", "text")


def compute_timeline_sizes(accounts: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute each account's timeline size and write fan-out.

    ``timeline_posts`` is the length of its timeline, and ``largest_author`` is the top contributor.
    ``deliveries`` is the number of copies needed to fan out its own posts to its followers.
    """
    edges = materialize(_count_posts_per_edge(extract_follow_edges(accounts), posts))
    timeline_stats = edges.groupBy(F.col("follower").alias("username")).agg(
        F.sum("posts").alias("timeline_posts"),
        F.expr("min_by(followee, struct(-posts, followee)) AS largest_author"),
        F.max("posts").alias("largest_author_posts"),
    )
    fanout_stats = (
        edges.groupBy("followee").agg(F.sum("posts")).toDF("username", "deliveries")
    )
    sizes = (
        get_distinct_usernames(accounts)
        .join(timeline_stats, "username", "left")
        .join(fanout_stats, "username", "left")
    )
    return sizes.fillna(0)


def join_posts_with_profile(accounts: DataFrame, posts: DataFrame) -> DataFrame:
    """Join each account's posts with its current ``fullname``.

    An account without posts gets one row with null post columns. ``name_changed`` is true if the
    post was written under a different name.
    """
    profiles = deduplicate_accounts(accounts).selectExpr("username", "name AS fullname")
    post_details = posts.selectExpr(
        "username", "post_id", "name AS posted_name", "text"
    )
    # Spark cannot split a skewed author key on the nullable side of an outer join, so accounts
    # without posts are unioned in separately.
    profiles_without_posts = profiles.join(
        get_distinct_usernames(posts), "username", "left_anti"
    )
    return (
        join_lookup(post_details, profiles, "username")
        .unionByName(profiles_without_posts, allowMissingColumns=True)
        .selectExpr(
            "username",
            "fullname",
            "post_id",
            "posted_name",
            "text",
            "posted_name IS NOT NULL AND posted_name IS DISTINCT FROM fullname AS name_changed",
        )
    )


def build_profile_pages(
    profile_views: DataFrame,
    accounts: DataFrame,
    posts: DataFrame,
    k: int = PAGE_SIZE,
    order: PostOrder = "time",
    edges: DataFrame | None = None,
) -> DataFrame:
    """Build the profile page for each ``(viewer, owner_name)`` whose owner has an account.

    A page has the owner's name, their latest ``k`` posts, and an ``action``: ``follow``,
    ``unfollow``, or ``none`` on the viewer's own page. An owner without posts gets one row with
    ``rnk`` 0. Follows come from ``edges`` if provided, otherwise from the accounts' ``following``
    lists. Only the owners' posts are ranked, and only the viewers' lists are exploded.
    """
    requested_owners = profile_views.select("owner_name")
    owners = find_users(accounts, requested_owners).selectExpr(
        "username AS owner_name", "name AS fullname"
    )
    latest_posts = add_display_time(
        recent_posts(filter_by_username(posts, requested_owners), k, order)
    ).selectExpr("username AS owner_name", "rnk", "post_id", "display_time", "text")
    pages = owners.join(latest_posts, "owner_name", "left")
    viewer_edges = _get_viewer_followees(
        profile_views.select("viewer"), accounts, edges
    )
    profile_views = is_following(profile_views, viewer_edges, "viewer", "owner_name")
    return join_lookup(profile_views, pages, "owner_name").selectExpr(
        "viewer",
        "owner_name",
        "fullname",
        "is_following",
        "if(viewer = owner_name, 'none', if(is_following, 'unfollow', 'follow')) AS action",
        "coalesce(rnk, 0) AS rnk",
        "post_id",
        "display_time",
        "text",
    )
