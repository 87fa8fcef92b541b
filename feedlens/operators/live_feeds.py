"""Point-in-time views of the live posts visible to each home page request.

A feed can be assembled in two ways: *push* every post to each follower's inbox (fan-out on write),
or have every request *pull* from each followed author (fan-out on read). Push is expensive for
active authors with many followers, and pull for active readers who follow many authors. Each
subscription uses whichever is cheaper. Inboxes and authors are then both treated as feeds, and a
single scan per feed gives its position at the time of every request.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.accounts import get_distinct_usernames
from feedlens.operators.feeds import PAGE_SIZE
from feedlens.operators.follow_log import filter_valid_requests
from feedlens.operators.follows import extract_follow_edges
from feedlens.operators.posts import filter_accepted_drafts
from feedlens.scaling.hot_keys import HotKeys
from feedlens.scaling.joins import join_many_to_many, join_lookup
from feedlens.scaling.ordering import (
    running_max,
    add_running_aggregates,
    get_top_k_per_key,
    total,
)
from feedlens.sources.scratch import materialize


def count_unread_posts(
    page_requests: DataFrame, accounts: DataFrame, drafts: DataFrame
) -> DataFrame:
    """For each home request, count the posts added to the timeline since the viewer's previous one.

    A post with the same timestamp as a request counts toward the next request. Followees come from
    the viewer's stored ``following`` list.
    """
    requests = materialize(_filter_home_requests(page_requests, accounts))
    request_counts = requests.groupBy("viewer").count().toDF("audience", "reads")
    subscriptions = join_lookup(
        extract_follow_edges(accounts).toDF("audience", "username"),
        request_counts,
        "audience",
    )
    progress = _compute_feed_progress(
        requests.selectExpr("request_id", "viewer AS audience", "ts"),
        subscriptions,
        _materialize_live_posts(drafts, accounts),
    )
    seen_counts = progress.groupBy("request_id").agg(F.sum("position").alias("seen"))
    return add_running_aggregates(
        requests.join(seen_counts, "request_id", "left").fillna(0, ["seen"]),
        ["viewer"],
        ["ts", "request_id"],
        HotKeys.of(requests, ["viewer"]),
        previous_ts=running_max("ts", before=True),
        seen_before=running_max("seen", before=True),
    ).selectExpr(
        "request_id",
        "viewer",
        "previous_ts",
        "seen - coalesce(seen_before, 0) AS unread",
    )


def get_timeline_as_of_request(
    page_requests: DataFrame,
    accounts: DataFrame,
    follow_requests: DataFrame,
    drafts: DataFrame,
    k: int = PAGE_SIZE,
) -> DataFrame:
    """Return the ``k`` latest live posts per home request, using the follow graph as of that time.

    Only posts and follow requests strictly before the page request count. Among a pair's earlier
    requests the highest ``seq`` wins; if there are none, the stored list applies.
    """
    requests = _filter_home_requests(page_requests, accounts)
    changes = filter_valid_requests(follow_requests).selectExpr(
        "follower AS viewer", "followee AS username", "seq", "is_follow", "ts"
    )
    events = materialize(requests.unionByName(changes, allowMissingColumns=True))
    # Index each viewer's requests from 0. A change gets the index of the first request it affects.
    prior_request_count = total(F.expr("int(request_id IS NOT NULL)"), before=True)
    events = add_running_aggregates(
        events, ["viewer"], ["ts", "seq", "request_id"], visit=prior_request_count
    )
    events = materialize(events.fillna(0, ["visit"]))
    requests = events.filter("request_id IS NOT NULL")
    tree_heights = requests.groupBy("viewer").agg(
        F.expr("length(bin(max(visit))) AS height")
    )

    intervals = _build_follow_intervals(
        extract_follow_edges(accounts), events.filter("seq IS NOT NULL"), tree_heights
    )
    reads = (
        join_lookup(requests, tree_heights, "viewer")
        .selectExpr("*", "explode(sequence(0, height)) AS level")
        .selectExpr(
            "request_id", _build_block_key_expr("shiftright(visit, level)"), "ts"
        )
    )
    progress = materialize(
        _compute_feed_progress(
            reads,
            _build_block_subscriptions(intervals),
            _materialize_live_posts(drafts, accounts),
        )
    )

    # The feed ranked n-th by its latest post can contribute at most k + 1 - n posts to the page.
    nonempty_feeds = progress.filter("request_id IS NOT NULL AND position > 0")
    candidate_positions = get_top_k_per_key(
        nonempty_feeds, ["request_id"], [F.desc("latest")], k
    ).selectExpr(
        "request_id",
        "feed",
        f"explode(sequence(greatest(position - {k} + rnk, 1), position)) AS position",
    )
    posts = progress.filter("draft_id IS NOT NULL").drop("request_id")
    candidates = join_lookup(candidate_positions, posts, ["feed", "position"])
    page = get_top_k_per_key(
        candidates, ["request_id"], [F.desc("ts"), F.desc("draft_id")], k
    )
    return page.join(requests.select("request_id", "viewer"), "request_id").select(
        "request_id", "viewer", "rnk", "draft_id", "username"
    )


def _filter_home_requests(page_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    requests = (
        page_requests.filter("route = 'home'")
        .select("request_id", "viewer", "ts")
        .distinct()
    )
    return join_lookup(
        requests, get_distinct_usernames(accounts, "viewer"), "viewer", "left_semi"
    )


def _materialize_live_posts(drafts: DataFrame, accounts: DataFrame) -> DataFrame:
    distinct_drafts = drafts.select("draft_id", "username", "ts").distinct()
    return materialize(filter_accepted_drafts(distinct_drafts, accounts))


def _build_follow_intervals(
    edges: DataFrame, changes: DataFrame, tree_heights: DataFrame
) -> DataFrame:
    """Return the ``[start, stop)`` request index intervals in which a viewer followed each user."""
    stored_edges = edges.selectExpr(
        "follower AS viewer", "followee AS username", "true AS is_follow", "0L AS visit"
    )
    events = join_lookup(
        changes.unionByName(stored_edges, allowMissingColumns=True),
        tree_heights,
        "viewer",
    )
    events = events.select("viewer", "username", "height", "visit", "seq", "is_follow")
    end_sentinels = events.selectExpr(
        "viewer", "username", "height", "shiftleft(1L, height) AS visit"
    )
    pair_keys = ["viewer", "username"]
    intervals = add_running_aggregates(
        events.unionByName(end_sentinels.distinct(), allowMissingColumns=True),
        pair_keys,
        ["visit", "seq"],
        HotKeys.of(changes, pair_keys),
        start=running_max("visit", before=True),
        decider=running_max(F.struct("seq", "is_follow"), before=True),
    )
    return intervals.filter("decider.is_follow AND start < visit").withColumnRenamed(
        "visit", "stop"
    )


def _build_block_key_expr(block_index_expr: str) -> str:
    return f"concat_ws(' ', level, {block_index_expr}, viewer) AS audience"


def _build_block_subscriptions(intervals: DataFrame) -> DataFrame:
    """Split each interval into aligned blocks of ``2 ** level`` requests, at most two per level.

    This is a segment tree decomposition. A block's subscriptions apply to all of its requests, so
    they can share one inbox, and each request belongs to exactly one block per level.
    """
    return (
        intervals.selectExpr("*", "explode(sequence(0, height)) AS level")
        .selectExpr(
            "*", "-shiftright(-start, level) AS low", "shiftright(stop, level) AS high"
        )
        .filter("low < high")
        .selectExpr(
            "*", "stack(2, low, low % 2, high - 1, high % 2) AS (block, sticks_out)"
        )
        .filter("sticks_out = 1")
        .selectExpr(
            _build_block_key_expr("block"), "username", "shiftleft(1L, level) AS reads"
        )
    )


def _compute_feed_progress(
    reads: DataFrame, subscriptions: DataFrame, posts: DataFrame
) -> DataFrame:
    """Merge the posts and reads of each feed in timestamp order.

    ``reads`` has ``(request_id, audience, ts)``. ``subscriptions`` has ``(audience, username,
    reads)``, where the last column is the audience's request count. Each result row is a post
    (``draft_id``) or a read (``request_id``) of a ``feed``, with the running post count as
    ``position`` and the most recent post as ``latest``.
    """
    post_counts = posts.groupBy("username").agg(F.count("*").alias("posts"))
    routes = materialize(
        join_lookup(subscriptions, post_counts, "username").selectExpr(
            "audience",
            "username",
            "if(posts < reads, concat('inbox ', audience), concat('author ', username)) AS feed",
        )
    )
    post_events = join_many_to_many(
        routes.select("feed", "username").distinct(), posts, "username"
    )
    read_events = join_many_to_many(
        routes.select("feed", "audience").distinct(), reads, "audience"
    )
    events = materialize(
        post_events.unionByName(read_events.drop("audience"), allowMissingColumns=True)
    )
    # Reads have a null draft_id, so they sort before posts with the same timestamp.
    return add_running_aggregates(
        events,
        ["feed"],
        ["ts", "draft_id", "request_id"],
        position=total(F.expr("int(draft_id IS NOT NULL)")),
        latest=running_max(F.expr("if(draft_id IS NULL, NULL, struct(ts, draft_id))")),
    )
