"""Common neighbours, follow suggestions and similarity between accounts."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.graph.model import FollowGraph
from feedlens.operators.follows import EDGE_KEYS
from feedlens.scaling.hubs import Overlaps, TwoHopPaths
from feedlens.scaling.joins import (
    intersect_sets,
    join_many_to_many,
    flag_matches,
    join_lookup,
)
from feedlens.scaling.ordering import get_top_k_per_key, with_row_index
from feedlens.sources.scratch import materialize


def find_intermediaries(graph: FollowGraph, pairs: DataFrame) -> DataFrame:
    """For each (source, destination) pair, find every ``member`` on a two-hop path between them."""
    src_col, dst_col = pairs.columns
    neighbour_sets = graph.edges.selectExpr(
        "stack(2, concat('>', follower), followee, concat('<', followee), follower)"
        " AS (id, member)",
        "true AS value",
    )
    set_ids = pairs.selectExpr(
        f"concat('>', {src_col}) AS a", f"concat('<', {dst_col}) AS b"
    )
    key_type = pairs.schema[src_col].dataType.simpleString()
    return intersect_sets(set_ids, neighbour_sets).selectExpr(
        f"cast(substring(a, 2) AS {key_type}) AS {src_col}",
        f"cast(substring(b, 2) AS {key_type}) AS {dst_col}",
        "member",
    )


def followers_you_know(graph: FollowGraph, views: DataFrame) -> DataFrame:
    """For each ``(viewer, owner_name)``, return the viewer's followees who follow the owner.

    Only pairs of distinct graph nodes are included. ``follows_you`` is true if the owner follows
    the viewer. ``known_names`` is a subset of the viewer's stored list, so it always fits in a row.
    """
    pair_keys = ["viewer", "owner_name"]
    views = views.filter("viewer != owner_name")
    for key in pair_keys:
        views = join_lookup(views, graph.nodes.toDF(key), key, "left_semi")
    views = materialize(views.select(pair_keys))
    known_followers = find_intermediaries(graph, views).unionByName(
        views, allowMissingColumns=True
    )
    known_followers = known_followers.groupBy(pair_keys).agg(
        F.count("member").alias("known_count"),
        F.sort_array(F.collect_list("member")).alias("known_names"),
    )
    return flag_matches(
        known_followers, graph.edges.toDF("owner_name", "viewer"), "follows_you"
    )


def excluded_suggestion_pairs(graph: FollowGraph) -> DataFrame:
    """Return the ``(origin, target)`` pairs never to suggest: existing follows and self-pairs."""
    return graph.edges.toDF("origin", "target").union(
        graph.nodes.select("username", "username")
    )


def follow_suggestions(graph: FollowGraph, k: int = 10) -> DataFrame:
    """Suggest the top ``k`` new follows per account, by how many of its followees follow them."""
    # Paths far outnumber edges, so build them from integer ids that preserve username order.
    numbered = graph.numbered(by_name=True)
    graph = FollowGraph(
        numbered.nodes.selectExpr("id AS username"), numbered.edges.toDF(*EDGE_KEYS)
    )
    paths = TwoHopPaths(
        graph.edges.toDF("origin", "via"),
        graph.edges.selectExpr("follower AS via", "followee AS target", "1 AS weight"),
    )
    top_k = paths.strongest(k, excluded=excluded_suggestion_pairs(graph))
    top_k = join_lookup(top_k, numbered.nodes.toDF("username", "origin"), "origin")
    top_k = join_lookup(top_k, numbered.nodes.toDF("candidate", "target"), "target")
    return top_k.selectExpr("username", "candidate", "paths AS via_count", "rnk")


def similar_accounts(graph: FollowGraph, k: int = 10, min_shared: int = 2) -> DataFrame:
    """Return the top ``k`` matches for each account, by Jaccard similarity of their followers."""
    # Pairs far outnumber edges, so build them from integer ids that preserve username order.
    accounts = graph.audiences().filter(f"audience >= {min_shared}")
    accounts = with_row_index(accounts, ["followee"], "item")
    audiences = accounts.select("item", "audience")
    usernames = accounts.select("item", "followee")
    members = join_lookup(graph.edges, usernames, "followee").selectExpr(
        "follower AS via", "item"
    )
    overlaps = Overlaps.of(
        materialize(members).withColumn("weight", F.lit(1)), min_shared
    )

    sort_keys = [F.desc("jaccard"), "b"]
    score_cols = ["shared", "jaccard"]
    pairs = _with_jaccard(overlaps.direct, audiences)
    pairs = pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)", *score_cols)
    if overlaps.classes is not None:
        hub_pairs = _with_jaccard(
            _find_hub_only_candidates(overlaps, audiences, k), audiences
        )
        # A direct pair may be duplicated by a row that counts only its overlap through hubs, so
        # keep 2k rows to guarantee the top k pairs after deduplication.
        pairs = get_top_k_per_key(pairs.unionByName(hub_pairs), ["a"], sort_keys, 2 * k)
        pairs = pairs.groupBy("a", "b").agg(
            *(F.max(name).alias(name) for name in score_cols)
        )
    top_k = get_top_k_per_key(pairs, ["a"], sort_keys, k)
    top_k = join_lookup(top_k, usernames.toDF("a", "username"), "a")
    top_k = join_lookup(top_k, usernames.toDF("b", "similar_name"), "b")
    return top_k.select("username", "similar_name", *score_cols, "rnk")


def _with_jaccard(pairs: DataFrame, audiences: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = join_lookup(pairs, audiences.toDF(side, f"{side}_size"), side)
    return pairs.selectExpr(
        "a", "b", "shared", "shared / (a_size + b_size - shared) AS jaccard"
    )


def _find_hub_only_candidates(
    overlaps: Overlaps, audiences: DataFrame, k: int
) -> DataFrame:
    """Find top ``k`` candidate pairs whose only shared followers are hubs (high out-degree nodes).

    For equal overlap, a smaller audience gives a higher Jaccard similarity, so only the ``k``
    smallest of each class are candidates, plus one in case the account itself is among them.
    """
    sort_keys = ["audience", "b"]
    members = overlaps.classes.toDF("b", "b_signature").join(
        audiences.toDF("b", "audience"), "b"
    )
    smallest_per_class = get_top_k_per_key(
        members, ["b_signature"], sort_keys, k + 1
    ).drop("rnk")
    candidates = join_lookup(overlaps.class_pairs, smallest_per_class, "b_signature")
    candidates = materialize(
        get_top_k_per_key(candidates, ["a_signature", "shared"], sort_keys, k + 1)
    )
    pairs = join_many_to_many(
        overlaps.classes.toDF("a", "a_signature"), candidates, "a_signature"
    )
    return pairs.filter("a != b").select("a", "b", "shared")


def find_similar_followers(
    graph: FollowGraph, threshold: float = 0.7, min_size: int = 10
) -> DataFrame:
    """Find all account pairs whose followees have a Jaccard similarity of at least ``threshold``.

    Only accounts with at least ``min_size`` followees are compared. This is an exact set similarity
    join with prefix filtering: when each list is sorted by ascending follower count, two matching
    lists must share a name in their prefixes. Candidate pairs are generated from those names only,
    so popular accounts produce none, and are then verified against the full lists.
    """
    num, den = Fraction(str(threshold)).as_integer_ratio()
    sorted_followees = F.sort_array(F.collect_list(F.struct("audience", "followee")))[
        "followee"
    ]
    # Each list was originally stored in a single row, so it is safe to collect into one.
    followee_lists = materialize(
        join_lookup(graph.edges, graph.audiences(), "followee")
        .groupBy("follower")
        .agg(sorted_followees.alias("names"), F.count("*").alias("size"))
        .filter(f"size >= {min_size}")
    )

    # Positional filter: two lists overlap only from their first shared name onwards, so the suffix
    # length ``rest``, which includes that name, must cover the overlap required by the threshold.
    entries = followee_lists.selectExpr(
        "follower", "size", "posexplode(names) AS (pos, name)"
    )
    entries = entries.selectExpr("name", "follower", "size", "size - pos AS rest")
    shorter_prefixes = entries.filter(f"rest * {num + den} >= size * {2 * num}")
    shorter_prefixes = shorter_prefixes.toDF("name", "a", "a_size", "a_rest")
    longer_prefixes = entries.filter(f"rest * {den} >= size * {num}").toDF(
        "name", "b", "b_size", "b_rest"
    )
    min_overlap = f"((a_size + b_size) * {num} + {num + den - 1}) div {num + den}"
    pairs = (
        join_many_to_many(shorter_prefixes, longer_prefixes, "name")
        .filter("a_size < b_size OR a_size = b_size AND a < b")
        .filter(f"least(a_rest, b_rest) >= {min_overlap}")
        .select("a", "b")
        .distinct()
    )
    for side in "ab":
        pairs = join_lookup(
            pairs, followee_lists.toDF(side, f"{side}_names", f"{side}_size"), side
        )
    return (
        pairs.selectExpr(
            "*", "bigint(size(array_intersect(a_names, b_names))) AS shared"
        )
        .filter(f"shared >= {min_overlap}")
        .selectExpr(
            "least(a, b) AS username_a",
            "greatest(a, b) AS username_b",
            "shared",
            "shared / (a_size + b_size - shared) AS jaccard",
        )
    )
