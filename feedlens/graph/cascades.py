"""Hashtag cascades from authors to their followers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.times import DAY, MICROS, micros_between
from feedlens.graph.model import FollowGraph
from feedlens.operators.posts import filter_timestamped_posts
from feedlens.operators.trends import hashtags
from feedlens.scaling.joins import intersect_sets, join_lookup
from feedlens.scaling.ordering import get_first_per_key
from feedlens.sources.scratch import ScratchTable, materialize


def hashtag_cascades(
    graph: FollowGraph, posts: DataFrame, max_lag_seconds: int = DAY
) -> DataFrame:
    """Return ``(tag, username, first_ts, parent, root, depth)`` for each account that used a tag.

    ``parent`` is the followee whose first use of the tag most recently preceded the account's, by
    at most ``max_lag_seconds``. The chain of parents reaches ``root`` in ``depth`` hops.
    """
    tag_uses = hashtags(filter_timestamped_posts(posts))
    first_uses = tag_uses.groupBy("tag", "username").agg(F.min("ts").alias("first_ts"))
    first_uses = materialize(
        join_lookup(first_uses, graph.nodes, "username", "left_semi")
    )
    shared_tags = intersect_sets(
        graph.edges.toDF("a", "b"),
        first_uses.selectExpr("username AS id", "tag AS member", "first_ts AS value"),
    ).toDF("username", "parent", "tag", "first_ts", "parent_ts")
    candidate_parents = shared_tags.filter(
        micros_between("parent_ts", "first_ts").between(1, max_lag_seconds * MICROS)
    )
    parents = get_first_per_key(
        candidate_parents, ["tag", "username"], [F.desc("parent_ts"), "parent"]
    )
    return first_uses.join(
        _with_roots(parents), ["tag", "username"], "left"
    ).selectExpr(
        "tag",
        "username",
        "first_ts",
        "parent",
        "coalesce(root, username) AS root",
        "coalesce(depth, 0) AS depth",
    )


def _with_roots(parents: DataFrame) -> DataFrame:
    """Resolve each node's root and depth by pointer jumping, in O(log depth) iterations."""
    scratch_table = ScratchTable(parents.sparkSession)
    paths = parents.selectExpr(
        "tag", "username", "parent", "parent AS root", "1L AS depth"
    )
    paths = scratch_table.write(paths)
    max_depth = 1
    while True:
        ancestors = paths.selectExpr(
            "tag", "username AS root", "root AS beyond", "depth AS extra"
        )
        extended_paths = join_lookup(
            paths, ancestors, ["tag", "root"], "left"
        ).selectExpr(
            "tag",
            "username",
            "parent",
            "coalesce(beyond, root) AS root",
            "depth + coalesce(extra, 0) AS depth",
        )
        max_depth *= 2
        paths = scratch_table.write(
            extended_paths, unfinished=F.expr(f"count_if(depth = {max_depth})")
        )
        if not scratch_table.metrics["unfinished"]:
            return paths
