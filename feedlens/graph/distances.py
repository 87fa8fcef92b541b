"""Shortest paths and multi-hop reach in the follow graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.graph.model import FollowGraph, messaging
from feedlens.scaling.joins import join_lookup
from feedlens.sources.scratch import ScratchTable, materialize


def hops_from_top_account(graph: FollowGraph) -> DataFrame:
    """Return ``(username, hops, next_hop)`` for the shortest path to the most followed account.

    Uses breadth-first search. ``hops`` is null if no path exists. Ties for the top account and the
    next hop are broken by the lowest username.
    """
    audiences = graph.nodes.toDF("followee").join(graph.audiences(), "followee", "left")
    top_account = audiences.orderBy(F.desc_nulls_last("audience"), "followee").limit(1)
    table = ScratchTable(graph.nodes.sparkSession)
    visited = table.write(top_account.selectExpr("followee AS id", "0L AS hops"))
    with messaging(
        graph.edges.selectExpr("followee AS src", "follower AS dst")
    ) as propagate:
        for hops in count():
            messages = propagate(visited.filter(f"hops = {hops}")).selectExpr(
                "dst", "hops + 1"
            )
            visited = (
                visited.union(messages).groupBy("id").agg(F.expr("min(hops) AS hops"))
            )
            visited = table.write(visited, new=F.expr(f"count_if(hops > {hops})"))
            if not table.metrics["new"]:
                break
    candidates = join_lookup(graph.edges, visited.toDF("followee", "hops"), "followee")
    next_hops = candidates.groupBy("follower").agg(
        F.expr("min(struct(hops, followee)) AS way")
    )
    return (
        graph.nodes.join(visited.toDF("username", "hops"), "username", "left")
        .join(next_hops.toDF("username", "way"), "username", "left")
        .selectExpr("username", "hops", "if(hops > 0, way.followee, NULL) AS next_hop")
    )


def approx_follower_reach(graph: FollowGraph, precision: int = 11) -> DataFrame:
    """Return each account's follower count and its estimated reach within two and three hops.

    Both estimates include the account itself. Each node holds a HyperLogLog sketch of at most
    ``2 ** precision`` bytes (about 2% error by default), and each step merges in its followers'
    sketches. The cost is thus linear in the edge count, although the neighbourhood sizes are not.
    """
    edges = graph.edges.toDF("src", "dst").union(
        graph.nodes.select("username", "username")
    )
    sketches = [
        edges.groupBy("dst").agg(F.hll_sketch_agg(F.xxhash64("src"), precision))
    ]
    with messaging(edges) as propagate:
        for _ in range(2):
            messages = propagate(sketches[-1].toDF("id", "sketch"))
            merged = messages.groupBy("dst").agg(
                F.hll_union_agg("sketch").alias("sketch")
            )
            sketches.append(materialize(merged))
    audiences = graph.audiences().toDF("username", "follower_count")
    reach = graph.nodes.join(audiences, "username", "left")
    for hops in (2, 3):
        estimates = sketches[hops - 1].select("dst", F.hll_sketch_estimate("sketch"))
        reach = reach.join(estimates.toDF("username", f"reach_{hops}"), "username")
    return reach.fillna(0)
