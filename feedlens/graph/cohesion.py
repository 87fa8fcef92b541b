"""Per-account graph cohesion metrics: triangle counts and k-core numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.graph.model import FollowGraph, messaging
from feedlens.scaling.joins import join_lookup
from feedlens.session import get_shuffle_partitions
from feedlens.sources.scratch import ScratchTable, materialize

_CHECKPOINT_INTERVAL = 3


def follow_triangles(graph: FollowGraph) -> DataFrame:
    """Return ``(username, degree, triangles, clustering)`` for the undirected follow graph.

    Each edge is oriented away from its lower-degree endpoint. As a result, hubs have almost no
    outgoing edges, out-degree is at most ``sqrt(2 * num_edges)``, and each triangle is found once.
    """
    edges = graph.links().select("a", "b")
    endpoints = edges.selectExpr("explode(array(a, b)) AS username")
    degrees = materialize(
        endpoints.groupBy("username").agg(F.count("*").alias("degree"))
    )
    for endpoint in "ab":
        edges = join_lookup(
            edges, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint
        )
    oriented_edges = materialize(
        edges.selectExpr(
            "if(a_degree <= b_degree, a, b) AS low",
            "if(a_degree <= b_degree, b, a) AS high",
        )
    )
    adjacency = oriented_edges.groupBy("low").agg(F.collect_list("high").alias("above"))
    wedges = adjacency.repartition(
        get_shuffle_partitions(adjacency.sparkSession)
    ).selectExpr("low", "above AS above_low", "explode(above) AS high")
    triangle_nodes = (
        join_lookup(wedges, adjacency.toDF("high", "above_high"), "high")
        .selectExpr(
            "low", "high", "explode(array_intersect(above_low, above_high)) AS top"
        )
        .selectExpr("explode(array(low, high, top)) AS username")
    )
    return (
        graph.nodes.join(degrees, "username", "left")
        .join(
            triangle_nodes.groupBy("username").agg(F.count("*").alias("triangles")),
            "username",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "*", "2 * triangles / greatest(degree * (degree - 1D), 1) AS clustering"
        )
    )


def follow_core_numbers(graph: FollowGraph) -> DataFrame:
    """Return ``(username, degree, core)`` for the graph of mutual follows.

    ``core`` is the largest ``k`` for which the account belongs to a subgraph of minimum degree
    ``k``. Starting from its degree, each node iteratively lowers its estimate to the h-index of
    its neighbours' estimates (the largest ``k`` such that ``k`` of them are at least ``k``) until
    convergence. Neighbours are pre-aggregated by estimate, so window partitions stay small even
    for hubs.
    """
    indexed_graph = graph.numbered()
    mutual_edges = materialize(
        indexed_graph.both_ways().filter("mutual").drop("mutual")
    )
    degrees = mutual_edges.groupBy("src").count().toDF("id", "degree")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("dst").orderBy(F.desc("core"))
    )
    cores = degrees.toDF("id", "core")
    previous_metrics = None
    scratch_table = ScratchTable(mutual_edges.sparkSession)
    with messaging(mutual_edges) as send_messages:
        while previous_metrics != scratch_table.metrics:
            previous_metrics = scratch_table.metrics
            for _ in range(_CHECKPOINT_INTERVAL):
                estimate_counts = (
                    send_messages(cores)
                    .groupBy("dst", "core")
                    .count()
                    .withColumn("at_least", cumulative_count)
                )
                h_index = F.expr("max(least(core, at_least)) AS core")
                cores = estimate_counts.groupBy(F.expr("dst AS id")).agg(h_index)
            cores = scratch_table.write(cores, total=F.sum("core"))
    nodes = indexed_graph.nodes.join(degrees, "id", "left").join(cores, "id", "left")
    return nodes.select("username", "degree", "core").fillna(0)
