"""Connected components of an edge list, using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.scaling.joins import join_lookup
from feedlens.sources.scratch import ScratchTable, materialize


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for every node connected to another node in ``edges (a, b)``.

    Two nodes share a label if and only if a path connects them, and the label is a node of their
    component. Each iteration merges every node into the minimum of itself and its neighbors under
    a new pseudo-random ordering. This roughly halves even a path graph, and no task has to hold
    all edges of a node.
    """
    edge_checkpoint = ScratchTable(edges.sparkSession)
    labels = edges.selectExpr("a AS node", "b AS label").limit(0)
    contractions = []
    while True:
        canonical_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = edge_checkpoint.write(canonical_edges.distinct(), size=F.count("*"))
        if not edge_checkpoint.metrics["size"]:
            break
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
        )
        min_candidate = F.min_by(
            "choice", F.xxhash64(F.lit(len(contractions)), "choice")
        )
        parents = materialize(
            candidates.groupBy("node").agg(min_candidate.alias("leader"))
        )
        contractions.append(parents)
        edges = join_lookup(edges, parents.toDF("a", "new_a"), "a")
        edges = join_lookup(edges, parents.toDF("b", "new_b"), "b").selectExpr(
            "new_a AS a", "new_b AS b"
        )
    edge_checkpoint.discard()
    for parents in reversed(contractions):
        labels = join_lookup(
            parents, labels.toDF("leader", "label"), "leader", "left"
        ).selectExpr("node", "coalesce(label, leader) AS label")
    return labels
