"""Weakly and strongly connected components of the follow graph."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.graph.blocks import blocked
from feedlens.graph.model import FollowGraph, relabel
from feedlens.scaling.joins import join_lookup
from feedlens.sources.scratch import ScratchTable, materialize

_CHECKPOINT_INTERVAL = 3


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Return ``(id, label)`` with the lowest id that can reach each endpoint, including its own.

    Combines label propagation with pointer jumping: each node adopts the label of its label. Long
    chains therefore converge in far fewer iterations than their length.
    """
    endpoints = edges.selectExpr("explode(array(src, dst)) AS id").distinct()
    labels = materialize(endpoints).selectExpr("id", "id AS label")
    last_two_steps = range(_CHECKPOINT_INTERVAL - 1, _CHECKPOINT_INTERVAL + 1)
    is_latest = f"age = {_CHECKPOINT_INTERVAL}"
    # Labels never increase, so an unchanged sum means that no label has changed.
    label_delta = F.expr(f"sum(cast(if({is_latest}, label, -label) AS DECIMAL(28)))")
    table = ScratchTable(edges.sparkSession)
    # Add self-loops so that each node keeps its label unless it receives a lower one.
    with blocked(edges.select("src", "dst").union(labels)) as blocks:
        while True:
            labels = table.write(
                blocks.lowest(labels, last_two_steps), changed=label_delta
            )
            labels = labels.filter(is_latest).drop("age")
            if not table.metrics["changed"]:
                return labels
            labels = relabel(labels, labels)


def follow_components(graph: FollowGraph) -> DataFrame:
    """Return the weakly connected components as ``(username, component, component_size)``."""
    numbered = graph.numbered()
    return numbered.name_groups(
        _propagate_min_labels(materialize(numbered.both_ways())), "component"
    )


def follow_strong_components(graph: FollowGraph) -> DataFrame:
    """Return the strongly connected components as ``(username, component, component_size)``.

    Each pass finds every node's lowest ancestor and lowest descendant. Where they are the same
    node, that node's component is resolved. All members of a component share both values, so edges
    whose endpoints differ on either are dropped, leaving a much smaller graph for the next pass.
    """
    numbered = graph.numbered()
    edges = numbered.edges
    edge_table = ScratchTable(edges.sparkSession)
    resolved = []
    while True:
        # Even ids encode the graph and odd ids its reverse, so one search covers both directions.
        combined_edges = edges.selectExpr(
            "stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1) AS (src, dst)"
        )
        min_labels = materialize(
            _propagate_min_labels(combined_edges)
            .groupBy(F.expr("id div 2 AS id"))
            .agg(
                F.expr("max(if(id % 2 = 0, label div 2, NULL)) AS ancestor"),
                F.expr("max(if(id % 2 = 1, label div 2, NULL)) AS descendant"),
            )
        )
        resolved.append(
            min_labels.filter("ancestor = descendant").selectExpr(
                "id", "ancestor AS label"
            )
        )
        unresolved = min_labels.filter("ancestor != descendant")
        edges = join_lookup(edges, unresolved.withColumnRenamed("id", "src"), "src")
        join_keys = ["dst", "ancestor", "descendant"]
        edges = join_lookup(edges, unresolved.toDF(*join_keys), join_keys, "left_semi")
        edges = edge_table.write(edges.select("src", "dst"), size=F.count("*"))
        if not edge_table.metrics["size"]:
            return numbered.name_groups(reduce(DataFrame.union, resolved), "component")
