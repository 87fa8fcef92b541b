"""Modularity-based community detection using a parallel variant of the Louvain method.

Nodes move to the neighbouring community with the highest modularity gain. Communities are then
aggregated into the nodes of a smaller graph, and the process repeats. All decisions are based on
hashes and integer sums, so the result is deterministic on any cluster.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.graph.blocks import Block, BlockedGraph, Values, blocked, find_run_starts
from feedlens.graph.model import FollowGraph, relabel
from feedlens.scaling.joins import join_lookup
from feedlens.sources.scratch import ScratchTable, materialize

# Moving all nodes at once makes neighbours oscillate between communities, so only this fraction
# moves per sweep. It shrinks by the backoff factor whenever a sweep fails to improve modularity.
_MOVE_FRACTION = 0.7
_BACKOFF_FACTOR = 0.6
# A level ends after this many consecutive sweeps with a relative modularity gain below the minimum.
_MAX_IDLE_SWEEPS = 2
_MIN_SWEEP_GAIN = 0.04


def follow_communities(graph: FollowGraph, min_gain: float = 0.1) -> DataFrame:
    """Return ``(username, community, community_size)``, treating follows as undirected.

    Aggregation stops at the first level whose relative modularity gain is at most ``min_gain``.
    A final refinement pass then lets individual accounts change community.
    """
    numbered = graph.numbered()
    edges = materialize(numbered.both_ways().selectExpr("src", "dst", "1L AS weight"))
    total_degree = edges.count()
    if not total_degree:
        return numbered.name_groups(
            edges.selectExpr("src AS id", "src AS label"), "community"
        )

    seeds = count()
    labels, modularity = _move_nodes(edges, None, total_degree, seeds)
    level_edges, level_labels = edges, labels
    while True:
        level_edges = materialize(_aggregate_communities(level_edges, level_labels))
        prev_modularity = modularity
        level_labels, modularity = _move_nodes(level_edges, None, total_degree, seeds)
        labels = relabel(labels, level_labels)
        if modularity - prev_modularity <= min_gain * modularity:
            break
    labels, _ = _move_nodes(edges, labels, total_degree, seeds)
    return numbered.name_groups(labels, "community")


def _move_nodes(
    edges: DataFrame,
    initial_labels: DataFrame | None,
    total_degree: int,
    seeds: Iterator[int],
) -> tuple[DataFrame, float]:
    """Run the local moving phase and return the best ``(id, label)`` found and its modularity.

    Without ``initial_labels``, each node starts in its own community.
    """
    degrees = edges.groupBy(F.expr("src AS id")).agg(F.expr("sum(weight) AS degree"))
    nodes = (
        degrees.selectExpr("*", "id AS label")
        if initial_labels is None
        else degrees.join(initial_labels, "id")
    )
    self_loop_weight = edges.filter("src = dst").agg(F.sum("weight")).first()[0] or 0
    best_table = ScratchTable(edges.sparkSession)
    trial_table = ScratchTable(edges.sparkSession)
    best_modularity = -1.0
    move_fraction = _MOVE_FRACTION
    idle_sweeps = 0
    with blocked(edges.filter("src != dst")) as blocks:
        while (
            idle_sweeps < _MAX_IDLE_SWEEPS and best_table.metrics.get("restless") != 0
        ):
            seed = next(seeds)
            trial = trial_table.write(
                _propose_moves(nodes, blocks, total_degree, seed),
                inside=F.sum("inside"),
                squares=F.expr(
                    "sum(cast(degree AS DECIMAL(18)) * cast(volume AS DECIMAL(18)))"
                ),
                restless=F.expr("count_if(wish != label)"),
            )
            internal_weight = self_loop_weight + trial_table.metrics["inside"]
            modularity = (
                internal_weight * total_degree - int(trial_table.metrics["squares"])
            ) / total_degree**2
            idle_sweeps = (
                idle_sweeps + 1
                if modularity - best_modularity <= _MIN_SWEEP_GAIN * abs(modularity)
                else 0
            )
            if modularity > best_modularity:
                best, best_modularity, best_table, trial_table = (
                    trial,
                    modularity,
                    trial_table,
                    best_table,
                )
            else:
                move_fraction *= _BACKOFF_FACTOR
            should_move = (
                f"pmod(xxhash64(id, {seed}), 1000) < {int(1000 * move_fraction)}"
            )
            nodes = best.selectExpr(
                "id", "degree", f"if({should_move}, wish, label) AS label"
            )
    trial_table.discard()
    return best.select("id", "label"), best_modularity


def _propose_moves(
    nodes: DataFrame, blocks: BlockedGraph, total_degree: int, seed: int
) -> DataFrame:
    """Return each node's best community as ``wish``, with the terms of the current modularity."""
    node_state = join_lookup(
        nodes, nodes.groupBy("label").agg(F.expr("sum(degree) AS volume")), "label"
    )
    node_state = node_state.selectExpr(
        "id", "degree", "label", "volume", f"xxhash64(label, {seed}) luck"
    )
    gain = (
        f"weight - double(degree) * (volume - if(is_own, degree, 0)) / {total_degree}"
    )
    return (
        _compute_community_weights(node_state, blocks, total_degree)
        .groupBy("id", "degree", "label", "volume")
        .agg(F.expr("sum(weight) AS weight"), F.expr("bool_or(is_own) AS is_own"))
        .groupBy("id", "degree")
        .agg(
            F.expr(
                f"max_by(label, struct({gain}, is_own, xxhash64(label, {seed}))) AS wish"
            ),
            F.expr("max(label) FILTER (WHERE is_own) AS label"),
            F.expr("max(volume) FILTER (WHERE is_own) AS volume"),
            F.expr("max(weight) FILTER (WHERE is_own) AS inside"),
        )
    )


def _compute_community_weights(
    node_state: DataFrame, blocks: BlockedGraph, total_degree: int
) -> DataFrame:
    """Compute each node's edge ``weight`` into its own community and the best alternative.

    A hot node's edges span several blocks, so it gets partial weights for all adjacent communities.
    """
    layout = blocks.layout
    column_names = ["id", "degree", "label", "volume", "weight"]

    def compute_block_weights(block_id: int, block: Block, nodes: Values) -> pa.Table:
        degree, label, volume, tiebreaker = nodes.columns
        # Identify nodes by their index in the block, and communities by the index of one member.
        _, representatives, community = np.unique(
            label, return_index=True, return_inverse=True
        )
        node = np.searchsorted(nodes.ids, block.sources)[block.senders]
        dst_community = representatives[
            community[np.searchsorted(nodes.ids, block.targets)]
        ]
        pair_keys = node * len(label) + np.repeat(
            dst_community, np.diff(block.starts, append=len(node))
        )
        order = np.argsort(pair_keys)
        starts = find_run_starts(pair_keys[order])
        weight = np.add.reduceat(block.weights[order], starts)
        node, member = np.divmod(pair_keys[order[starts]], len(label))

        is_hot = layout.is_hot(nodes.ids)[node]
        is_own = label[node] == label[member]
        gain = weight - degree[node].astype(float) * volume[member] / total_degree
        best = np.flatnonzero(~is_hot & ~is_own)
        for score in (gain, tiebreaker[member]):
            starts = find_run_starts(node[best])
            max_score = np.maximum.reduceat(score[best], starts)
            best = best[
                score[best] == np.repeat(max_score, np.diff(starts, append=len(best)))
            ]
        internal_weight = np.zeros_like(degree)
        internal_weight[node[is_own & ~is_hot]] = weight[is_own & ~is_hot]

        local_nodes = np.flatnonzero(nodes.ids % layout.blocks == block_id)
        candidates = np.append(best, np.flatnonzero(is_hot))
        node = np.append(local_nodes, node[candidates])
        member = np.append(local_nodes, member[candidates])
        weight = np.append(internal_weight[local_nodes], weight[candidates])
        columns = [nodes.ids[node], degree[node], label[member], volume[member], weight]
        return pa.table(
            [*columns, np.arange(len(node)) < len(local_nodes)],
            [*column_names, "is_own"],
        )

    schema = ", ".join([*(f"{name} BIGINT" for name in column_names), "is_own BOOLEAN"])
    return blocks.with_neighbours(node_state, compute_block_weights, schema)


def _aggregate_communities(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum edge weights between communities. Edges within a community become a self-loop."""
    for endpoint in ("src", "dst"):
        edges = join_lookup(edges, labels.toDF(endpoint, "label"), endpoint).drop(
            endpoint
        )
        edges = edges.withColumnRenamed("label", endpoint)
    return edges.groupBy("src", "dst").agg(F.expr("sum(weight) AS weight"))
