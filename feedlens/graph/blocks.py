"""Block-partitioned message passing for large graphs.

Nodes are partitioned into blocks by id. Each block's edges are packed into arrays and cached once.
Each iteration then shuffles one message of arrays per pair of blocks, whereas a join would shuffle
one row per edge. To mitigate skew, a hot node's edges are partitioned by destination and its values
are replicated to every block.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.scaling.hot_keys import collect_hot_keys
from feedlens.session import get_shuffle_partitions
from feedlens.sources.scratch import ScratchTable

# Pickle this module by value so its helpers work on executors without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGES_PER_BLOCK = 3_000_000
# Using more partitions than blocks reduces the chance that two blocks hash to the same task.
_PARTITIONS_PER_BLOCK = 4
_MESSAGE_SCHEMA = "block BIGINT, age BIGINT, ids BINARY, values BINARY"


class Values(NamedTuple):
    """Node ``ids`` and their values. ``columns`` has shape ``(num_value_columns, num_nodes)``."""

    ids: np.ndarray
    columns: np.ndarray

    def take(self, indexer: np.ndarray) -> "Values":
        """Select nodes by boolean mask or index array."""
        return Values(self.ids[indexer], self.columns[:, indexer])


class Block(NamedTuple):
    """A block's edges, sorted by target block and target id.

    ``sources`` and ``targets`` hold distinct ids, and ``degrees`` holds each source's out-degree
    in the full graph. For each edge, ``senders`` holds an index into ``sources`` and, in a weighted
    graph, ``weights`` holds its weight. ``starts`` holds the offset of each target's first edge.
    """

    sources: np.ndarray
    degrees: np.ndarray
    targets: np.ndarray
    starts: np.ndarray
    senders: np.ndarray
    weights: np.ndarray


_ARRAY_TYPES = dict.fromkeys(Block._fields, "int64") | {
    "starts": "int32",
    "senders": "int32",
}

Message = tuple[int, int, Values]


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))


class BlockLayout(NamedTuple):
    """Partitioning scheme: the number of ``blocks`` and the out-degree of each ``hot`` node."""

    blocks: int
    hot: dict[int, int]

    def is_hot(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the hot nodes, whose edges are distributed across all blocks."""
        return np.isin(ids, np.fromiter(self.hot, np.int64))

    def address(self, values: Values, step: int = 0) -> Iterator[Message]:
        """Partition values into one message per block, replicating hot nodes to every block."""
        block_ids = np.where(
            self.is_hot(values.ids), self.blocks, values.ids % self.blocks
        )
        order = np.argsort(block_ids, kind="stable")
        *indices_by_block, hot_indices = np.split(
            order, np.searchsorted(block_ids[order], np.arange(self.blocks) + 1)
        )
        for block_id, indices in enumerate(indices_by_block):
            yield block_id, step, values.take(np.concatenate([indices, hot_indices]))


def _serialize_messages(messages: Iterable[Message]) -> pa.Table:
    field_types = {
        "block": pa.int64(),
        "age": pa.int64(),
        "ids": pa.binary(),
        "values": pa.binary(),
    }
    rows = [
        {
            "block": block_id,
            "age": step,
            "ids": ids.tobytes(),
            "values": columns.tobytes(),
        }
        for block_id, step, (ids, columns) in messages
        if len(ids)
    ]
    return pa.Table.from_pylist(rows, pa.schema(field_types))


def _aggregate_messages(
    messages: pa.Table, dtype: str, reducer: np.ufunc
) -> dict[int, Values]:
    """Aggregate message values per node, returning them keyed by step and sorted by node id."""
    chunks_by_step, aggregated = {}, {}
    for message in messages.to_pylist():
        ids = np.frombuffer(message["ids"], np.int64)
        columns = np.frombuffer(message["values"], dtype).reshape(-1, len(ids))
        chunks_by_step.setdefault(message["age"], []).append((ids, columns))
    for step, chunks in chunks_by_step.items():
        values = Values(*map(np.hstack, zip(*chunks, strict=True)))
        ids, columns = values.take(np.argsort(values.ids, kind="stable"))
        starts = find_run_starts(ids)
        aggregated[step] = Values(
            ids[starts], reducer.reduceat(columns, starts, axis=1)
        )
    return aggregated


def _pack_block(edges: pa.Table, layout: BlockLayout) -> pa.Table:
    src, dst = (edges[endpoint].to_numpy() for endpoint in ("src", "dst"))
    order = np.lexsort((dst, dst % layout.blocks))
    sources, source_indices, degrees = np.unique(
        src[order], return_inverse=True, return_counts=True
    )
    is_hot = layout.is_hot(sources)
    degrees[is_hot] = [layout.hot[node] for node in sources[is_hot]]
    starts = find_run_starts(dst[order])
    weights = (
        edges["weight"].to_numpy()[order]
        if "weight" in edges.column_names
        else order[:0]
    )
    block = Block(
        sources, degrees, dst[order[starts]], starts, source_indices, weights
    )._asdict()
    arrays = {
        name: [block[name].astype(dtype).tobytes()]
        for name, dtype in _ARRAY_TYPES.items()
    }
    return pa.table({"block": edges["block"][:1], **arrays})


def _unpack_block(packed_block: pa.Table) -> Block:
    row = packed_block.to_pylist()[0] if len(packed_block) else {}
    return Block(
        *(
            np.frombuffer(row.get(name, b""), dtype)
            for name, dtype in _ARRAY_TYPES.items()
        )
    )


def _propagate_values(
    block: Block, values: Values, reducer: np.ufunc, damping: float | None
) -> Values:
    """Propagate the given node values along a block's edges and aggregate them by target."""
    identity = np.iinfo(np.int64).max if reducer is np.minimum else 0
    value_indices = np.searchsorted(values.ids, block.sources).clip(
        max=len(values.ids) - 1
    )
    sent = np.where(
        values.ids[value_indices] == block.sources,
        values.columns[:, value_indices],
        identity,
    )
    if damping is not None:
        sent = sent * (damping / block.degrees)
    received = np.array(
        [reducer.reduceat(row[block.senders], block.starts) for row in sent]
    )
    return Values(block.targets, received).take((received != identity).any(axis=0))


class BlockedGraph:
    """A graph cached as edge blocks. Methods take one row per node: ``id``, then value columns."""

    def __init__(
        self, packed_blocks: DataFrame, layout: BlockLayout, num_partitions: int
    ):
        self._packed = packed_blocks
        self._partitions = num_partitions
        self.layout = layout

    def walk(self, scores: DataFrame, steps: range, damping: float) -> DataFrame:
        """Return random walk scores after each step in ``steps``, with the step number as ``age``.

        In each step, a node distributes a ``damping`` fraction of its scores evenly over its
        outgoing edges. The remainder is discarded, as are the scores of dangling nodes.
        """
        return self._spread(scores, steps, "DOUBLE", np.add, damping)

    def lowest(self, labels: DataFrame, steps: range) -> DataFrame:
        """Return the minimum integer label propagated to each node at each step in ``steps``."""
        return self._spread(labels, steps, "BIGINT", np.minimum, None)

    def with_neighbours(
        self,
        nodes: DataFrame,
        process_block: Callable[[int, Block, Values], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``process_block(block_id, block, values)`` to each block of an undirected graph.

        ``values`` holds the integer values from ``nodes`` for the block's own nodes and all their
        neighbours, sorted by id. Every edge endpoint must be present in ``nodes``.
        """
        layout = self.layout

        def send_to_neighbours(
            block_id: int, block: Block, values: Values
        ) -> Iterator[Message]:
            yield block_id, 0, values
            value_indices = np.searchsorted(values.ids, block.sources)
            target_offsets = np.searchsorted(
                block.targets % layout.blocks, np.arange(1, layout.blocks)
            )
            edge_offsets = np.append(block.starts, len(block.senders))[target_offsets]
            for target_block_id, source_indices in enumerate(
                np.split(block.senders, edge_offsets)
            ):
                if target_block_id != block_id:
                    yield target_block_id, 0, values.take(
                        value_indices[np.flatnonzero(np.bincount(source_indices))]
                    )

        def make_cogroup_func(
            block_func: Callable[[int, Block, Values], pa.Table],
        ) -> Callable:
            def apply(messages: pa.Table, packed_block: pa.Table) -> pa.Table:
                values = _aggregate_messages(messages, "int64", np.minimum)[0]
                return block_func(
                    messages["block"][0].as_py(), _unpack_block(packed_block), values
                )

            return apply

        messages = self._parcels(nodes, "int64")
        neighbour_messages = self._deliver(
            messages,
            make_cogroup_func(
                lambda *args: _serialize_messages(send_to_neighbours(*args))
            ),
            _MESSAGE_SCHEMA,
        )
        return self._deliver(
            neighbour_messages, make_cogroup_func(process_block), schema
        )

    def _spread(
        self,
        nodes: DataFrame,
        steps: range,
        sql_type: str,
        reducer: np.ufunc,
        damping: float | None,
    ) -> DataFrame:
        layout = self.layout
        value_columns = nodes.columns[1:]
        dtype = {"DOUBLE": "float64", "BIGINT": "int64"}[sql_type]

        def make_step_func(current_step: int) -> Callable:
            def run_step(messages: pa.Table, packed_block: pa.Table) -> pa.Table:
                outgoing = []
                for step, values in _aggregate_messages(
                    messages, dtype, reducer
                ).items():
                    if step in steps:
                        outgoing.append((messages["block"][0].as_py(), step, values))
                    if step == current_step and len(packed_block):
                        received = _propagate_values(
                            _unpack_block(packed_block), values, reducer, damping
                        )
                        outgoing.extend(layout.address(received, step + 1))
                return _serialize_messages(outgoing)

            return run_step

        def messages_to_rows(messages: pa.Table) -> pa.Table:
            tables = []
            for step, values in _aggregate_messages(messages, dtype, reducer).items():
                local_values = values.take(
                    values.ids % layout.blocks == messages["block"][0].as_py()
                )
                columns = [
                    local_values.ids,
                    *local_values.columns,
                    np.full(len(local_values.ids), step),
                ]
                tables.append(pa.table(columns, ["id", *value_columns, "age"]))
            return pa.concat_tables(tables)

        messages = self._parcels(nodes, dtype)
        for step in range(steps[-1]):
            messages = self._deliver(messages, make_step_func(step), _MESSAGE_SCHEMA)
        schema = ", ".join(
            [
                "id BIGINT",
                *(f"{name} {sql_type}" for name in value_columns),
                "age BIGINT",
            ]
        )
        grouped_messages = messages.repartition(self._partitions, "block").groupBy(
            "block"
        )
        return grouped_messages.applyInArrow(messages_to_rows, schema)

    def _parcels(self, nodes: DataFrame, dtype: str) -> DataFrame:
        layout = self.layout

        def rows_to_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, *columns = (column.to_numpy() for column in batch.columns)
                values = Values(ids.astype(np.int64), np.array(columns, dtype))
                yield from _serialize_messages(layout.address(values)).to_batches()

        return nodes.mapInArrow(rows_to_messages, _MESSAGE_SCHEMA)

    def _deliver(
        self, messages: DataFrame, cogroup_func: Callable, schema: str
    ) -> DataFrame:
        grouped_messages = messages.repartition(self._partitions, "block").groupBy(
            "block"
        )
        return grouped_messages.cogroup(self._packed.groupBy("block")).applyInArrow(
            cogroup_func, schema
        )


@contextmanager
def blocked(edges: DataFrame) -> Iterator[BlockedGraph]:
    """Cache ``edges (src, dst)`` as blocks. Ids must be integers; ``weight`` is optional.

    ``edges`` is scanned twice, and again if a cached block is lost. Results must be materialized
    before the ``with`` block exits.
    """
    spark = edges.sparkSession
    scratch_table = ScratchTable(spark)
    shuffle_partitions = get_shuffle_partitions(spark)
    out_degrees = edges.groupBy(F.expr("src AS _key")).agg(F.expr("count(*) AS load"))
    hot_degrees = {
        row["_key"]: row.load
        for row in collect_hot_keys(
            scratch_table.write(out_degrees, size=F.sum("load")), shuffle_partitions
        )
    }
    scratch_table.discard()
    num_full_blocks = (scratch_table.metrics["size"] or 0) // _EDGES_PER_BLOCK
    layout = BlockLayout(
        max(
            min(shuffle_partitions, spark.sparkContext.defaultParallelism),
            num_full_blocks + 1,
        ),
        hot_degrees,
    )
    num_partitions = layout.blocks * (_PARTITIONS_PER_BLOCK if num_full_blocks else 1)
    partition_key = F.when(
        F.col("src").isin(list(hot_degrees)), F.col("dst")
    ).otherwise(F.col("src"))
    schema = ", ".join(["block BIGINT", *(f"{name} BINARY" for name in Block._fields)])
    packed_blocks = (
        edges.withColumn(
            "block", F.pmod(partition_key, F.lit(layout.blocks)).cast("bigint")
        )
        .repartition(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(lambda block_edges: _pack_block(block_edges, layout), schema)
        .repartition(num_partitions, "block")
        .sortWithinPartitions("block")
        .persist()
    )
    try:
        # Spark only knows a cached table's partitioning once the cache is materialized.
        packed_blocks.count()
        yield BlockedGraph(packed_blocks, layout, num_partitions)
    finally:
        packed_blocks.unpersist()
