"""Helpers shared by both vector searches: index partitions (parts) and query batches (tiles).

Neither the index nor the full query set is broadcast or collected, since both grow with the data.
A task holds one query tile at a time and a bounded number of parts.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tasks import to_list_array
from feedlens.scaling.joins import join_lookup
from feedlens.scaling.ordering import get_top_k_per_key
from feedlens.sources.scratch import materialize

_VALUES_PER_PART = 1 << 19
_QUERY_SCHEMA = "query_id BIGINT, query BIGINT"

SearchFn = Callable[[pa.Table, dict[str, np.ndarray]], Iterable[dict[str, np.ndarray]]]


def filter_finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``(id, vector)`` for rows with a non-null id and a finite vector, cast to doubles."""
    return df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    ).filter("id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))")


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension (at least 1)."""
    count, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return count, dim or 1


def part_count(count: int, dim: int, rows_per_part: int | None) -> int:
    """Return the number of parts for ``count`` vectors, at ``rows_per_part`` or a few MB each."""
    return max(
        math.ceil(count / (rows_per_part or max(_VALUES_PER_PART // dim, 1024))), 1
    )


def distribution_hash() -> Column:
    """Return a hash that distributes rows evenly, even when ids are skewed."""
    return F.xxhash64("id", "vector", F.spark_partition_id())


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector or ``dim`` if larger."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def pack_part(part: int, **arrays: np.ndarray) -> pa.Table:
    """Pack an index part into a single row, with each array flattened into a list column."""
    list_cols = {
        name: to_list_array([values.ravel()], values.dtype)
        for name, values in arrays.items()
    }
    return pa.table({"part": [part], **list_cols})


def unpack_part(parts: pa.Table | pa.RecordBatch, row: int) -> dict[str, np.ndarray]:
    """Return the flattened arrays of one packed part, keyed by column name."""
    list_cols = [field.name for field in parts.schema if pa.types.is_list(field.type)]
    return {name: parts[name][row].values.to_numpy() for name in list_cols}


def distinct_queries(vectors: DataFrame) -> DataFrame:
    """Return distinct ``(query_id, vector, query)`` rows.

    ``query`` is a hash that distinguishes different vectors with the same id.
    """
    queries = vectors.distinct().withColumn("query", F.xxhash64("id", "vector"))
    return queries.withColumnRenamed("id", "query_id")


def search_in_tiles(
    parts: DataFrame,
    requests: DataFrame,
    search_fn: SearchFn,
    hit_schema: str,
    tile_size: int,
) -> DataFrame:
    """Search each request's target part, returning the query and ``hit_schema`` fields per hit.

    A part's requests are split into tiles of about ``tile_size`` queries. The part is replicated
    for each tile, which spreads a hot part across many tasks. ``search_fn`` takes a tile and the
    part's arrays and yields the hits for each request in order, as one array per field.
    """
    num_tiles = F.ceil(F.count("*") / tile_size).alias("tiles")
    tile_counts = materialize(requests.groupBy("part").agg(num_tiles))
    tiled_requests = join_lookup(requests, tile_counts, "part").withColumn(
        "tile", F.pmod("query", "tiles")
    )
    replicas = parts.join(tile_counts.toDF("part", "copies"), "part").selectExpr(
        *parts.columns, "explode(sequence(0L, copies - 1)) AS tile"
    )
    cogrouped = tiled_requests.groupBy("part", "tile").cogroup(
        replicas.groupBy("part", "tile")
    )
    return cogrouped.applyInArrow(
        lambda tile, part: _search_part(tile, part, search_fn),
        f"{_QUERY_SCHEMA}, {hit_schema}",
    )


def search_all_parts(
    parts: DataFrame, tile: pa.Table, search_fn: SearchFn, hit_schema: str
) -> DataFrame:
    """Like :func:`search_in_tiles`, but broadcast one bounded tile to all parts, with no shuffle."""
    broadcast_tile = parts.sparkSession.sparkContext.broadcast(tile)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from _search_part(
                    broadcast_tile.value, batch[row:], search_fn
                ).to_batches()

    return parts.mapInArrow(search_batches, f"{_QUERY_SCHEMA}, {hit_schema}")


def _search_part(
    tile: pa.Table, part: pa.Table | pa.RecordBatch, search_fn: SearchFn
) -> pa.Table:
    if not tile.num_rows or not part.num_rows:
        return pa.table({})
    results = list(search_fn(tile, unpack_part(part, 0)))
    query_indices = np.repeat(
        np.arange(len(results)), [len(hits["vec_id"]) for hits in results]
    )
    query_cols = {
        name: tile[name].take(query_indices) for name in ("query_id", "query")
    }
    hit_cols = {
        name: np.concatenate([hits[name] for hits in results]) for name in results[0]
    }
    return pa.table(query_cols | hit_cols)


def top_k_hits(hits: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top ``k`` hits per query with their ``rank``. Ties go to the smaller ``vec_id``."""
    ranked = get_top_k_per_key(
        hits, ["query_id", "query"], [order_by, "vec_id"], k, "rank"
    )
    hit_cols = hits.drop("query_id", "query").columns
    return ranked.select("query_id", F.col("rank").cast("int"), *hit_cols)
