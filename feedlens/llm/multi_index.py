"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, so two small codebooks define a fine grid
of cells. A query probes cells in order of summed squared distance to their two centroids until it
has enough candidates, which are then reranked by exact distance.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm import vectors
from feedlens.llm.tasks import to_list_array, prepare_session
from feedlens.scaling.joins import join_lookup
from feedlens.scaling.ordering import get_top_k_per_key
from feedlens.session import get_shuffle_partitions
from feedlens.sources.scratch import ScratchTable, materialize

# Caps the broadcast array of cell sizes at about a million elements.
MAX_CENTROIDS = 1024

_ENTRIES_PER_CELL = 8
_MAX_KMEANS_STEPS = 25
_ROWS_PER_BATCH = 2048
_HIT_SCHEMA = "vec_id BIGINT, score DOUBLE, cell BIGINT"


@dataclass(frozen=True)
class Grid:
    """A pair of codebooks. Cell ``i * len(second) + j`` pairs ``first[i]`` with ``second[j]``."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        """The full vector dimension."""
        return 2 * self.first.shape[1]

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        """Return the cell id for each row of ``matrix``."""
        left, right = np.hsplit(matrix, 2)
        return _assign_to_centroids(left, self.first) * len(
            self.second
        ) + _assign_to_centroids(right, self.second)

    def distances(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of a vector to its codebook's centroids."""
        left, right = np.split(vector[: self.width], 2)
        return ((self.first - left) ** 2).sum(axis=1), ((self.second - right) ** 2).sum(
            axis=1
        )

    def traverse(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, nearest first. The heap holds only the search frontier."""
        rows, columns = (
            sorted(zip(d.tolist(), range(len(d)))) for d in self.distances(vector)
        )
        frontier = [(rows[0][0] + columns[0][0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i][1] * len(columns) + columns[j][1]
            if j + 1 < len(columns):
                heapq.heappush(frontier, (rows[i][0] + columns[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(frontier, (rows[i + 1][0] + columns[0][0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """Index entries ordered by cell and split into partitions of about ``part_rows`` rows.

    A large cell can span several partitions. A query probes cells until it has at least
    ``probe_entries`` candidates.
    """

    grid: Grid
    cell_sizes: np.ndarray
    parts: DataFrame
    part_rows: int
    probe_entries: int


def build_multi_index(
    df: DataFrame,
    recall: float = 0.98,
    sample_rows: int = 32768,
    num_calibration_queries: int = 256,
    k: int = 10,
    part_rows: int | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> MultiIndex:
    """Build the index, fitting the codebooks on at most ``sample_rows`` distinct vectors.

    The required search depth depends on the data, so it is calibrated by running a brute-force
    search for ``num_calibration_queries`` sampled vectors. The index probes enough entries to
    reach the target ``recall`` on their ``k`` true nearest neighbours.

    Rows with a null id, a null or zero vector, or a null or non-finite component are excluded.
    Short vectors are zero-padded. Duplicate rows are all indexed, and other columns are ignored.
    """
    spark = prepare_session(df.sparkSession)
    valid_df = _filter_valid_vectors(df, id_col, vector_col)
    row_count, dim = vectors.get_count_and_dimension(valid_df)
    dim += dim % 2
    sample = _sample_vectors(valid_df, row_count, sample_rows)
    num_centroids = min(math.isqrt(row_count // _ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
    halves = np.hsplit(vectors.as_matrix(sample["vector"], dim), 2)
    grid = Grid(*(_fit_kmeans(half, num_centroids) for half in halves))

    @F.arrow_udf("BIGINT")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(grid.cells(vectors.as_matrix(embeddings, dim)))

    scratch_table = ScratchTable(spark)
    assignment_cols = {
        "cell": assign_cells("vector"),
        "draw": vectors.distribution_hash(),
    }
    entries_df = scratch_table.write(valid_df.withColumns(assignment_cols))
    cell_counts = entries_df.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(grid.first) * len(grid.second), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    part_rows = max(
        math.ceil(row_count / vectors.part_count(row_count, dim, part_rows)), 1
    )
    parts_df = materialize(_partition_entries(entries_df, cell_sizes, dim, part_rows))
    scratch_table.discard()
    index = MultiIndex(grid, cell_sizes, parts_df, part_rows, probe_entries=row_count)
    calibration_queries = sample.take(
        np.arange(min(num_calibration_queries, len(sample)))
    )
    return replace(
        index,
        probe_entries=_estimate_probe_entries(index, calibration_queries, k, recall),
    )


def find_nearest_neighbours(
    index: MultiIndex,
    queries_df: DataFrame,
    k: int = 10,
    tile_queries: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` approximate neighbours per query as ``(query_id, rank, vec_id, score)``.

    The score is the exact Euclidean distance. Invalid queries are filtered out by the same rules
    as indexed vectors. Entries with the query's own id are excluded, and ties go to the smaller
    id. Queries are deduplicated, but different vectors sharing an id each get their own results.
    The result is empty if either input is empty. Each query is routed only to the partitions
    containing its probed cells, and scans those cells in full.
    """
    spark = queries_df.sparkSession
    index_broadcast = spark.sparkContext.broadcast((index.grid, index.cell_sizes))
    min_candidates = max(index.probe_entries, 4 * k)
    part_rows = index.part_rows

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid, cell_sizes = index_broadcast.value
        cell_ends = np.cumsum(cell_sizes)
        size_list = cell_sizes.tolist()
        first_parts = (cell_ends - cell_sizes) // part_rows
        last_parts = (cell_ends - 1) // part_rows
        for batch in batches:
            for row, vector in enumerate(
                vectors.as_matrix(batch["vector"], grid.width)
            ):
                duplicate_count = batch["repeats"][row].as_py() or 0
                cells = _select_probe_cells(
                    grid.traverse(vector), size_list, min_candidates + duplicate_count
                )
                part_ids, cells_by_part = _group_cells_by_part(
                    cells, first_parts[cells], last_parts[cells]
                )
                replicated = batch.take(np.full(len(part_ids), row))
                yield replicated.append_column("part", part_ids).append_column(
                    "cells", cells_by_part
                )

    distinct_queries_df = vectors.distinct_queries(
        _filter_valid_vectors(queries_df, id_col, vector_col)
    )
    # Duplicate entries with the query's own id are excluded, so add them to its probe budget.
    distinct_queries_df = join_lookup(
        distinct_queries_df, _count_duplicate_ids(index.parts), "query_id", "left"
    )
    schema = f"{distinct_queries_df.schema.toDDL()}, part BIGINT, cells ARRAY<INT>"
    repartitioned_df = distinct_queries_df.repartition(
        get_shuffle_partitions(spark), "query"
    )
    requests_df = materialize(
        repartitioned_df.mapInArrow(route_queries, schema).drop("repeats")
    )
    hits_df = vectors.search_in_tiles(
        index.parts, requests_df, partial(_rerank, k=k), _HIT_SCHEMA, tile_queries
    )
    return vectors.top_k_hits(hits_df.drop("cell"), F.asc("score"), k)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return vectors.filter_finite_vectors(df, id_col, vector_col).filter(
        "exists(vector, x -> x != 0)"
    )


def _count_duplicate_ids(parts_df: DataFrame) -> DataFrame:
    """Return ``(query_id, repeats)`` for each duplicated id, counting entries after the first."""
    counts_df = (
        parts_df.selectExpr("explode(ids) AS query_id").groupBy("query_id").count()
    )
    return counts_df.filter("count > 1").selectExpr("query_id", "count - 1 AS repeats")


def _sample_vectors(valid_df: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Sample the distinct vectors with the lowest hashes, prefiltering to avoid a full sort."""
    vector_hash = F.pmod(F.xxhash64("vector"), F.lit(1 << 53))
    candidates_df = valid_df.filter(
        vector_hash / (1 << 53) <= 2 * sample_size / max(row_count, 1)
    )
    distinct_df = candidates_df.groupBy("vector").agg(F.min("id").alias("id"))
    return distinct_df.orderBy(vector_hash, "id").limit(sample_size).toArrow()


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (centroids**2).sum(axis=1)
    batches = np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
    return np.concatenate(
        [(squared_norms - 2 * batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from the first points. Assumes randomly ordered input."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = points[:num_centroids].copy()
    previous_labels = None
    for _ in range(_MAX_KMEANS_STEPS):
        labels = _assign_to_centroids(points, centroids)
        if np.array_equal(labels, previous_labels):
            break
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.array(
            [np.bincount(labels, values, len(centroids)) for values in points.T]
        )
        np.divide(sums.T, cluster_sizes, out=centroids, where=cluster_sizes > 0)
        previous_labels = labels
    return centroids


def _partition_entries(
    entries_df: DataFrame, cell_sizes: np.ndarray, dim: int, part_rows: int
) -> DataFrame:
    """Range-partition entries evenly by cell, using a hash-based offset within each cell."""

    def pack_partition(part: pa.Table) -> pa.Table:
        entry_matrix = vectors.as_matrix(part["vector"], dim)
        ids = part["id"].to_numpy()
        cells = part["cell"].to_numpy()
        return vectors.pack_part(
            part["part"][0].as_py(), ids=ids, cells=cells, exact=entry_matrix
        )

    layout = {
        "cell": np.arange(len(cell_sizes)),
        "size": cell_sizes,
        "start": np.cumsum(cell_sizes) - cell_sizes,
    }
    cells_df = entries_df.sparkSession.createDataFrame(
        pa.table(layout).filter(cell_sizes > 0)
    )
    schema = "part BIGINT, ids ARRAY<BIGINT>, cells ARRAY<BIGINT>, exact ARRAY<DOUBLE>"
    return (
        entries_df.join(F.broadcast(cells_df), "cell")
        .selectExpr(
            "id",
            "vector",
            "cell",
            f"(start + pmod(draw, size)) div {part_rows} AS part",
        )
        .groupBy("part")
        .applyInArrow(pack_partition, schema)
    )


def _estimate_probe_entries(
    index: MultiIndex, queries: pa.Table, k: int, recall: float
) -> int:
    """Estimate how many entries a search must probe to reach the target ``recall``."""
    tile = pa.table(
        {
            "query_id": queries["id"],
            "query": np.arange(len(queries)),
            "vector": queries["vector"],
        }
    )
    hits_df = vectors.search_all_parts(
        index.parts, tile, partial(_rerank, k=k), _HIT_SCHEMA
    )
    ground_truth = get_top_k_per_key(
        hits_df, ["query"], ["score", "vec_id"], k
    ).toArrow()
    query_indices = ground_truth["query"].to_numpy()
    cells = ground_truth["cell"].to_numpy()
    probe_depths = []
    for i, vector in enumerate(vectors.as_matrix(queries["vector"], index.grid.width)):
        distances = np.add.outer(*index.grid.distances(vector)).ravel()
        probe_depths += [
            index.cell_sizes @ (distances < distances[cell])
            for cell in cells[query_indices == i]
        ]
    return int(np.quantile(probe_depths or [0], recall, method="higher")) + 1


def _select_probe_cells(
    cells_by_distance: Iterator[int], cell_sizes: list[int], probe_budget: int
) -> np.ndarray:
    cells = []
    for cell in cells_by_distance:
        if cell_sizes[cell]:
            cells.append(cell)
            probe_budget -= cell_sizes[cell]
            if probe_budget <= 0:
                break
    return np.sort(np.array(cells, np.int32))


def _group_cells_by_part(
    cells: np.ndarray, first_parts: np.ndarray, last_parts: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return partition ids and the cells in each, given sorted cells and their partition ranges."""
    spans_parts = first_parts < last_parts
    part_ranges = map(np.arange, first_parts[spans_parts], last_parts[spans_parts] + 1)
    part_ids = np.unique(np.concatenate([first_parts, *part_ranges]))
    bounds = zip(
        np.searchsorted(last_parts, part_ids),
        np.searchsorted(first_parts, part_ids, "right"),
    )
    return pa.array(part_ids), to_list_array(
        [cells[start:end] for start, end in bounds], np.int32
    )


def _rerank(
    tile: pa.Table, part: dict[str, np.ndarray], k: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield each query's ``k`` nearest entries in the partition, limited to ``cells`` if present."""
    ids, cells = part["ids"], part["cells"]
    entry_matrix = part["exact"].reshape(len(ids), -1)
    query_matrix = vectors.as_matrix(tile["vector"], entry_matrix.shape[1])
    entry_matrix = np.pad(
        entry_matrix, [(0, 0), (0, query_matrix.shape[1] - entry_matrix.shape[1])]
    )
    for row, query_id in enumerate(tile["query_id"].to_pylist()):
        is_candidate = ids != query_id
        if "cells" in tile.column_names:
            is_candidate &= np.isin(cells, tile["cells"][row].values.to_numpy())
        candidates = np.flatnonzero(is_candidate)
        diffs = entry_matrix.take(candidates, axis=0)
        diffs -= query_matrix[row]
        scores = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        top_k = np.lexsort((ids[candidates], scores))[:k]
        yield {
            "vec_id": ids[candidates[top_k]],
            "score": scores[top_k],
            "cell": cells[candidates[top_k]],
        }
