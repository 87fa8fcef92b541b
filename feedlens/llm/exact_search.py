"""Exact top-k search by integer inner product, using vector-approximation files (VA-files).

Each file stores the exact vectors along with their quantized grid cells, at one byte per component.
Scanning the cells gives a lower and an upper bound on every score. Exact vectors are then scored in
descending order of upper bound until no remaining vector can enter the top k (Weber et al.,
"A quantitative analysis and performance study for similarity-search methods in high-dimensional
spaces", 1998). Distance here is the negated score, so its lower bound is the score's upper bound.

Only the cells are scanned for every query. Their bounds give each query a pruning threshold,
``floor``, which is a lower bound on its kth best score over the whole table. Exact vectors are read
only from files that can reach it. Barring ties, that is a small multiple of k files, regardless of
the total file count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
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
from feedlens.sources.scratch import materialize

_CELLS = 128
_FILES_PER_BAND = 32
_QUERIES_PER_SCAN = 64
_ROUNDING_TOLERANCE = 1e-9
_MAX_SCORE = 2**63 - 1


@dataclass(frozen=True)
class ApproximationFiles:
    """A partitioned VA-file index.

    ``parts`` has one row per file, with ``ids``, ``marks`` (cell boundaries), ``cells`` (quantized
    vectors) and ``exact`` vectors.
    """

    parts: DataFrame
    part_count: int
    scale: int


def build_approximation_files(
    df: DataFrame,
    scale: int = 1024,
    part_rows: int | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> ApproximationFiles:
    """Build a VA-file index, storing each vector component x as the integer floor(``scale`` * x).

    Rows with a null id, a null vector or a null or non-finite component are dropped. Short or empty
    vectors are zero-padded, and components and scores are clamped to the 64-bit range. Duplicate
    rows are preserved, and other columns are ignored.
    """
    prepare_session(df.sparkSession)
    scaled = _scale_vectors(df, scale, id_col, vector_col)
    num_vectors, dim = vectors.get_count_and_dimension(scaled)
    part_count = vectors.part_count(num_vectors, dim, part_rows)

    def build_file(part: pa.Table) -> pa.Table:
        exact = vectors.as_matrix(part["vector"], dim)
        boundaries, cells = quantize_vectors(exact)
        part_id = part["part"][0].as_py()
        ids = part["id"].to_numpy()
        return vectors.pack_part(
            part_id, ids=ids, marks=boundaries, cells=cells, exact=exact
        )

    partitioned = scaled.withColumn(
        "part", F.pmod(vectors.distribution_hash(), F.lit(part_count))
    )
    array_fields = "ids ARRAY<BIGINT>, marks ARRAY<BIGINT>, cells ARRAY<TINYINT>, exact ARRAY<BIGINT>"
    parts = partitioned.groupBy("part").applyInArrow(
        build_file, f"part BIGINT, {array_fields}"
    )
    return ApproximationFiles(materialize(parts), part_count, scale)


def top_inner_products(
    files: ApproximationFiles,
    queries: DataFrame,
    k: int = 10,
    tile_queries: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` top-scoring vectors per query.

    Queries are scaled and filtered like indexed vectors. Rows with the query's own id are excluded,
    and ties go to the smaller id. Identical queries are deduplicated; different vectors sharing an
    id are ranked separately. The result is empty if either input is empty.
    """
    scaled_queries = materialize(
        vectors.distinct_queries(
            _scale_vectors(queries, files.scale, id_col, vector_col)
        )
    )
    requests = materialize(
        join_lookup(
            select_candidate_files(files, scaled_queries, k, tile_queries),
            scaled_queries,
            "query",
        )
    )
    search_fn = partial(_search_file, k=k)
    hit_schema = "vec_id BIGINT, score BIGINT"
    hits = vectors.search_in_tiles(
        files.parts, requests, search_fn, hit_schema, tile_queries
    )
    return vectors.top_k_hits(hits, F.desc("score"), k)


def select_candidate_files(
    files: ApproximationFiles, scaled_queries: DataFrame, k: int, tile_queries: int
) -> DataFrame:
    """Return ``(query, part, floor)`` for each file that may hold one of a query's top ``k`` hits.

    Each task scans the cells of one band (a batch of files) for one tile (a batch of queries).
    Exact vectors are not read.
    """
    num_partitions = get_shuffle_partitions(scaled_queries.sparkSession)
    num_tiles = max(math.ceil(scaled_queries.count() / tile_queries), 1)
    num_bands = min(
        max(math.ceil(files.part_count / _FILES_PER_BAND), num_partitions),
        files.part_count,
    )
    tiled_queries = scaled_queries.selectExpr(
        "*",
        f"pmod(query, {num_tiles}) AS tile",
        f"explode(sequence(0L, {num_bands - 1})) AS band",
    )
    banded_files = files.parts.drop("exact").selectExpr(
        "*",
        f"explode(sequence(0L, {num_tiles - 1})) AS tile",
        f"pmod(part, {num_bands}) AS band",
    )
    # These rows are small but expensive to process, so their partitions must not be coalesced.
    left, right = (
        df.repartition(num_partitions, "tile", "band").groupBy("tile", "band")
        for df in (tiled_queries, banded_files)
    )
    schema = (
        "query BIGINT, lowers ARRAY<DOUBLE>, parts ARRAY<BIGINT>, uppers ARRAY<DOUBLE>"
    )
    bounds = materialize(
        left.cogroup(right).applyInArrow(
            lambda tile, band: _scan_band(tile, band, k), schema
        )
    )
    lower_bounds = bounds.select("query", F.explode("lowers").alias("floor"))
    thresholds = get_top_k_per_key(
        lower_bounds, ["query"], [F.desc("floor")], k
    ).filter(f"rnk = {k}")
    upper_bounds = bounds.selectExpr(
        "query", "inline(arrays_zip(parts, uppers)) AS (part, upper)"
    )
    return (
        join_lookup(upper_bounds, thresholds, "query")
        .filter("upper >= floor")
        .select("query", "part", "floor")
    )


def _scan_band(tile: pa.Table, band: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` lower bounds and the files whose upper bounds reach the kth."""
    if not tile.num_rows or not band.num_rows:
        return pa.table({})
    lower_bounds = np.full((len(tile), k), -np.inf)
    upper_bounds = np.empty((len(tile), len(band)))
    for file_idx in range(len(band)):
        file = vectors.unpack_part(band, file_idx)
        for query_idx, (_, is_candidate, lower, upper) in enumerate(
            _scan_file(tile, file)
        ):
            improved = lower[is_candidate & (lower > lower_bounds[query_idx, 0])]
            lower_bounds[query_idx] = np.partition(
                np.concatenate([lower_bounds[query_idx], improved]), -k
            )[-k:]
            upper_bounds[query_idx, file_idx] = upper[is_candidate].max(initial=-np.inf)
    part_ids = band["part"].to_numpy()
    meets_threshold = upper_bounds >= lower_bounds[:, :1]
    return pa.table(
        {
            "query": tile["query"],
            "lowers": to_list_array(lower_bounds, np.float64),
            "parts": to_list_array(
                [part_ids[mask] for mask in meets_threshold], np.int64
            ),
            "uppers": to_list_array(
                list(map(np.compress, meets_threshold, upper_bounds)), np.float64
            ),
        }
    )


def _search_file(
    tile: pa.Table, file: dict[str, np.ndarray], k: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield each query's top ``k`` rows in a file, pruning upper bounds below its ``floor``.

    Bounds are recomputed because a stored candidate list could be as large as a group of duplicates.
    """
    ids = file["ids"]
    exact = file["exact"].reshape(len(ids), -1)
    max_abs = (
        np.abs(file["marks"].astype(np.float64)).reshape(_CELLS + 1, -1).max(axis=0)
    )
    scans = zip(tile["floor"].to_numpy(), _scan_file(tile, file), strict=True)
    for threshold, (query, is_candidate, _, upper) in scans:
        if 2 * np.abs(query * max_abs).sum() > _MAX_SCORE:
            # Use arbitrary-precision Python integers to avoid int64 overflow.
            query = query.astype(object)
        indices, scores = score_with_early_stopping(
            query, exact, is_candidate & (upper >= threshold), upper, k
        )
        top_k = np.lexsort((ids[indices], -scores))[:k]
        yield {"vec_id": ids[indices[top_k]], "score": scores[top_k]}


def _scan_file(
    tile: pa.Table, file: dict[str, np.ndarray]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each query's vector, candidate mask, and per-row lower and upper score bounds."""
    boundaries = file["marks"].reshape(_CELLS + 1, -1)
    dim = boundaries.shape[1]
    queries = vectors.as_matrix(tile["vector"], dim)[:, :dim]
    bounds = compute_score_bounds(queries, boundaries, file["cells"].reshape(-1, dim))
    for query_id, query, query_bounds in zip(
        tile["query_id"].to_numpy(), queries, bounds, strict=True
    ):
        yield query, file["ids"] != query_id, *query_bounds


def quantize_vectors(exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell boundaries of each dimension and the cell index of each component.

    Half of the boundaries are quantiles, which are robust to outliers. The rest are evenly spaced,
    which keeps the cells narrow in the tails, where the highest scores come from.
    """
    quantile_indices = (
        np.linspace(0, len(exact) - 1, _CELLS // 2 + 1).round().astype(int)
    )
    quantiles = np.sort(exact, axis=0)[quantile_indices]
    # Clip the endpoints so that casting back from float64 cannot overflow.
    endpoints = quantiles[[0, -1]].clip(-(2**62), 2**62)
    uniform_boundaries = np.linspace(*endpoints, _CELLS // 2 + 2)[1:-1].astype(np.int64)
    boundaries = np.sort(np.concatenate([quantiles, uniform_boundaries]), axis=0)
    cells = list(map(np.searchsorted, boundaries[1:].T, exact.T))
    return boundaries, np.stack(cells, axis=1).astype(np.int8)


def compute_score_bounds(
    queries: np.ndarray, boundaries: np.ndarray, cells: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield lower and upper bounds on the score of any point in each row's cell."""
    dimensions = np.arange(cells.shape[1])
    low = boundaries[:-1].astype(np.float64)
    high = boundaries[1:].astype(np.float64)
    centers = ((low + high) / 2)[cells, dimensions]
    # Widen the cells slightly so that floating-point rounding cannot tighten a bound.
    radii = ((high - low) / 2 + _ROUNDING_TOLERANCE * (np.abs(low) + np.abs(high)))[
        cells, dimensions
    ]
    for start in range(0, len(queries), _QUERIES_PER_SCAN):
        batch = queries[start : start + _QUERIES_PER_SCAN].astype(np.float64)
        center_scores, max_error = batch @ centers.T, np.abs(batch) @ radii.T
        bounds = (
            np.clip(center_scores + sign * max_error, -_MAX_SCORE, _MAX_SCORE)
            for sign in (-1, 1)
        )
        yield from zip(*bounds, strict=True)


def score_with_early_stopping(
    query: np.ndarray,
    exact: np.ndarray,
    is_candidate: np.ndarray,
    upper: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and exact scores, evaluated in descending order of upper bound.

    Stops once the next upper bound is below the kth best score.
    """

    def score_rows(indices: np.ndarray) -> np.ndarray:
        return np.clip(exact[indices] @ query, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)

    candidates = np.flatnonzero(is_candidate)
    candidates = candidates[np.argsort(-upper[candidates])]
    scores = score_rows(candidates[:k])
    while (num_scored := len(scores)) < len(candidates):
        if upper[candidates[num_scored]] < np.partition(scores, -k)[-k]:
            break
        scores = np.concatenate(
            [
                scores,
                score_rows(candidates[num_scored : num_scored + num_scored // 4 + 1]),
            ]
        )
    return candidates[: len(scores)], scores


def _scale_vectors(
    df: DataFrame, scale: int, id_col: str, vector_col: str
) -> DataFrame:
    scaled = F.expr(f"transform(vector, x -> floor(x * {scale}))")
    return vectors.filter_finite_vectors(df, id_col, vector_col).withColumn(
        "vector", scaled
    )
