"""Hashtag embeddings from word co-occurrence, with approximate nearest neighbour search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.learning.hashtags import TagCooccurrences
from feedlens.scaling.joins import join_lookup
from feedlens.scaling.ordering import get_top_k_per_key, with_row_index
from feedlens.session import estimate_num_partitions
from feedlens.sources.scratch import ScratchTable, materialize, scratch_scope

DIMENSIONS = 256
_DIMENSIONS_PER_WORD = 8
# Lower bound on PMI, so words that co-occur with a tag at or below chance keep a small weight.
_MIN_INFORMATION = 0.01
_CODE_BITS = 48
_ORDERINGS_PER_PASS = 8
# Bounds per-task memory. A search that needs more candidates runs more passes instead.
_MAX_BLOCK_SIZE = 4096
_ROWS_PER_BATCH = 128
# Consecutive blocks per task. Only the two boundary blocks are replicated to other tasks.
_BLOCKS_PER_SPAN = 16
# Upper bound on the float32 error in the dot product of two unit vectors.
_ROUNDING_TOLERANCE = 1e-4
# A vector takes as much memory as this many narrow rows.
_ROWS_PER_VECTOR = 16


def build_tag_vectors(posts: DataFrame) -> DataFrame:
    """Return ``(tag, texts, vector)`` for every tag that co-occurs with at least one word.

    ``texts`` is the number of texts containing the tag. Each tag is represented by its
    count-weighted pointwise mutual information (PMI) with each word. A sparse random projection
    derived from word hashes reduces this to a unit vector while approximately preserving angles.
    Tags that never co-occur are therefore still similar if they appear with the same words.
    """
    cooccurrences = TagCooccurrences(posts)
    counts = join_lookup(
        cooccurrences.together, cooccurrences.words.toDF("word", "word_texts"), "word"
    )
    # A tag has at most one row per word. After partitioning by tag, no further shuffle is needed.
    num_partitions = estimate_num_partitions(
        posts.sparkSession, cooccurrences.tags.count() * DIMENSIONS
    )
    counts = counts.repartition(num_partitions, "tag").join(
        cooccurrences.tags.toDF("tag", "texts"), "tag"
    )
    lift_expr = f"count * {cooccurrences.texts}D / texts / word_texts"
    weight_expr = f"bigint(1000 * count * greatest(ln({lift_expr}), {_MIN_INFORMATION})) AS weight"
    element_expr = "float(coalesce(values[dimension], 0) / length)"
    return (
        counts.selectExpr("tag", "texts", "word", weight_expr)
        .selectExpr("*", f"explode(sequence(1, {_DIMENSIONS_PER_WORD})) AS draw")
        .withColumn("luck", F.xxhash64("word", "draw"))
        .groupBy("tag", "texts", F.expr(f"pmod(luck, {DIMENSIONS}) AS dimension"))
        .agg(F.expr("double(sum(if(luck < 0, -weight, weight))) AS value"))
        .groupBy("tag", "texts")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(dimension, value))) AS values"
            ),
            F.expr("greatest(sqrt(sum(value * value)), 1) AS length"),
        )
        .selectExpr(
            "tag",
            "texts",
            f"transform(sequence(0L, {DIMENSIONS - 1}), dimension -> {element_expr}) AS vector",
        )
    )


def related_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return each tag's ``k`` nearest neighbours, with the support (text count) of both tags."""
    vectors = materialize(build_tag_vectors(posts))
    support = vectors.select("tag", "texts")
    nearest = find_nearest_tags(vectors, k)
    with_support = join_lookup(
        nearest, support.toDF("related_tag", "related_texts"), "related_tag"
    )
    return join_lookup(with_support, support, "tag").select(
        *nearest.columns, "texts", "related_texts"
    )


def find_nearest_tags(
    vectors: DataFrame,
    k: int = 10,
    reach: int = 256,
    recall: float = 0.98,
    seed: int = 0,
    trial_tags: int = 1024,
) -> DataFrame:
    """Return ``(tag, rnk, related_tag, similarity)``: the approximate top ``k`` by cosine similarity.

    Tags are sorted by a random-hyperplane locality-sensitive hash (LSH), which places similar tags
    close together, and each is compared with at least ``reach`` others on either side.

    The search effort needed depends on the data, so recall is measured on a sample: the
    ``trial_tags`` tags with the lowest hashes, whose exact neighbours are found by brute force.
    Passes repeat with new hyperplanes and a growing ``reach`` until the target ``recall`` is met.
    Sampled tags are searched like any others, so their recall estimates that of all tags.
    Neighbours with tied similarity are treated as interchangeable.
    """
    if not 0 <= recall <= 1 or trial_tags < 1:
        raise ValueError("recall must be between 0 and 1, and trial_tags at least 1")
    rng = np.random.default_rng(seed)
    ground_truth_table, result_table = (
        ScratchTable(vectors.sparkSession) for _ in range(2)
    )
    thresholds = ground_truth_table.write(
        _compute_exact_thresholds(vectors, trial_tags, k), size=F.sum("neighbours")
    )
    required_matches = recall * (ground_truth_table.metrics["size"] or 0)
    num_vector_copies = vectors.count() * _ORDERINGS_PER_PASS
    num_partitions = estimate_num_partitions(
        vectors.sparkSession, num_vector_copies * _ROWS_PER_VECTOR
    )
    nearest, reach = None, max(reach, k)
    while (
        nearest is None
        or _count_true_neighbours(nearest, thresholds) < required_matches
    ):
        with scratch_scope():
            planes = rng.normal(size=(_ORDERINGS_PER_PASS, DIMENSIONS, _CODE_BITS))
            pairs = _search_adjacent_blocks(
                _with_top_k_thresholds(vectors, nearest, k),
                planes,
                k,
                reach,
                num_partitions,
            )
            if nearest is not None:
                pairs = pairs.unionByName(nearest.drop("rnk"))
            pairs = pairs.repartition(num_partitions, "tag")
            pairs = pairs.groupBy("tag", "related_tag").agg(
                F.max("similarity").alias("similarity")
            )
            nearest = result_table.write(
                get_top_k_per_key(
                    pairs, ["tag"], [F.desc("similarity"), "related_tag"], k
                )
            )
        if 2 * reach <= _MAX_BLOCK_SIZE:
            reach *= 2
    ground_truth_table.discard()
    return nearest.select("tag", "rnk", "related_tag", "similarity")


def _compute_exact_thresholds(
    vectors: DataFrame, sample_size: int, k: int
) -> DataFrame:
    """Return ``(tag, neighbours, floor)`` for a sample of tags.

    ``neighbours`` and ``floor`` are the count and minimum similarity of the tag's exact top ``k``.
    """
    vectors = vectors.select("tag", "vector")
    sample = vectors.orderBy(F.xxhash64("tag"), "tag").limit(sample_size).collect()
    query_tags = pa.array([row.tag for row in sample], pa.string())
    query_vectors = np.array([row.vector for row in sample]).reshape(-1, DIMENSIONS)

    def compute_top_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_scores = np.full((len(query_tags), k), -np.inf)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH)
                similarity = (
                    query_vectors
                    @ rows["vector"].flatten().to_numpy().reshape(-1, DIMENSIONS).T
                )
                query_indices = (
                    pc.index_in(rows["tag"], query_tags).fill_null(-1).to_numpy()
                )
                similarity[query_indices[query_indices >= 0], query_indices >= 0] = (
                    -np.inf
                )
                top_scores = np.partition(
                    np.hstack([top_scores, similarity]), -k, axis=1
                )[:, -k:]
        is_found = top_scores > -np.inf
        yield pa.record_batch(
            {
                "tag": query_tags.take(is_found.nonzero()[0]),
                "score": top_scores[is_found],
            }
        )

    scores = vectors.mapInArrow(compute_top_scores, "tag STRING, score DOUBLE")
    nearest = get_top_k_per_key(scores, ["tag"], [F.desc("score")], k)
    return nearest.groupBy("tag").agg(
        F.count("*").alias("neighbours"), F.min("score").alias("floor")
    )


def _count_true_neighbours(nearest: DataFrame, thresholds: DataFrame) -> int:
    """Count the sampled tags' neighbours that meet the exact threshold, within rounding error."""
    return (
        nearest.join(F.broadcast(thresholds), "tag")
        .filter("similarity >= floor - 1e-9")
        .count()
    )


def _with_top_k_thresholds(
    vectors: DataFrame, nearest: DataFrame | None, k: int
) -> DataFrame:
    """Return ``(tag, vector, bar, last_tag)``, adding the threshold a new neighbour must beat.

    ``bar`` and ``last_tag`` are the similarity and tag of the current ``k``-th neighbour. Both are
    null until the tag has ``k`` neighbours.
    """
    vectors = vectors.select("tag", "vector")
    if nearest is None:
        return vectors.selectExpr(
            "*", "double(NULL) AS bar", "string(NULL) AS last_tag"
        )
    kth_neighbours = nearest.filter(f"rnk = {k}").groupBy("tag")
    thresholds = kth_neighbours.agg(
        F.max("similarity").alias("bar"), F.max("related_tag").alias("last_tag")
    )
    return vectors.join(thresholds, "tag", "left")


def _search_adjacent_blocks(
    vectors: DataFrame, planes: np.ndarray, k: int, block_size: int, num_partitions: int
) -> DataFrame:
    """Find each tag's ``k`` nearest neighbours in its own and both adjacent blocks of each ordering.

    Candidates that don't beat the tag's ``bar`` threshold are dropped, as they can't enter its top ``k``.
    """

    def to_matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy().reshape(-1, DIMENSIONS)

    @F.arrow_udf("ARRAY<BIGINT>")
    def compute_lsh_codes(vector: pa.Array) -> pa.Array:
        return pa.array(
            list(((to_matrix(vector) @ planes > 0) @ (1 << np.arange(_CODE_BITS))).T)
        )

    def search_block(block: pa.Table, block_id: int) -> Iterator[pa.Table]:
        points = to_matrix(block["vector"].combine_chunks())
        points_f32 = points.astype(np.float32, copy=False)
        thresholds = block["bar"].fill_null(-np.inf).to_numpy()
        thresholds_f32 = (thresholds - _ROUNDING_TOLERANCE).astype(np.float32)
        query_indices = np.flatnonzero(block["block"].to_numpy() == block_id)
        for start in range(0, len(query_indices), _ROWS_PER_BATCH):
            rows = query_indices[start : start + _ROWS_PER_BATCH]
            is_candidate = points_f32[rows] @ points_f32.T >= thresholds_f32[rows, None]
            candidates = np.union1d(np.flatnonzero(is_candidate.any(axis=0)), rows)
            # Round to nine decimals, as the same dot product can differ in its last bits between blocks.
            scores = np.rint(
                points[rows].astype(float) @ points[candidates].astype(float).T * 1e9
            )
            scores[np.arange(len(rows)), np.searchsorted(candidates, rows)] = -np.inf
            # Scores are integers, so the fractional term only breaks ties in favour of the smaller tag.
            sort_keys = candidates / len(points) - scores
            num_neighbours = min(k, len(candidates) - 1)
            nearest = np.argpartition(sort_keys, num_neighbours, axis=1)[
                :, :num_neighbours
            ]
            pairs = block.select(["tag", "bar", "last_tag"]).take(
                np.repeat(rows, num_neighbours)
            )
            pairs = pairs.append_column(
                "related_tag", block["tag"].take(candidates[nearest.ravel()])
            )
            similarity = np.take_along_axis(scores, nearest, axis=1).ravel() / 1e9
            yield pairs.append_column("similarity", pa.array(similarity))

    def search_span(span: pa.Table) -> pa.Table:
        tag_order = pc.sort_indices(span["tag"]).to_numpy()
        span, block_ids = span.combine_chunks(), span["block"].to_numpy()[tag_order]
        output_cols = ["tag", "bar", "last_tag", "related_tag", "similarity"]
        results = [
            span.select(["tag", "bar", "last_tag", "tag", "bar"])[:0].rename_columns(
                output_cols
            )
        ]
        for block_id in np.unique(
            block_ids[block_ids // _BLOCKS_PER_SPAN == span["span"][0].as_py()]
        ):
            results.extend(
                search_block(
                    span.take(tag_order[abs(block_ids - block_id) <= 1]), block_id
                )
            )
        return pa.concat_tables(results).combine_chunks()

    lsh_codes = materialize(
        vectors.select("tag", compute_lsh_codes("vector").alias("codes"))
    )
    lsh_codes = lsh_codes.select("tag", F.posexplode("codes").alias("ordering", "code"))
    span_exprs = ", ".join(
        f"(block + {offset}) div {_BLOCKS_PER_SPAN}" for offset in (-1, 0, 1)
    )
    schema = (
        "tag STRING, bar DOUBLE, last_tag STRING, related_tag STRING, similarity DOUBLE"
    )
    return (
        with_row_index(lsh_codes, ["ordering", "code", "tag"], "position")
        .selectExpr("tag", "ordering", f"position div {block_size} AS block")
        .join(vectors, "tag")
        .withColumn("span", F.expr(f"explode(array_distinct(array({span_exprs})))"))
        .repartition(num_partitions, "ordering", "span")
        .groupBy("ordering", "span")
        .applyInArrow(search_span, schema)
        .filter(
            "bar IS NULL OR similarity > bar OR (similarity = bar AND related_tag < last_tag)"
        )
        .drop("bar", "last_tag")
    )
