"""Test exact top-k search against a brute-force reference."""

import math
from dataclasses import replace

import numpy as np
import pytest

from feedlens.llm import exact_search, queries, queries_sql
from feedlens.llm.exact_search import build_approximation_files, top_inner_products
from tests.llm.support import (
    make_edge_case_vectors,
    query_sample_table,
    add_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, make_df

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def _clamp(value, min_value=1 - 2**63):
    return max(min_value, min(value, 2**63 - 1))


def _brute_force_search(rows, k):
    scaled = [
        (vec_id, tuple(_clamp(math.floor(1024 * x), -(2**63)) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for query_id, query in {row for row in scaled if row[0] % 100 == 0}:
        ranked = sorted(
            (-_clamp(sum(a * b for a, b in zip(query, vector, strict=False))), vec_id)
            for vec_id, vector in scaled
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = query_sample_table(
        queries_sql.TOP_INNER_PRODUCTS, sample_dir, "embeddings"
    )
    assert expected
    assert_rows_equal(queries.exact_top_k(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "part_rows, tile_queries, k", [(None, 99, 10), (40, 2, 10), (99, 3, 400)]
)
def test_handles_edge_case_rows_and_conflicting_columns(
    spark, part_rows, tile_queries, k
):
    # The scores of the last two vectors are indistinguishable in double precision.
    rows = [
        *make_edge_case_vectors(),
        (1000, [1e6, 1 / 1024]),
        (2, [1e6, 0.0]),
        (3, [1e6, 1 / 1024]),
    ]
    rows += [(1100, [1e30]), (1200, [-1e30, 1e8]), (4, [0.0, 1e8])]
    df = add_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, rows), "id", "vector", "score"
    )
    files = build_approximation_files(df, part_rows=part_rows)
    result = top_inner_products(files, df.filter("vec_id % 100 = 0"), k, tile_queries)
    assert_rows_equal(result, _brute_force_search(rows, k))


def test_score_bounds_hold_and_prune_most_exact_reads():
    vectors = np.floor(128 * np.random.default_rng(0).normal(size=(5000, 64))).astype(
        np.int64
    )
    bounds = exact_search.compute_score_bounds(
        vectors[:70], *exact_search.quantize_vectors(vectors)
    )
    num_candidates = num_scored = 0
    for query, (lower, upper) in zip(vectors[:70], bounds, strict=True):
        expected = vectors @ query
        assert (lower <= expected).all() and (expected <= upper).all()
        is_candidate = upper >= np.sort(lower)[-10]
        rows, scores = exact_search.score_with_early_stopping(
            query, vectors, is_candidate, upper, 10
        )
        assert (scores == expected[rows]).all() and sorted(scores)[-10:] == sorted(
            expected
        )[-10:]
        num_candidates = num_candidates + is_candidate.sum()
        num_scored = num_scored + len(scores)
    assert num_scored < num_candidates and num_scored < 0.02 * 70 * len(vectors)


def test_search_prunes_most_files(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(6000, 8)).tolist()))
    df = make_df(spark, VECTOR_SCHEMA, rows)
    files = build_approximation_files(df, part_rows=50)
    query_df = df.filter("vec_id % 100 = 0")
    assert_rows_equal(
        top_inner_products(files, query_df, k=3, tile_queries=25),
        _brute_force_search(rows, 3),
    )

    vector_sql = "transform(embedding, x -> floor(1024 * x)) AS vector"
    scaled = query_df.selectExpr("vec_id AS query_id", "vec_id AS query", vector_sql)
    quantized_only = replace(files, parts=files.parts.drop("exact"))
    num_file_reads = exact_search.select_candidate_files(
        quantized_only, scaled, 3, 25
    ).count()
    assert files.part_count == 120 and 60 <= num_file_reads <= 60 * 2 * 3


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    df = make_df(spark, VECTOR_SCHEMA, rows)
    assert_rows_equal(top_inner_products(build_approximation_files(df), df), [])
