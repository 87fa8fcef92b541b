"""Tests for approximate nearest neighbour search, with recall measured against brute force."""

import math
from collections import defaultdict
from dataclasses import replace
from itertools import zip_longest

import numpy as np
import pytest

from feedlens.llm import queries
from feedlens.llm.multi_index import Grid, build_multi_index, find_nearest_neighbours
from tests.llm.support import (
    make_edge_case_vectors,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, make_df

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def _rank_by_distance(rows):
    """Map each query ID to a sorted list of all its ``(distance, vec_id)`` candidates."""
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vec_id is not None and any(vector or [])
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    return {
        query_id: sorted(
            (
                math.hypot(
                    *(a - b for a, b in zip_longest(query, vector, fillvalue=0))
                ),
                vec_id,
            )
            for vec_id, vector in valid_rows
            if vec_id != query_id
        )
        for query_id, query in valid_rows
        if query_id % 100 == 0
    }


def _compute_recall(result_df, rows):
    """Return recall@10 after checking the length, order and scores of each neighbour list."""
    ground_truth = _rank_by_distance(rows)
    neighbours_by_query = defaultdict(list)
    hits = []
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append(row)
    assert neighbours_by_query.keys() == ground_truth.keys()
    for query_id, neighbours in neighbours_by_query.items():
        distances = {vec_id: distance for distance, vec_id in ground_truth[query_id]}
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert neighbours == sorted(neighbours, key=lambda row: (row.score, row.vec_id))
        assert all(
            row.score == pytest.approx(distances[row.vec_id], rel=1e-12)
            for row in neighbours
        )
        hits += [
            vec_id in {row.vec_id for row in neighbours}
            for _, vec_id in ground_truth[query_id][:10]
        ]
    return np.mean(hits)


def test_recall_on_sample(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert (
        _compute_recall(queries.approximate_neighbours(spark, sample_dir), rows) >= 0.9
    )


def test_clustered_data_is_fully_indexed_and_needs_few_probes(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=6000)]
    rows = list(enumerate((points + 0.2 * rng.normal(size=points.shape)).tolist()))
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows)
    index = build_multi_index(vectors_df, sample_rows=1000, part_rows=500)
    assert_rows_equal(
        index.parts.selectExpr("explode(ids)"), [(n,) for n in range(6000)]
    )
    assert index.probe_entries <= 0.05 * len(rows)
    assert (
        _compute_recall(
            find_nearest_neighbours(index, vectors_df.filter("vec_id % 100 = 0")), rows
        )
        >= 0.95
    )


def test_traverses_each_cell_once_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    grid = Grid(rng.normal(size=(7, 3)), rng.normal(size=(9, 3)))
    vector = rng.normal(size=6)
    cell_distances = np.add.outer(*grid.distances(vector)).ravel()
    assert list(grid.traverse(vector)) == np.argsort(cell_distances).tolist()
    assert grid.cells(vector[None]) == cell_distances.argmin()


def test_handles_edge_case_rows_cell_skew_and_conflicting_columns(spark):
    vectors_df = add_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, make_edge_case_vectors()),
        "id",
        "cell",
        "part",
        "score",
    )
    index = build_multi_index(vectors_df, part_rows=25)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    assert index.cell_sizes.max() > 100
    assert index.parts.selectExpr("max(size(ids))").first()[0] < 50
    assert (
        _compute_recall(
            find_nearest_neighbours(index, queries_df, tile_queries=2),
            make_edge_case_vectors(),
        )
        >= 0.9
    )
    assert_rows_equal(
        find_nearest_neighbours(replace(index, probe_entries=1000), queries_df),
        [
            (query_id, rank, vec_id, distance)
            for query_id, neighbours in _rank_by_distance(
                make_edge_case_vectors()
            ).items()
            for rank, (distance, vec_id) in enumerate(neighbours[:10], 1)
        ],
    )


def test_search_probes_past_duplicates_of_query_row(spark):
    candidate_rows = list(
        enumerate(np.random.default_rng(0).normal(size=(99, 4)).tolist(), 1)
    )
    rows = candidate_rows + [(0, [9.0] * 4)] * 50
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows)
    index = replace(build_multi_index(vectors_df), probe_entries=1)
    assert (
        _compute_recall(
            find_nearest_neighbours(index, vectors_df.filter("vec_id = 0")), rows
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(0, [1.0])], []),
        ([(0, [1.0]), (2, [3.0]), (1, [-1.0])], [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]),
    ],
)
def test_handles_fewer_than_k_candidates(spark, rows, expected):
    index = build_multi_index(make_df(spark, VECTOR_SCHEMA, rows))
    assert_rows_equal(
        find_nearest_neighbours(index, make_df(spark, VECTOR_SCHEMA, [(0, [1.0])])),
        expected,
    )
