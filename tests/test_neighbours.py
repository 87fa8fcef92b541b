"""Tests for the correctness and shuffle volume of account neighbour rankings."""

import random
from collections import Counter
from itertools import permutations

import pytest

from feedlens.graph import neighbours
from feedlens.graph.model import FollowGraph
from feedlens.plans.catalog import get_all_queries
from tests.support.frames import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    settings,
    get_reference_sql,
)
from tests.support.traffic import shuffled
from tests.support.world import write_tables

RANKING_QUERIES = ["similar_accounts", "follow_suggestions"]
NODES, DEGREE, NAME_BYTES = 300, 30, 200
# With few partitions, copies of an adjacency list are close enough that compression hides their size.
MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "32"}


@pytest.fixture(scope="module")
def followees():
    """Generate random follows, using random synthetic usernames so that they compress poorly."""
    rng = random.Random(0)
    usernames = [rng.randbytes(NAME_BYTES // 2).hex() for _ in range(NODES)]
    return {
        name: set(rng.sample([n for n in usernames if n != name], DEGREE))
        for name in usernames
    }


@pytest.fixture(scope="module")
def graph(spark, followees):
    edges = sorted(
        (name, followee)
        for name, following in followees.items()
        for followee in following
    )
    nodes_df = make_df(spark, "username STRING", [(name,) for name in followees])
    return FollowGraph(
        nodes_df, make_df(spark, "follower STRING, followee STRING", edges)
    )


def test_similar_accounts_avoids_shuffling_usernames_per_pair(spark, graph, followees):
    followers = {
        name: {n for n in followees if name in followees[n]} for name in followees
    }
    candidates_by_user = {name: [] for name in followees}
    for a, b in permutations(followees, 2):
        if (shared_count := len(followers[a] & followers[b])) >= 2:
            candidates_by_user[a].append(
                (-shared_count / len(followers[a] | followers[b]), b, shared_count)
            )
    expected = [
        (a, b, shared_count, -neg_jaccard, rank)
        for a, candidates in candidates_by_user.items()
        for rank, (neg_jaccard, b, shared_count) in enumerate(
            sorted(candidates)[:10], 1
        )
    ]
    with shuffled(spark) as shuffle_metrics:
        assert_rows_equal(neighbours.similar_accounts(graph), expected)
    assert 0 < shuffle_metrics["bytes"] < NODES * DEGREE**2 * NAME_BYTES / 4


def test_follow_suggestions_avoids_shuffling_usernames_per_path(
    spark, graph, followees
):
    expected = []
    for name, following in followees.items():
        path_counts = Counter(
            candidate for followee in following for candidate in followees[followee]
        )
        top_candidates = sorted(
            (-path_counts[candidate], candidate)
            for candidate in set(path_counts) - following - {name}
        )[:10]
        expected += [
            (name, candidate, -neg_count, rank)
            for rank, (neg_count, candidate) in enumerate(top_candidates, 1)
        ]
    with settings(spark, MANY_PARTITIONS_CONF), shuffled(spark) as shuffle_metrics:
        assert_rows_equal(neighbours.follow_suggestions(graph), expected)
    assert 0 < shuffle_metrics["bytes"] < NODES * DEGREE**2 * NAME_BYTES / 4


@pytest.mark.parametrize("query", RANKING_QUERIES)
def test_handles_unusual_usernames_nulls_and_duplicates(
    spark, tmp_path, either_path, query
):
    # Synthetic accounts. The last two usernames sort in the opposite order in UTF-16.
    usernames = [
        "",
        " a",
        "10",
        "9",
        "A",
        "B",
        "a",
        "a ",
        "b",
        "é",
        "z",
        "é",
        "～",
        "😀",
    ]
    follow_lists = [(name, ["fan", "also a fan", name]) for name in usernames]
    follow_lists += [
        (follower, [*usernames, *usernames, None, "unknown"])
        for follower in ("fan", "also a fan", None)
    ]
    follow_lists += [
        ("picky", ["z", "é"]),
        ("picky", usernames),
        ("no list", None),
        ("empty list", []),
    ]
    follow_lists += [("newcomer", ["fan", "no list", *usernames[:6]])]
    rows = [
        (n, name, None, None, following, "")
        for n, (name, following) in enumerate(follow_lists)
    ]
    data_dir = write_tables({"accounts": rows + rows[::3]}, tmp_path)
    assert_matches_sql(
        get_all_queries()[query](spark, data_dir), get_reference_sql(query), data_dir
    )


@pytest.mark.parametrize("query", RANKING_QUERIES)
def test_empty_accounts_table_returns_no_rows(spark, tmp_path, query):
    assert_rows_equal(get_all_queries()[query](spark, write_tables({}, tmp_path)), [])
