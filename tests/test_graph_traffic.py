"""Tests that iterative graph algorithms avoid shuffling every edge or node on each iteration."""

import random

import pytest

from feedlens.graph import communities, components, influence
from feedlens.graph.model import FollowGraph
from tests.support import graphs
from tests.support.frames import assert_rows_equal, make_df, collect_rows
from tests.support.traffic import shuffled

NODES, EDGES = 200, 4000


@pytest.fixture(scope="module")
def followees():
    """Generate two disconnected communities of equal size, with random follows within each."""
    rng = random.Random(0)
    usernames = [f"u{i:03d}" for i in range(NODES)]
    return {
        name: set(
            rng.sample([other for other in community if other != name], EDGES // NODES)
        )
        for community in (usernames[::2], usernames[1::2])
        for name in community
    }


@pytest.fixture(scope="module")
def graph(spark, followees):
    edges = [
        (name, followee)
        for name, following in followees.items()
        for followee in following
    ]
    nodes_df = make_df(spark, "username STRING", [(name,) for name in followees])
    return FollowGraph(
        nodes_df, make_df(spark, "follower STRING, followee STRING", edges)
    )


def test_influence_rank(spark, graph, followees):
    with shuffled(spark) as shuffle_metrics:
        scores = dict(collect_rows(influence.influence_rank(graph)))
    assert scores == pytest.approx(
        graphs.compute_personalized_pagerank(followees, followees, 300), rel=1e-7
    )
    assert 0 < shuffle_metrics["rows"] < 6 * EDGES


def test_topic_influence(spark, graph, followees):
    users = sorted(followees)[:9]
    posts_df = make_df(
        spark, "posts", [(n, name, None, "#a", None) for n, name in enumerate(users)]
    )
    with shuffled(spark) as shuffle_metrics:
        scores = dict(
            collect_rows(influence.topic_influence(graph, posts_df).drop("tag"))
        )
    assert scores == pytest.approx(
        graphs.compute_personalized_pagerank(followees, users, 20), rel=1e-9
    )
    assert 0 < shuffle_metrics["rows"] < 6 * EDGES


def _compute_expected_communities(followees):
    return [
        (name, f"u00{n % 2}", NODES // 2) for n, name in enumerate(sorted(followees))
    ]


def test_strong_components(spark, graph, followees):
    with shuffled(spark) as shuffle_metrics:
        assert_rows_equal(
            components.follow_strong_components(graph),
            _compute_expected_communities(followees),
        )
    assert 0 < shuffle_metrics["rows"] < 8 * EDGES


def test_communities(spark, graph, followees):
    with shuffled(spark) as shuffle_metrics:
        assert_rows_equal(
            communities.follow_communities(graph),
            _compute_expected_communities(followees),
        )
    assert 0 < shuffle_metrics["rows"] < 25 * EDGES
