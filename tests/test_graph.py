"""Tests for the iterative graph algorithms against in-memory reference implementations."""

import pytest

from feedlens.plans import graph as queries
from feedlens.plans.common_sql import build_tags_cte
from tests.support import graphs
from tests.support.frames import assert_rows_equal, at, collect_rows, run_sql, settings
from tests.support.runs import side_by_side
from tests.support.world import account, write_tables

ANALYSES = [
    "influence_rank",
    "follow_communities",
    "topic_influence",
    "follow_components",
    "follow_strong_components",
    "follow_core_numbers",
    "hops_from_top_account",
    "approx_follower_reach",
]


def _write_tables_from_edges(edges, output_dir, **tables):
    usernames = sorted({name for edge in edges for name in edge})
    accounts = [
        account(
            account_id,
            name,
            [followee for follower, followee in edges if follower == name],
        )
        for account_id, name in enumerate(usernames)
    ]
    return write_tables({"accounts": accounts, **tables}, output_dir)


@pytest.fixture(scope="module")
def rows_from(tables):
    with side_by_side(ANALYSES, tables) as get_result:
        yield lambda name: get_result(name).rows


@pytest.fixture(scope="module")
def graph(tables):
    return graphs.load_follow_graph(tables.folder)


def _compute_expected_components(graph):
    reachable = {node: graphs.distances(graph, node) for node in graph}
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in graph
    }
    return [(node, min(members), len(members)) for node, members in components.items()]


def test_influence_rank(rows_from, graph):
    scores = dict(rows_from("influence_rank"))
    assert scores == pytest.approx(
        graphs.compute_personalized_pagerank(graph, graph, 300), rel=1e-7
    )


def test_topic_influence(tables, rows_from, graph):
    _, top_tags = run_sql(
        f"""WITH {build_tags_cte("posts")} SELECT tag, list(DISTINCT username) AS users FROM tags
            WHERE username IN (SELECT username FROM accounts)
            GROUP BY tag ORDER BY len(users) DESC, tag LIMIT 3""",
        tables.folder,
    )
    expected = {
        (tag, node): score
        for tag, users in top_tags
        for node, score in graphs.compute_personalized_pagerank(
            graph, users, 20
        ).items()
        if score > 0
    }
    scores = {row[:2]: row[2] for row in rows_from("topic_influence")}
    assert scores == pytest.approx(expected, rel=1e-9)


def test_connected_components(rows_from, graph):
    assert_rows_equal(
        rows_from("follow_components"),
        _compute_expected_components(graphs.to_undirected(graph)),
    )


def test_strong_components(rows_from, graph):
    assert_rows_equal(
        rows_from("follow_strong_components"), _compute_expected_components(graph)
    )


def test_strong_components_with_long_cycle_and_chained_pairs(spark, tmp_path):
    edges = [(f"r{n}", f"r{(n + 1) % 300}") for n in range(300)]
    for n in range(8):
        edges += [(f"a{n}", f"b{n}"), (f"b{n}", f"a{n}"), (f"b{n}", f"a{n + 1}")]
    data_dir = _write_tables_from_edges(edges, tmp_path)
    expected = _compute_expected_components(graphs.load_follow_graph(data_dir))
    assert_rows_equal(queries.follow_strong_components(spark, data_dir), expected)


def test_core_numbers(rows_from, graph):
    mutual_follows = {
        node: followers & graph[node]
        for node, followers in graphs.reverse_graph(graph).items()
    }
    core_numbers = graphs.compute_core_numbers(mutual_follows)
    expected = [(node, len(mutual_follows[node]), core_numbers[node]) for node in graph]
    assert_rows_equal(rows_from("follow_core_numbers"), expected)


def test_hops_from_top_account(rows_from, graph):
    followers = graphs.reverse_graph(graph)
    hops = graphs.distances(
        followers, min(graph, key=lambda node: (-len(followers[node]), node))
    )

    def get_next_hop(node):
        candidates = [
            followee
            for followee in graph[node]
            if followee in hops and hops[followee] < hops[node]
        ]
        return min(candidates, default=None)

    expected = [(node, hops.get(node), get_next_hop(node)) for node in graph]
    assert_rows_equal(rows_from("hops_from_top_account"), expected)


def test_follower_reach(rows_from, graph):
    followers = graphs.reverse_graph(graph)
    rows = rows_from("approx_follower_reach")
    assert_rows_equal(
        [row[:2] for row in rows], [(node, len(followers[node])) for node in graph]
    )
    for node, _, *estimates in rows:
        hops = graphs.distances(followers, node).values()
        exact_counts = [
            sum(distance <= max_hops for distance in hops) for max_hops in (2, 3)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.1, abs=1)


def test_community_modularity_is_close_to_sequential_louvain(rows_from, graph):
    neighbours = graphs.to_undirected(graph)
    rows = rows_from("follow_communities")
    labels = {node: community for node, community, _ in rows}
    assert len(rows) == len(labels) == len(graph)
    for community, size in {row[1:] for row in rows}:
        members = {node for node in graph if labels[node] == community}
        assert (min(members), len(members)) == (community, size)
        assert members <= graphs.distances(neighbours, community).keys()
    reference_modularity = graphs.compute_modularity(
        neighbours, graphs.detect_louvain_communities(neighbours)
    )
    assert graphs.compute_modularity(neighbours, labels) >= 0.85 * reference_modularity


def test_communities_are_independent_of_partitioning(spark, world_dir):
    expected = collect_rows(queries.follow_communities(spark, world_dir))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_rows_equal(queries.follow_communities(spark, world_dir), expected)


def test_communities_with_zero_or_multiple_merge_levels(spark, tmp_path):
    pair_df = queries.follow_communities(
        spark, _write_tables_from_edges([("a", "b")], tmp_path)
    )
    assert_rows_equal(pair_df, [("a", "a", 2), ("b", "a", 2)])

    data_dir = _write_tables_from_edges(
        [(f"u{n}", f"u{n + 1}") for n in range(900)], tmp_path
    )
    chain = graphs.to_undirected(graphs.load_follow_graph(data_dir))
    labels = {
        row[0]: row[1]
        for row in collect_rows(queries.follow_communities(spark, data_dir))
    }
    assert graphs.compute_modularity(chain, labels) >= 0.9 * graphs.compute_modularity(
        chain, graphs.detect_louvain_communities(chain)
    )


def test_hashtag_cascades_have_no_depth_limit(spark, tmp_path):
    edges = [(f"u{n + 1}", f"u{n}") for n in range(40)]
    posts = [(n, f"u{n}", None, "#a", at(1440 * n).isoformat()) for n in range(41)]
    cascades_df = queries.hashtag_cascades(
        spark, _write_tables_from_edges(edges, tmp_path, posts=posts)
    )
    expected = [(f"u{n}", "u0", n) for n in range(41)]
    assert_rows_equal(cascades_df.select("username", "root", "depth"), expected)
