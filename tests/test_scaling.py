"""Tests that skew-aware joins and scans match naive results and spread hot keys across partitions."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlens.scaling.hot_keys import HotKeys
from feedlens.scaling.hubs import Overlaps, Prior, TwoHopPaths
from feedlens.scaling.joins import intersect_sets, join_many_to_many, join_lookup
from feedlens.scaling.ordering import (
    running_max,
    lowest,
    collect_sorted_lists,
    rank_within_groups,
    add_running_aggregates,
    get_top_k_per_key,
    total,
    with_row_index,
)
from feedlens.session import HOT_ROWS_SETTING
from tests.support.frames import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
)

_CLUSTER_LIKE_CONF = {
    HOT_ROWS_SETTING: "1000",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
}


def _compute_max_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def events(spark):
    rng = random.Random(0)
    keys = ["hot"] * 200 + [None] * 50 + [f"k{i % 30}" for i in range(90)]
    rng.shuffle(keys)
    rows = [
        (key, seq, rng.choice([None, *range(-5, 5)])) for seq, key in enumerate(keys)
    ]
    return make_df(spark, "key STRING, seq BIGINT, value BIGINT", rows)


@pytest.fixture
def mostly_one_key(spark):
    return spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 5 = 0, id, -1) AS key", "id"
    )


def test_running_aggregates_match_window_functions(events, either_path):
    window = Window.partitionBy("key").orderBy(F.desc("seq"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    assert_rows_equal(
        add_running_aggregates(
            events,
            ["key"],
            [F.desc("seq")],
            sum=total("value"),
            sum_before=total("value", before=True),
            max_before=running_max("value", before=True),
            min=lowest("value"),
        ),
        events.select(
            "*",
            F.sum("value").over(window),
            F.sum("value").over(preceding_window),
            F.max("value").over(preceding_window),
            F.min("value").over(window),
        ),
    )


def test_collect_sorted_lists_preserves_nulls_and_order(events, either_path):
    expected = defaultdict(list)
    for key, _, value in collect_rows(events):
        expected[key].append(value)
    assert_rows_equal(
        collect_sorted_lists(events, ["key"], ["seq"], "value"), expected.items()
    )


@pytest.mark.parametrize("k", [3, 2000])
def test_top_k_per_key_handles_small_and_large_k(spark, mostly_one_key, k):
    with settings(spark, _CLUSTER_LIKE_CONF):
        top_k_df = (
            get_top_k_per_key(mostly_one_key, ["key"], ["id"], k)
            .filter("key = -1")
            .select("rnk", "id")
        )
        assert_rows_equal(
            top_k_df, enumerate([i for i in range(60_000) if i % 5][:k], 1)
        )


def test_row_index_is_contiguous(spark, mostly_one_key):
    with settings(spark, _CLUSTER_LIKE_CONF):
        indexed_df = with_row_index(mostly_one_key, [F.desc("id")], "position")
        assert indexed_df.filter("position + id = 59999").count() == 60_000


def test_ranking_spreads_hot_key_across_partitions(spark, mostly_one_key):
    with settings(spark, _CLUSTER_LIKE_CONF):
        assert len(HotKeys.of(mostly_one_key, ["key"]).pieces) == 1
        assert (
            _compute_max_partition_share(
                rank_within_groups(mostly_one_key, ["key"], ["id"]).filter("rnk > 0")
            )
            < 0.25
        )


def test_many_to_many_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(600).selectExpr("if(id < 500, -1, id) AS key", "id")
    with settings(spark, _CLUSTER_LIKE_CONF):
        joined_df = join_many_to_many(
            skewed_df.toDF("key", "a"), skewed_df.toDF("key", "b"), "key"
        )
        assert joined_df.count() == joined_df.distinct().count() == 500 * 500 + 100
        assert _compute_max_partition_share(joined_df) < 0.25


def test_lookup_against_aggregated_table_uses_aqe_skew_join(spark, mostly_one_key):
    with settings(spark, _CLUSTER_LIKE_CONF):
        joined_df = join_lookup(
            mostly_one_key, mostly_one_key.groupBy("key").count(), "key"
        )
        assert len(collect_rows(joined_df)) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_many_to_many_join_matches_inner_join(events, either_path):
    right_df = events.selectExpr("key", "value AS other")
    assert_rows_equal(
        join_many_to_many(events, right_df, "key"), events.join(right_df, "key")
    )


def _generate_random_edges(seed, num_sources, num_targets, num_samples):
    rng = random.Random(seed)
    edges = {
        tuple(int(n * rng.random() ** 2) for n in (num_sources, num_targets))
        for _ in range(num_samples)
    }
    return sorted(edges)


def test_intersect_sets_returns_common_members(spark, either_path):
    memberships = _generate_random_edges(1, 20, 30, 200)
    pairs = _generate_random_edges(2, 25, 25, 80)
    sets_df = make_df(
        spark,
        "id INT, member INT, value INT",
        [(i, m, 100 * i + m) for i, m in memberships],
    )
    expected = [
        (a, b, member, 100 * a + member, 100 * b + member)
        for a, b in pairs
        for member in range(30)
        if (a, member) in memberships and (b, member) in memberships
    ]
    assert_rows_equal(
        intersect_sets(make_df(spark, "a INT, b INT", pairs), sets_df), expected
    )


@pytest.mark.parametrize("with_prior", [False, True])
def test_two_hop_paths_with_more_hubs_than_signature_bits(
    spark, either_path, with_prior
):
    first_hop = _generate_random_edges(1, 60, 120, 700)
    second_hop = [
        (via, target, 1 + target % 3)
        for via, target in _generate_random_edges(2, 120, 70, 700)
    ]
    excluded = _generate_random_edges(3, 65, 70, 600)
    priors = {target: target % 7 for target in range(70)}
    weights_by_origin = defaultdict(Counter)
    for origin, via in first_hop:
        weights_by_origin[origin].update(
            {target: weight for v, target, weight in second_hop if v == via}
        )
    hop_dfs = (
        make_df(spark, "origin INT, via INT", first_hop),
        make_df(spark, "via INT, target INT, weight INT", second_hop),
    )
    if with_prior:
        priors_df = make_df(spark, "target INT, weight INT", priors.items())
        paths = TwoHopPaths(*hop_dfs, Prior(spark.range(65).toDF("origin"), priors_df))
        for origin in range(65):
            weights_by_origin[origin].update(priors)
    else:
        paths = TwoHopPaths(*hop_dfs)
        target_counts = [
            (origin, len(weights))
            for origin, weights in weights_by_origin.items()
            if weights
        ]
        assert_rows_equal(paths.distinct_targets(), target_counts)
    expected = []
    for origin, weights in weights_by_origin.items():
        candidates = sorted(
            (-w, dst) for dst, w in weights.items() if (origin, dst) not in excluded
        )
        expected += [
            (origin, target, -w, rnk)
            for rnk, (w, target) in enumerate(candidates[:4], 1)
        ]
    top_targets_df = paths.strongest(
        4, make_df(spark, "origin INT, target INT", excluded)
    )
    assert_rows_equal(top_targets_df.drop("paths"), expected)


def test_overlaps_with_more_hubs_than_signature_bits(spark, either_path):
    memberships = [
        (via, item, 1 + via % 3)
        for via, item in _generate_random_edges(1, 150, 80, 900)
    ]
    overlap_weights = Counter()
    for (via, a, weight), (other_via, b, _) in combinations(memberships, 2):
        overlap_weights[a, b] += weight * (via == other_via)
    pairs_df = Overlaps.of(
        make_df(spark, "via INT, item INT, weight INT", memberships), 4
    ).pairs()
    assert_rows_equal(
        pairs_df,
        [(*pair, weight) for pair, weight in overlap_weights.items() if weight >= 4],
    )


def test_hub_with_ten_billion_paths_is_not_expanded(spark):
    ids_df = spark.range(100_000)
    paths = TwoHopPaths(
        ids_df.selectExpr("id AS origin", "0 AS via"),
        ids_df.selectExpr("0 AS via", "id AS target", "1 AS weight"),
    )
    top_targets_df = paths.strongest(
        2, excluded=ids_df.selectExpr("id AS origin", "id AS target")
    )
    assert_rows_equal(
        top_targets_df.groupBy("target").count(), [(0, 99_999), (1, 99_999), (2, 2)]
    )


def test_small_hubs_do_not_cause_repeated_expansion_of_large_hub(spark):
    # If signatures included all 17 hubs, the large hub would be expanded once per origin.
    ids_df = spark.range(2**16)
    small_hub_edges_df = ids_df.selectExpr(
        "id", "explode(sequence(0, 15)) AS via"
    ).filter("getbit(id, via) = 1")
    first_hop_df = ids_df.selectExpr("id AS origin", "-1 AS via").union(
        small_hub_edges_df
    )
    second_hop_df = ids_df.selectExpr("-1 AS via", "id AS target", "1 AS weight")
    second_hop_df = second_hop_df.union(
        spark.range(16).selectExpr("int(id)", "-1", "1")
    )
    with settings(spark, {HOT_ROWS_SETTING: "10000"}):
        target_counts_df = TwoHopPaths(first_hop_df, second_hop_df).distinct_targets()
        assert_rows_equal(
            target_counts_df.groupBy("targets").count(),
            [(2**16, 1), (2**16 + 1, 2**16 - 1)],
        )
