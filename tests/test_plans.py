"""Tests for the physical plan properties that matter most at scale."""

import re
from itertools import pairwise

import pytest

from feedlens.jobs.store import Store
from feedlens.operators.accounts import find_users
from feedlens.operators.posts import posts_by_author
from feedlens.plans import feeds, follows, hashtags, loading, posts, trends
from feedlens.sources.inputs import read_table
from tests.support.frames import get_physical_plan, settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def test_trending_prunes_columns_and_parses_timestamps_once(spark, sample_dir):
    plan = get_physical_plan(trends.trending(spark, sample_dir))
    assert "ReadSchema: struct<text:string,created_at:string>" in plan
    assert plan.count("try_cast(") == 1
    assert plan.count("Exchange") == 3


@pytest.mark.parametrize(
    "query", [trends.trending, feeds.recent_posts, hashtags.hashtag_pages]
)
def test_top_k_applies_partial_limit_before_shuffle(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        posts.parse_created_at,
        posts.check_post_length,
        trends.hashtags,
        loading.read_posts,
    ],
)
def test_row_level_transformations_do_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, sample_dir))


def test_profile_view_applies_semi_join_before_limit_and_explode(spark, sample_dir):
    plan = (
        feeds.profile_view(spark, sample_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    operators = re.findall(r"WindowGroupLimit|Generate explode|Join \w+|Relation", plan)
    assert "Generate explode" in operators
    for parent, child in pairwise(operators):
        if parent == "WindowGroupLimit":
            assert child == "Join LeftSemi"
        if parent == "Generate explode":
            assert child == "WindowGroupLimit"


def test_read_posts_parses_json_once(spark, sample_dir):
    assert (
        get_physical_plan(loading.read_posts(spark, sample_dir)).count("parseJson") == 1
    )


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(route,following)" in get_physical_plan(
        follows.following_list(spark, sample_dir)
    )
    for lookup, table_name in [(find_users, "accounts"), (posts_by_author, "posts")]:
        result_df = lookup(read_table(spark, sample_dir, table_name), ["a", "b"])
        assert "In(username, [a,b])" in get_physical_plan(result_df)


def test_date_filter_prunes_stored_post_partitions(spark, world_dir):
    stored_df = (
        Store.temporary(spark)
        .import_posts(read_table(spark, world_dir, "posts"))
        .posts.read()
    )
    plan = get_physical_plan(stored_df.filter("created_date = '2024-01-02'"))
    assert re.search(r"PartitionFilters: \[[^]]*2024-01-02", plan)
