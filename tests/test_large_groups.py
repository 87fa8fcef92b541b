"""Tests for ranking groups that are too large for a single task."""

from feedlens.learning.hashtags import recommend_hashtags
from feedlens.scaling.ordering import rank_within_groups
from feedlens.session import HOT_ROWS_SETTING
from tests.support.frames import assert_rows_equal, at, make_df, collect_rows, settings


def test_rank_column_can_be_named_place(spark, all_hot):
    df = make_df(
        spark, "owner STRING, item BIGINT", [("a", item) for item in range(20)]
    )
    expected = [("a", item, item + 1) for item in range(20)]
    assert_rows_equal(
        rank_within_groups(df, ["owner"], ["item"], name="place"), expected
    )


def test_recommendations_are_unchanged_when_tags_exceed_hot_rows_threshold(spark):
    # Synthetic posts.
    rows = [
        (n, f"u{n % 5}", None, f"#t{n} #t{n % 3}", at(n).isoformat()) for n in range(20)
    ]
    posts_df = make_df(spark, "posts", rows)
    expected = collect_rows(recommend_hashtags(posts_df, at(60), tastes=2))
    assert len(expected) == 50
    with settings(spark, {HOT_ROWS_SETTING: "6"}):
        assert_rows_equal(recommend_hashtags(posts_df, at(60), tastes=2), expected)
