"""Tests for shuffle volume when building timelines."""

import random

from feedlens.operators.feeds import build_ranked_timelines
from feedlens.session import HOT_ROWS_SETTING
from tests.support.frames import assert_rows_equal, at, make_df, collect_rows, settings
from tests.support.traffic import shuffled


def test_post_text_is_not_shuffled_once_per_follower(spark):
    # Use random synthetic text so that compression doesn't hide the shuffle volume.
    rng = random.Random(0)
    rows = [(f"u{n % 2}", n, at(n % 7), rng.randbytes(1000).hex()) for n in range(100)]
    posts_df = make_df(
        spark,
        "username STRING, post_id BIGINT, created_ts TIMESTAMP, text STRING",
        rows,
    )
    follows = [
        (f"v{viewer}", f"u{author}") for viewer in range(50) for author in range(2)
    ]
    edges_df = make_df(spark, "follower STRING, followee STRING", follows)
    expected = collect_rows(build_ranked_timelines(edges_df, posts_df))
    assert len(expected) == 5000
    with settings(spark, {HOT_ROWS_SETTING: "200"}), shuffled(spark) as metrics:
        assert_rows_equal(build_ranked_timelines(edges_df, posts_df), expected)
    assert 0 < metrics["bytes"] < 5 * sum(len(row[-1]) for row in rows)
