"""Tests for the shuffle volume of two-hop path ranking."""

from feedlens.scaling.hubs import TwoHopPaths
from feedlens.session import HOT_ROWS_SETTING
from tests.support.frames import assert_rows_equal, make_df, settings
from tests.support.traffic import shuffled


def test_non_hub_paths_are_shuffled_once(spark):
    hub, origins = -1, range(400)
    first_hop = [(origin, via) for origin in origins for via in (hub, origin % 20)]
    second_hop = [(target // 200, target, 1 + target % 200) for target in range(4000)]
    second_hop += [(hub, 200 * via, 500) for via in range(20)]
    first_hop = make_df(spark, "origin BIGINT, via BIGINT", first_hop)
    second_hop = make_df(spark, "via BIGINT, target BIGINT, weight BIGINT", second_hop)
    with settings(spark, {HOT_ROWS_SETTING: "5000"}), shuffled(
        spark
    ) as shuffle_metrics:
        top_targets_df = (
            TwoHopPaths(first_hop, second_hop)
            .strongest(1)
            .select("origin", "target", "weight")
        )
        assert_rows_equal(
            top_targets_df, [(origin, 200 * (origin % 20), 501) for origin in origins]
        )
    assert 0 < shuffle_metrics["rows"] < 1.5 * 400 * 200
