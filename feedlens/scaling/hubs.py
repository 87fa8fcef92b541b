"""Exact two-hop joins that avoid row explosion at hubs (high-degree nodes).

Many queries join through an intermediate node: from a viewer through the authors they follow to
hashtags, or from a hashtag through a post to other hashtags. A node with a million edges on each
side produces a trillion paths. Such hubs are rare, so each is assigned one bit of a *signature*
bitmask, and their contribution is computed once for all nodes connected to the same hubs. All
other intermediate nodes are joined with :func:`feedlens.scaling.joins.join_many_to_many`. No path
is dropped, regardless of the number of hubs.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from feedlens.scaling.hot_keys import NO_HOT_KEYS, HotKeys, add_hot_key_columns
from feedlens.scaling.joins import join_many_to_many, compute_join_loads, join_lookup
from feedlens.scaling.ordering import (
    rank_within_groups,
    get_top_k_per_key,
    with_row_index,
)
from feedlens.session import hot_rows, estimate_num_partitions, get_shuffle_partitions
from feedlens.sources.scratch import ScratchTable, materialize

_SIGNATURE_BITS = 63
_HUB_COUNTS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, _SIGNATURE_BITS)


@dataclass(frozen=True)
class _Hubs:
    """Hot ``via`` keys, split into the ``chosen`` hubs (one signature bit each) and ``others``."""

    chosen: Sequence[Row]
    others: Sequence[Row]
    signatures: DataFrame | None = None

    @classmethod
    def find(
        cls,
        left_df: DataFrame,
        right_df: DataFrame,
        node_col: str,
        cost_fn: Callable[[int, Row], int],
    ) -> "_Hubs":
        """Select the hubs that minimize estimated cost and compute a signature per ``node_col``.

        Each additional hub creates more distinct signatures, each of which repeats the work for
        hotter hubs. ``cost_fn`` returns a hub's cost given the number of signatures that include it.
        """
        spark = left_df.sparkSession
        hot_keys = compute_join_loads(
            left_df, right_df, ["via"], _SIGNATURE_BITS + get_shuffle_partitions(spark)
        )
        if not hot_keys:
            return cls([], [])
        hub_counts = sorted({min(count, len(hot_keys)) for count in _HUB_COUNTS})
        mask_exprs = {count: f"signature & {2**count - 1}L" for count in hub_counts}
        hub_edges_df = (
            cls(hot_keys[:_SIGNATURE_BITS], []).mark(left_df).filter("hub_bit > 0")
        )
        table = ScratchTable(spark)
        signatures_df = table.write(
            hub_edges_df.groupBy(node_col).agg(F.expr("bit_or(hub_bit) AS signature")),
            **{
                f"of{n}": F.expr(f"approx_count_distinct({mask_exprs[n]}, 0.2)")
                for n in hub_counts
            },
        )

        def estimate_cost(count: int) -> float:
            num_signatures = table.metrics[f"of{count}"]
            hub_cost = sum(
                cost_fn(min(num_signatures, hub.lefts), hub) for hub in hot_keys[:count]
            )
            return hub_cost + sum(hub.load for hub in hot_keys[count:])

        best_count = min(hub_counts, key=estimate_cost)
        signatures_df = signatures_df.selectExpr(
            node_col, f"{mask_exprs[best_count]} AS signature"
        )
        return cls(
            hot_keys[:best_count],
            hot_keys[best_count:],
            signatures_df.filter("signature > 0"),
        )

    def mark(self, edges_df: DataFrame) -> DataFrame:
        """Add ``hub_bit``, which is 0 unless the edge's ``via`` is a chosen hub."""
        bits = {hub["_key"]: 1 << position for position, hub in enumerate(self.chosen)}
        return add_hot_key_columns(edges_df, ["via"], {"hub_bit": bits}, default=0)


def _explode_signature_bits(signatures_df: DataFrame) -> DataFrame:
    """Return one ``(signature, hub_bit)`` row per set bit of each distinct signature."""
    return (
        signatures_df.select("signature")
        .distinct()
        .selectExpr(
            "signature", f"explode(sequence(0, {_SIGNATURE_BITS - 1})) AS position"
        )
        .selectExpr("signature", "signature & shiftleft(1L, position) AS hub_bit")
        .filter("hub_bit > 0")
    )


def _aggregate_paths(paths_df: DataFrame, *key_cols: str) -> DataFrame:
    """Sum weights and path counts per key, preserving the endpoint attributes."""
    sum_aggs = [F.sum(name).alias(name) for name in ("weight", "paths")]
    attribute_cols = [
        name for name in ("signature", "prior", "banned") if name in paths_df.columns
    ]
    attribute_aggs = [
        F.max(name).alias(name) for name in attribute_cols if name not in key_cols
    ]
    return paths_df.groupBy(*key_cols).agg(*sum_aggs, *attribute_aggs)


def _get_top_candidate_paths(
    origins_df: DataFrame, ranking_df: DataFrame, k: int, excluded: DataFrame | None
) -> DataFrame:
    """Return zero-weight paths to the top-k candidates based on each signature's shared weights.

    An origin's own paths can only add weight, so it is enough to take the first ``k`` targets for
    its signature in ``ranking_df``, plus one for each target that it excludes.
    """
    if excluded is None:
        limits_df = origins_df.withColumn("depth", F.lit(k))
    else:
        limits_df = origins_df.join(
            excluded.groupBy("origin").count(), "origin", "left"
        )
        limits_df = limits_df.withColumn("depth", F.zeroifnull("count") + k)
    candidate_ranks_df = limits_df.selectExpr(
        "origin", "signature", "explode(sequence(1L, depth)) AS rnk"
    )
    return join_lookup(candidate_ranks_df, ranking_df, ["signature", "rnk"]).selectExpr(
        "origin", "signature", "target", "prior", "0 AS weight"
    )


class Prior(NamedTuple):
    """Base ``weights (target, weight)`` of all targets, applied to all ``origins (origin)``."""

    origins: DataFrame
    weights: DataFrame


class TwoHopPaths:
    """All two-hop paths ``origin -> via -> target``.

    ``first`` has distinct ``(origin, via)`` rows, and ``second`` has one ``(via, target, weight)``
    row per edge, with a positive weight. Both are read several times.

    Endpoint attributes (hub bitmasks and the target's prior) are joined to the edges before the
    paths are expanded, because there are far fewer edges than paths.
    """

    def __init__(self, first: DataFrame, second: DataFrame, prior: Prior | None = None):
        hubs = _Hubs.find(
            first,
            second,
            "origin",
            lambda num_signatures, hub: num_signatures * hub.rights,
        )
        out_degrees_df = second.groupBy("via").agg(F.expr("count(*) AS paths"))
        hub_targets_df = (
            hubs.mark(second).filter("hub_bit > 0") if hubs.chosen else None
        )
        second = second.withColumn("paths", F.lit(1))
        if prior is None:
            second = second.withColumn("prior", F.lit(0))
        else:
            second = join_lookup(
                second, prior.weights.toDF("target", "prior"), "target"
            )

        self._prior = prior
        self._signatures = hubs.signatures
        self._through_hubs = None
        non_hub_first_df = (
            hubs.mark(first).filter("hub_bit = 0") if hubs.chosen else first
        )
        if hubs.chosen:
            first, second = hubs.mark(first), hubs.mark(second)
            hub_paths_df = join_many_to_many(
                _explode_signature_bits(self._signatures),
                second.filter("hub_bit > 0"),
                "hub_bit",
            )
            self._through_hubs = materialize(
                _aggregate_paths(hub_paths_df, "signature", "target")
            )
            first, second = (
                df.filter("hub_bit = 0").drop("hub_bit") for df in (first, second)
            )
            first = join_lookup(first, self._signatures, "origin", "left").fillna(
                0, ["signature"]
            )
            hub_targets_df = hub_targets_df.groupBy("target").agg(
                F.expr("bit_or(hub_bit) AS hubs")
            )
            second = join_lookup(
                second, materialize(hub_targets_df), "target", "left"
            ).fillna(0, ["hubs"])
        else:
            first = first.withColumn("signature", F.lit(0))
            second = second.withColumn("hubs", F.lit(0))
        non_hub_paths_df = join_many_to_many(first, second, "via", hubs.others)
        has_hub_path = F.expr("signature & hubs > 0")
        self._ordinary = non_hub_paths_df.withColumn("via_hub", has_hub_path).drop(
            "via", "hubs"
        )
        self._path_counts = join_lookup(non_hub_first_df, out_degrees_df, "via")

    def strongest(self, k: int, excluded: DataFrame | None = None) -> DataFrame:
        """Return ``(origin, target, weight, paths, rnk)`` for each origin's top ``k`` targets.

        Targets are ranked by ``weight``, their prior plus the sum of their path weights, with ties
        broken by lowest target. ``(origin, target)`` pairs in ``excluded`` do not take up a rank.
        """
        signature_expr = "if(via_hub, signature, 0) AS signature"
        paths_df = self._ordinary.selectExpr(
            "target", "origin", "weight", signature_expr, "prior"
        )
        if self._signatures is not None:
            rank_args = (
                self._through_hubs,
                ["signature"],
                [F.expr("weight + prior").desc(), "target"],
            )
            ranking_df = (
                get_top_k_per_key(*rank_args, k)
                if excluded is None
                else rank_within_groups(*rank_args)
            )
            paths_df = paths_df.unionByName(
                _get_top_candidate_paths(self._signatures, ranking_df, k, excluded)
            )
        if self._prior is not None:
            origins_df, weights_df = (
                df.withColumn("signature", F.lit(0)) for df in self._prior
            )
            ranking_df = with_row_index(
                weights_df, [F.desc("weight"), "target"], "position"
            ).selectExpr(
                "signature", "target", "weight AS prior", "position + 1 AS rnk"
            )
            paths_df = paths_df.unionByName(
                _get_top_candidate_paths(origins_df, ranking_df, k, excluded)
            )
        if excluded is not None:
            paths_df = paths_df.unionByName(
                excluded.select("origin", "target"), allowMissingColumns=True
            )
        paths_df = self._by_origin(
            paths_df.drop("prior") if self._prior is None else paths_df
        )
        # Weight encodes the row type: positive for a path, 0 for a candidate, null if excluded.
        flag_cols = {"paths": F.expr("int(weight > 0)"), "banned": F.isnull("weight")}
        totals_df = _aggregate_paths(
            paths_df.withColumns(flag_cols), "origin", "piece", "target"
        )
        if excluded is not None:
            totals_df = totals_df.filter("NOT banned")
        if self._prior is None:
            totals_df = totals_df.withColumn("prior", F.lit(0))
        # Totals with no hub contribution are final, so prune them to the top k per salt bucket.
        window = Window.partitionBy("origin", "piece")
        local_rank = F.row_number().over(
            window.orderBy(F.expr("weight + prior").desc(), "target")
        )
        totals_df = totals_df.withColumn("place", local_rank).filter(
            f"signature > 0 OR place <= {k}"
        )
        if self._signatures is not None:
            totals_df = self._with_hub_paths(totals_df)
        totals_df = totals_df.selectExpr(
            "origin", "target", "weight + prior AS weight", "paths"
        )
        return get_top_k_per_key(totals_df, ["origin"], [F.desc("weight"), "target"], k)

    def distinct_targets(self) -> DataFrame:
        """Return ``(origin, targets)``, the distinct target count for each origin with a path."""
        reachable_df = self._ordinary.select("signature", "origin", "target").distinct()
        if self._signatures is None:
            return reachable_df.groupBy("origin").agg(F.expr("count(*) AS targets"))
        non_hub_targets_df = join_lookup(
            reachable_df, self._through_hubs, ["signature", "target"], "left_anti"
        )
        hub_target_counts_df = self._through_hubs.groupBy("signature").agg(
            F.expr("count(*) AS targets")
        )
        return (
            non_hub_targets_df.selectExpr("origin", "1L AS targets")
            .unionByName(
                join_lookup(self._signatures, hub_target_counts_df, "signature").drop(
                    "signature"
                )
            )
            .groupBy("origin")
            .agg(F.expr("sum(targets) AS targets"))
        )

    def _by_origin(self, paths_df: DataFrame) -> DataFrame:
        """Repartition paths by origin, salting hot origins with a target hash in ``piece``."""
        spark = paths_df.sparkSession
        table = ScratchTable(spark)
        total_paths = F.sum("paths")
        counts_df = self._path_counts.groupBy("origin").agg(total_paths.alias("paths"))
        counts_df = table.write(counts_df, size=total_paths, largest=F.max("paths"))
        is_skewed = (table.metrics["largest"] or 0) > hot_rows(spark)
        hot_keys = (
            HotKeys.of(counts_df, ["origin"], weight="paths")
            if is_skewed
            else NO_HOT_KEYS
        )
        table.discard()
        paths_df = (
            hot_keys.with_pieces(paths_df, ["origin"])
            if hot_keys
            else paths_df.withColumn("_pieces", F.lit(1))
        )
        paths_df = paths_df.withColumn(
            "piece", F.expr("pmod(xxhash64(target), _pieces)")
        ).drop("_pieces")
        num_partitions = estimate_num_partitions(spark, table.metrics["size"] or 0)
        return paths_df.repartition(num_partitions, "origin", "piece")

    def _with_hub_paths(self, totals_df: DataFrame) -> DataFrame:
        hub_totals_df = self._through_hubs.selectExpr(
            "signature", "target", "struct(weight, paths) hub"
        )
        return join_lookup(
            totals_df, hub_totals_df, ["signature", "target"], "left"
        ).withColumns(
            {
                name: F.expr(f"{name} + coalesce(hub.{name}, 0)")
                for name in ("weight", "paths")
            }
        )


@dataclass(frozen=True)
class Overlaps:
    """Item pairs that meet a shared-group threshold, without enumerating hub-only pairs.

    ``direct`` has ``(a, b, shared)``, with ``a < b`` and the full overlap, for each such pair that
    shares a non-hub group. If there are hubs, ``classes`` maps their items to a ``signature``, and
    ``class_pairs`` has ``(a_signature, b_signature, shared)``, in both orders, for signature pairs
    that meet the threshold through hubs alone.
    """

    direct: DataFrame
    classes: DataFrame | None = None
    class_pairs: DataFrame | None = None

    @classmethod
    def of(cls, members_df: DataFrame, min_shared: int) -> "Overlaps":
        """Build from distinct ``(via, item, weight)`` rows; each group counts ``weight`` times."""
        hubs = _Hubs.find(
            members_df, members_df, "item", lambda num_signatures, _: num_signatures**2
        )
        if not hubs.chosen:
            pairs_df = _aggregate_group_pairs(
                members_df.withColumn("signature", F.lit(0)), hubs.others
            )
            return cls(
                pairs_df.filter(f"shared >= {min_shared}").select("a", "b", "shared")
            )

        members_df = hubs.mark(members_df)
        signatures_df = hubs.signatures
        build_hub_weight_expr = _make_hub_weight_expr_builder(members_df)
        non_hub_members_df = join_lookup(
            members_df.filter("hub_bit = 0"), signatures_df, "item", "left"
        )
        direct_pairs_df = (
            _aggregate_group_pairs(
                non_hub_members_df.fillna(0, ["signature"]), hubs.others
            )
            .selectExpr(
                "a",
                "b",
                f"shared + {build_hub_weight_expr('a_signature & b_signature')} AS shared",
            )
            .filter(f"shared >= {min_shared}")
        )
        bits_df = materialize(
            _explode_signature_bits(
                signatures_df.filter(
                    f"{build_hub_weight_expr('signature')} >= {min_shared}"
                )
            )
        )
        signature_pairs_df = (
            join_many_to_many(
                bits_df.toDF("a_signature", "bit"),
                bits_df.toDF("b_signature", "bit"),
                "bit",
            )
            # A signature pair matches once per shared hub; deduplicate by keeping the lowest bit.
            .filter("a_signature & b_signature & (bit - 1) = 0")
            .selectExpr(
                "a_signature",
                "b_signature",
                f"{build_hub_weight_expr('a_signature & b_signature')} AS shared",
            )
            .filter(f"shared >= {min_shared}")
        )
        return cls(direct_pairs_df, signatures_df, materialize(signature_pairs_df))

    def pairs(self) -> DataFrame:
        """Return ``(a, b, shared)`` for every pair that meets the threshold, with ``a < b``."""
        if self.classes is None:
            return self.direct
        left_expanded_df = join_many_to_many(
            self.class_pairs, self.classes.toDF("a", "a_signature"), "a_signature"
        )
        hub_pairs_df = join_many_to_many(
            left_expanded_df, self.classes.toDF("b", "b_signature"), "b_signature"
        )
        return (
            self.direct.unionByName(
                hub_pairs_df.filter("a < b").select("a", "b", "shared")
            )
            .groupBy("a", "b")
            .agg(F.expr("max(shared) AS shared"))
        )


def _aggregate_group_pairs(
    members_df: DataFrame, join_loads: Sequence[Row]
) -> DataFrame:
    left_df = members_df.selectExpr(
        "via", "item AS a", "signature AS a_signature", "weight"
    )
    right_df = members_df.selectExpr("via", "item AS b", "signature AS b_signature")
    return (
        join_many_to_many(left_df, right_df, "via", join_loads)
        .filter("a < b")
        .groupBy("a", "b")
        .agg(
            F.expr("sum(weight) AS shared"),
            F.expr("max(a_signature) AS a_signature"),
            F.expr("max(b_signature) AS b_signature"),
        )
    )


def _make_hub_weight_expr_builder(members_df: DataFrame) -> Callable[[str], str]:
    """Return a function that builds the SQL for the total hub weight of a signature expression."""
    hub_weights_df = (
        members_df.filter("hub_bit > 0").groupBy("hub_bit").agg(F.max("weight"))
    )
    masks_by_weight = defaultdict(int)
    for bit, weight in hub_weights_df.collect():
        masks_by_weight[weight] |= bit
    return lambda signature: " + ".join(
        f"{weight}L * bit_count({signature} & {mask}L)"
        for weight, mask in masks_by_weight.items()
    )
