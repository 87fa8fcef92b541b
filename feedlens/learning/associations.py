"""A sparse additive model of associations between features and targets, such as words and tags.

A target's score is its base rate plus the weight of each feature present. A feature is associated
with a target only if they co-occur clearly more often than by chance, which keeps the model small
enough to score every target exactly. Weights are fixed-point integers scaled by 1e9, so sums and
ties don't depend on summation order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.scaling.hubs import Prior, TwoHopPaths
from feedlens.scaling.joins import join_lookup
from feedlens.sources.scratch import materialize

WEIGHT_SCALE = 1_000_000_000

# Pseudo-count added to each feature's example count, which shrinks the weights of rare features.
_SHRINKAGE = 10
# Minimum increase in probability required to associate a feature with a target.
_MIN_EFFECT = 0.01


def fit_association_weights(
    cooccurrences: DataFrame, feature_counts: DataFrame, base_rates: DataFrame
) -> DataFrame:
    """Return ``(via, target, weight)``: how much each feature raises a target's probability.

    ``cooccurrences`` has ``(via, target, both)``, the number of examples containing both.
    ``feature_counts`` has ``(via, examples)``, and ``base_rates`` has ``(target, rate)``, the
    fraction of all examples with that target. One standard deviation is subtracted from each
    co-occurrence count, so a single co-occurrence never creates an association.
    """
    counts = join_lookup(
        join_lookup(cooccurrences.filter("both > 1"), feature_counts, "via"),
        base_rates,
        "target",
    )
    effect_expr = f"(both - sqrt(both) - examples * rate) / (examples + {_SHRINKAGE})"
    return materialize(
        counts.filter(f"{effect_expr} >= {_MIN_EFFECT}").selectExpr(
            "via", "target", f"bigint({effect_expr} * {WEIGHT_SCALE}) AS weight"
        )
    )


def rank_targets(
    features: DataFrame,
    weights: DataFrame,
    base_rates: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return ``(origin, rnk, target, score)``: the top ``k`` targets given ``(origin, via)`` features."""
    base_weights = base_rates.selectExpr(
        "target", f"bigint(rate * {WEIGHT_SCALE}) AS weight"
    )
    prior = Prior(features.select("origin").distinct(), base_weights)
    informative_features = join_lookup(
        features, weights.select("via").distinct(), "via", "left_semi"
    )
    top_targets = TwoHopPaths(informative_features, weights, prior).strongest(
        k, excluded
    )
    return top_targets.select("origin", "rnk", "target", weight_to_score("weight"))


def weight_to_score(weight_col: str) -> Column:
    """Convert a fixed-point weight to a floating-point ``score`` column."""
    return (F.col(weight_col) / WEIGHT_SCALE).alias("score")
