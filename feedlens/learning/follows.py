"""Link prediction: which accounts each account will follow next.

The follow rate is modelled as a sum over four features: two-hop paths through the account's
followees, whether the candidate follows the account, the candidate's popularity, and a constant
baseline. Their coefficients are learned from past requests. Because the model is additive, the top
candidates among *all* accounts can be found without scoring every pair.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.graph.model import FollowGraph
from feedlens.graph.neighbours import find_intermediaries, excluded_suggestion_pairs
from feedlens.operators.follow_log import filter_valid_requests
from feedlens.operators.follows import EDGE_KEYS
from feedlens.scaling.hubs import Prior, TwoHopPaths
from feedlens.scaling.joins import flag_matches, join_lookup
from feedlens.sources.scratch import materialize

_FEATURES = ("paths", "follows_back", "audience", "chance")
# EM converges when an iteration reassigns at most this fraction of the follows between features.
_TOLERANCE = 0.001
# The largest rate is scaled to this integer weight, so sums are exact in any order.
_FIXED_POINT_SCALE = 1_000_000_000


def predict_follows(
    graph: FollowGraph, requests: DataFrame, cutoff: datetime, k: int = 10
) -> DataFrame:
    """Return ``(username, rnk, candidate, score)``: each account's ``k`` most likely new followees.

    Only requests before ``cutoff`` are used. Candidates the account already follows or has requested
    to follow are excluded. The score is the expected number of follows over a period as long as the
    training log.
    """
    requested = filter_valid_requests(requests).filter(
        "is_follow AND follower != followee"
    )
    requested = requested.filter(F.col("ts") < cutoff).select(EDGE_KEYS).distinct()
    # Paths far outnumber edges, so build them from numeric IDs instead of usernames.
    indexed_graph = graph.numbered(by_name=True)
    graph = FollowGraph(
        indexed_graph.nodes.selectExpr("id AS username"),
        indexed_graph.edges.toDF(*EDGE_KEYS),
    )
    for key in EDGE_KEYS:
        requested = join_lookup(requested, indexed_graph.nodes.toDF(key, "id"), key)
        requested = requested.withColumn(key, F.col("id")).select(EDGE_KEYS)
    new_edges = materialize(requested.join(graph.edges, EDGE_KEYS, "left_anti"))

    rates = _fit_rates(graph, new_edges)
    weight_unit = max(rates.values()) / _FIXED_POINT_SCALE
    weights = {
        feature: max(int(rate / weight_unit), 1) for feature, rate in rates.items()
    }

    updated_graph = FollowGraph(graph.nodes, graph.edges.union(new_edges))
    # Encode follow-backs as two-hop paths through a virtual node that only the account links to.
    first_hop = updated_graph.edges.selectExpr(
        "follower AS origin", "2 * followee AS via"
    ).union(updated_graph.nodes.selectExpr("username", "2 * username + 1"))
    second_hop = updated_graph.edges.selectExpr(
        f"""stack(2, 2 * follower, followee, {weights["paths"]}L,
                     2 * followee + 1, follower, {weights["follows_back"]}L)
            AS (via, target, weight)"""
    )
    popularity = updated_graph.nodes.toDF("followee").join(
        updated_graph.audiences(), "followee", "left"
    )
    popularity = popularity.selectExpr(
        "followee AS target",
        f"coalesce(audience, 0) * {weights['audience']} + {weights['chance']} AS weight",
    )
    prior = Prior(updated_graph.nodes.toDF("origin"), materialize(popularity))
    top_candidates = TwoHopPaths(first_hop, second_hop, prior).strongest(
        k, excluded_suggestion_pairs(updated_graph)
    )
    top_candidates = join_lookup(
        top_candidates, indexed_graph.nodes.toDF("username", "origin"), "origin"
    )
    top_candidates = join_lookup(
        top_candidates, indexed_graph.nodes.toDF("candidate", "target"), "target"
    )
    return top_candidates.selectExpr(
        "username", "rnk", "candidate", f"weight * {weight_unit!r}D AS score"
    )


def _fit_rates(graph: FollowGraph, new_edges: DataFrame) -> dict[str, float]:
    """Fit each feature's follow rate in an additive Poisson model by expectation-maximization."""
    path_counts = (
        find_intermediaries(graph, new_edges)
        .groupBy(EDGE_KEYS)
        .agg(F.count("*").alias("paths"))
    )
    examples = flag_matches(
        new_edges, graph.edges.toDF("followee", "follower"), "is_back"
    )
    examples = join_lookup(
        examples.join(path_counts, EDGE_KEYS, "left"),
        graph.audiences(),
        "followee",
        "left",
    )
    examples = materialize(
        examples.fillna(0)
        .selectExpr("paths", "int(is_back) AS follows_back", "audience", "1 AS chance")
        .groupBy(*_FEATURES)
        .count()
    )
    exposure = _compute_exposure(graph)
    rates = {feature: 1 / exposure[feature] for feature in _FEATURES}
    while True:
        terms = {feature: f"{feature} * {rate!r}D" for feature, rate in rates.items()}
        total_expr = " + ".join(terms.values())
        expected_counts = examples.selectExpr(
            *(
                f"sum(cast(count * {terms[c]} / ({total_expr}) AS DECIMAL(24, 6))) {c}"
                for c in _FEATURES
            )
        ).first()
        # Add-one smoothing keeps every rate positive, even without any examples.
        smoothed_counts = {
            feature: float(expected_counts[feature] or 0) + 1 for feature in _FEATURES
        }
        delta = sum(
            abs(smoothed_counts[feature] - rates[feature] * exposure[feature])
            for feature in _FEATURES
        )
        rates = {
            feature: smoothed_counts[feature] / exposure[feature]
            for feature in _FEATURES
        }
        if delta <= 2 * _TOLERANCE * sum(smoothed_counts.values()):
            return rates


def _compute_exposure(graph: FollowGraph) -> dict[str, float]:
    """Return each feature's exposure: its sum over all pairs of accounts."""
    endpoints = graph.edges.selectExpr(
        "stack(2, follower, 0, followee, 1) AS (username, inward)"
    )
    degrees = endpoints.groupBy("username").agg(
        F.expr("double(sum(inward)) AS inward"), F.expr("sum(1 - inward) AS outward")
    )
    num_paths, num_edges = (
        degrees.selectExpr("sum(inward * outward)", "sum(inward)").fillna(0).first()
    )
    num_nodes = graph.nodes.count()
    totals = (num_paths, num_edges, num_edges * num_nodes, num_nodes * num_nodes)
    return {
        feature: max(total, 1) for feature, total in zip(_FEATURES, totals, strict=True)
    }
