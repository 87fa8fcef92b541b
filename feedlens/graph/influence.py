"""Influence scores based on global and topic-personalized PageRank over the follow graph."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.graph.blocks import blocked
from feedlens.graph.model import FollowGraph
from feedlens.operators.hashtags import explode_distinct_hashtags
from feedlens.scaling.joins import join_lookup
from feedlens.sources.scratch import ScratchTable, materialize

DAMPING = 0.85

_CHECKPOINT_INTERVAL = 4
_HISTORY_SIZE = 5


def influence_rank(
    graph: FollowGraph, damping: float = DAMPING, tolerance: float = 1e-8
) -> DataFrame:
    """Return PageRank as ``(username, score)``, once no relative change exceeds ``tolerance``.

    Dangling nodes (accounts that follow nobody) distribute their score uniformly. That only scales
    the solution, so the loop solves ``x = 1 + damping * received``, several steps at a time, and
    the scores are normalized at the end.

    Closed cycles of accounts make power iteration slow to converge. The next estimate is therefore
    the combination of recent iterates that minimizes the residual (Anderson acceleration), as long
    as that keeps up with the convergence rate guaranteed by power iteration.
    """
    numbered = graph.numbered()
    table = ScratchTable(graph.nodes.sparkSession)
    steps = range(_CHECKPOINT_INTERVAL + 1)
    with blocked(numbered.edges) as blocks:
        restarts = blocks.walk(
            numbered.nodes.selectExpr("id", "1D AS base"), steps[:-1], damping
        )
        base = restarts.groupBy("id").agg(F.expr("sum(base) AS base"))
        state, estimate_sql, lags, residual_bound = (
            table.write(base),
            "base",
            range(0),
            None,
        )
        while True:
            # x0 is the latest iterate and d0 its residual; x1 and d1 are from the iteration before.
            lags = range(min(len(lags) + 1, _HISTORY_SIZE))
            history = [
                f"{prefix}{lag - 1} AS {prefix}{lag}"
                for lag in lags[1:]
                for prefix in "xd"
            ]
            estimates = state.selectExpr("id", f"{estimate_sql} AS carried")
            propagated = blocks.walk(estimates, steps[-1:], damping)
            iterate_sql = "base + coalesce(carried, 0)"
            state = table.write(
                state.join(propagated, "id", "left").selectExpr(
                    "id",
                    "base",
                    f"{iterate_sql} AS x0",
                    f"{iterate_sql} - ({estimate_sql}) AS d0",
                    *history,
                ),
                moving=F.expr(f"count_if(abs(d0) > {tolerance}D * x0)"),
                moved=F.expr("sum(abs(d0))"),
                total=F.sum("x0"),
                **{
                    f"d{i}d{j}": F.expr(f"sum(d{i} * d{j} / greatest(x0 * x0, 1))")
                    for i in lags
                    for j in lags[i:]
                },
            )
            if not table.metrics["moving"]:
                break
            residual = table.metrics["moved"]
            residual_bound = (
                residual_bound * damping**_CHECKPOINT_INTERVAL
                if residual_bound
                else residual
            )
            estimate_sql = (
                _build_extrapolation_sql(table.metrics, lags)
                if residual <= 2 * residual_bound
                else "x0"
            )
    score = F.col("x0") / F.lit(table.metrics["total"])
    return numbered.nodes.join(state, "id").select("username", score.alias("score"))


def _build_extrapolation_sql(inner_products: dict, lags: range) -> str:
    """Build SQL for the affine combination of recent iterates that minimizes the residual."""
    gram = np.array(
        [[inner_products[f"d{min(i, j)}d{max(i, j)}"] for j in lags] for i in lags]
    )
    scale = np.sqrt(np.diag(gram))
    regularized = gram / np.outer(scale, scale) + 1e-12 * np.eye(len(lags))
    weights = np.linalg.solve(regularized, 1 / scale) / scale
    weights /= weights.sum()
    # Express it as a correction to x0 so that the weights sum to exactly 1, however large they are.
    return "x0" + "".join(
        f" + {float(weights[lag])!r}D * (x{lag} - x0)" for lag in lags[1:]
    )


def topic_influence(
    graph: FollowGraph,
    posts: DataFrame,
    num_topics: int = 3,
    num_steps: int = 20,
    damping: float = DAMPING,
) -> DataFrame:
    """Return personalized PageRank as ``(tag, username, score)`` for the tags with the most users.

    Each tag's random walk runs for ``num_steps`` steps. It is seeded with the accounts that used
    the tag, and teleports back to them on every restart and from every dangling node. Accounts
    that it never reaches are omitted.

    Restarted probability mass propagates just like the seed distribution. The seeds are therefore
    propagated only once, for all tags together, and the result is a weighted sum over the steps.
    """
    numbered = graph.numbered()
    users = explode_distinct_hashtags(posts).select("tag", "username").distinct()
    users = materialize(join_lookup(users, numbered.nodes, "username"))
    top_tags = (
        users.groupBy("tag")
        .count()
        .orderBy(F.desc("count"), "tag")
        .limit(num_topics)
        .collect()
    )
    if not top_tags:
        return users.select("tag", "username", F.lit(0.0).alias("score"))

    tags_by_column = {f"walk{index}": row for index, row in enumerate(top_tags)}
    seed_columns = [
        F.max(F.when(F.col("tag") == tag, 1 / user_count).otherwise(0)).alias(column)
        for column, (tag, user_count) in tags_by_column.items()
    ]
    seeds = (
        users.filter(F.col("tag").isin([row.tag for row in top_tags]))
        .groupBy("id")
        .agg(*seed_columns)
    )
    checkpoints = [materialize(seeds.withColumn("age", F.lit(0)))]
    with blocked(numbered.edges) as blocks:
        for step in range(0, num_steps, _CHECKPOINT_INTERVAL):
            latest = checkpoints[-1].filter(f"age = {step}").drop("age")
            propagated = blocks.walk(
                latest,
                range(1, min(_CHECKPOINT_INTERVAL, num_steps - step) + 1),
                damping,
            )
            checkpoints.append(
                materialize(propagated.withColumn("age", F.expr(f"int(age + {step})")))
            )
    step_scores = reduce(DataFrame.union, checkpoints)

    step_totals = (
        step_scores.groupBy("age")
        .agg(*(F.sum(column).alias(column) for column in tags_by_column))
        .collect()
    )
    scores = []
    for column, row in tags_by_column.items():
        weights = _compute_restart_weights(
            {total.age: total[column] for total in step_totals}, num_steps
        )
        score = F.sum(F.get(F.lit(weights), "age") * F.col(column))
        scores.append(F.struct(F.lit(row.tag).alias("tag"), score.alias("score")))
    return (
        numbered.nodes.join(
            step_scores.groupBy("id").agg(F.array(scores).alias("scores")), "id"
        )
        .select("username", F.inline("scores"))
        .filter("score > 0")
        .select("tag", "username", "score")
    )


def _compute_restart_weights(
    mass_by_step: dict[int, float], num_steps: int
) -> list[float]:
    """Return the mass that restarted 0, 1, 2, ... steps ago, given the mass remaining per step."""
    weights = [1.0]
    for _ in range(num_steps):
        remaining_mass = sum(
            weight * mass_by_step.get(step, 0) for step, weight in enumerate(weights, 1)
        )
        weights.insert(0, 1 - remaining_mass)
    return weights
