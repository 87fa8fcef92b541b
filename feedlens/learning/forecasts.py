"""Week-ahead forecasts of top hashtag usage and author inactivity.

Both use only the posts before a ``cutoff``.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.times import DAY, HOUR, MICROS, micros_between
from feedlens.operators.posts import filter_timestamped_posts
from feedlens.operators.trends import hashtags
from feedlens.sources.scratch import ScratchTable, materialize

_DAYS_PER_WEEK = 7


def _filter_before_cutoff(
    posts: DataFrame, cutoff: datetime, period_seconds: int
) -> DataFrame:
    """Return posts before the cutoff, adding ``ago``: their age at the cutoff in whole periods."""
    elapsed = micros_between("ts", F.lit(cutoff))
    past_posts = (
        filter_timestamped_posts(posts)
        .withColumn("elapsed", elapsed)
        .filter("elapsed > 0")
    )
    return past_posts.selectExpr(
        "*", f"(elapsed - 1) div {period_seconds * MICROS} AS ago"
    )


def forecast_hashtags(
    posts: DataFrame, cutoff: datetime, tags: int = 10, history_days: int = 21
) -> DataFrame:
    """Return ``(tag, hour_start, forecast)`` for the most used tags and each hour of the next week.

    The forecast is the tag's median count for that hour of day and the two adjacent hours, over
    ``history_days``. The median is robust to spikes and minimizes absolute error.
    """
    hourly_counts = materialize(
        hashtags(_filter_before_cutoff(posts, cutoff, HOUR))
        .groupBy("tag", "ago")
        .count()
    )
    top_tags = hourly_counts.groupBy("tag").agg(F.sum("count").alias("uses"))
    top_tags = top_tags.orderBy(F.desc("uses"), "tag").limit(tags)
    hour_spine = top_tags.selectExpr(
        "tag", f"explode(sequence(0L, {24 * history_days - 1})) AS ago"
    )
    hour_start = F.timestamp_micros(
        F.unix_micros(F.lit(cutoff)) + F.col("ahead") * HOUR * MICROS
    )
    return (
        hour_spine.join(hourly_counts, ["tag", "ago"], "left")
        .selectExpr("*", "explode(array(-1, 0, 1)) AS beside")
        .groupBy("tag", F.expr("pmod(beside - ago - 1, 24) AS hour"))
        .agg(F.expr("median(coalesce(count, 0)) AS forecast"))
        .selectExpr(
            "*", f"explode(sequence(hour, {24 * _DAYS_PER_WEEK - 1}, 24)) AS ahead"
        )
        .select("tag", hour_start.alias("hour_start"), "forecast")
    )


def predict_silent_authors(
    posts: DataFrame, cutoff: datetime, history_days: int = 28
) -> DataFrame:
    """Return ``(username, post_count, p_silent)``: the probability of no posts in the next week.

    A logistic regression is trained on features as of one week before the cutoff, for which labels
    are known. Unless both classes are present, it falls back to a constant-rate Poisson model for
    each author.
    """
    daily_table = ScratchTable(posts.sparkSession)
    past_posts = _filter_before_cutoff(
        posts.filter("username IS NOT NULL"), cutoff, DAY
    )
    daily_counts = daily_table.write(
        past_posts.groupBy("username", "ago").count(), oldest=F.max("ago")
    )
    observed_days = (daily_table.metrics["oldest"] or 0) + 1

    def build_features(days_back: int) -> DataFrame:
        window_days = max(min(observed_days - days_back, history_days), 1)
        return _build_activity_features(
            daily_counts.withColumn("ago", F.col("ago") - days_back), window_days
        )

    training_table = ScratchTable(posts.sparkSession)
    training = training_table.write(
        build_features(_DAYS_PER_WEEK),
        silent=F.expr("count_if(label = 1)"),
        active=F.expr("count_if(label = 0)"),
    )
    author_features = build_features(0)
    if not all(training_table.metrics.values()):
        return author_features.selectExpr(
            "username", "post_count", f"exp(-{_DAYS_PER_WEEK} * rate) p_silent"
        )
    training = training.select(
        "label", array_to_vector(F.col("features")).alias("features")
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(training)
    terms = (
        F.col("features")[i] * float(coef) for i, coef in enumerate(model.coefficients)
    )
    p_silent = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return author_features.select("username", "post_count", p_silent.alias("p_silent"))


def _build_activity_features(daily_counts: DataFrame, window_days: int) -> DataFrame:
    """Build ``features`` for authors with past posts; rows with ``ago < 0`` affect only ``label``."""
    in_window = f"ago BETWEEN 0 AND {window_days - 1}"
    features = F.expr(
        "array(ln(rate), ln(regularity), ln(1 + last_week), ln(1 + idle_days))"
    )
    return (
        daily_counts.groupBy("username")
        .agg(
            F.expr("sum(if(ago >= 0, count, 0)) AS post_count"),
            F.expr(f"(sum(if({in_window}, count, 0)) + 0.5D) / {window_days} AS rate"),
            F.expr(f"(count_if({in_window}) + 0.5D) / {window_days} AS regularity"),
            F.expr(
                f"sum(if(ago BETWEEN 0 AND {_DAYS_PER_WEEK - 1}, count, 0)) AS last_week"
            ),
            F.expr("min(if(ago >= 0, ago, NULL)) AS idle_days"),
            F.expr("double(min(ago) >= 0) AS label"),
        )
        .filter("post_count > 0")
        .withColumn("features", features)
    )
