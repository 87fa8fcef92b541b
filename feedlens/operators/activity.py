"""Account activity metrics: profile stats, signup cohorts, posting gaps and authors per hashtag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.times import (
    MICROS,
    WEEK,
    parse_joined_month,
    micros_between,
    period_start,
    utc_date,
)
from feedlens.graph.model import FollowGraph
from feedlens.operators.accounts import deduplicate_accounts
from feedlens.operators.hashtags import explode_distinct_hashtags
from feedlens.operators.posts import filter_timestamped_posts, with_created_ts
from feedlens.scaling.hot_keys import HotKeys
from feedlens.scaling.ordering import running_max, add_running_aggregates

UNKNOWN_COHORT = "unknown"


def compute_account_stats(graph: FollowGraph, posts: DataFrame) -> DataFrame:
    """Count each account's followers, followees, mutual follows, posts, and days with a post."""
    endpoints = graph.links().selectExpr(
        "stack(2, a, b_follows, a_follows, b, a_follows, b_follows) AS (username, inward, outward)"
    )
    follow_stats = endpoints.groupBy("username").agg(
        F.expr("count_if(inward) AS follower_count"),
        F.expr("count_if(outward) AS following_count"),
        F.expr("count_if(inward AND outward) AS mutual_count"),
    )
    post_stats = (
        with_created_ts(posts)
        .groupBy("username")
        .agg(
            F.count("*").alias("post_count"),
            F.min("created_ts").alias("first_post_ts"),
            F.max("created_ts").alias("last_post_ts"),
            F.count_distinct(utc_date("created_ts")).alias("active_days"),
        )
    )
    return (
        graph.nodes.join(follow_stats, "username", "left")
        .join(post_stats, "username", "left")
        .fillna(0)
    )


def compute_cohort_activity(accounts: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute weekly active accounts and post counts for each monthly signup cohort."""
    cohort = F.coalesce(parse_joined_month("joined"), F.lit(UNKNOWN_COHORT)).alias(
        "cohort"
    )
    cohort_members = deduplicate_accounts(accounts).select("username", cohort)
    week_start = utc_date(period_start("ts", WEEK)).alias("week_start")
    weekly_activity = (
        filter_timestamped_posts(posts)
        .groupBy("username", week_start)
        .count()
        .join(cohort_members, "username")
        .groupBy("cohort", "week_start")
        .agg(F.count("*").alias("active_accounts"), F.sum("count").alias("post_count"))
    )
    cohort_sizes = cohort_members.groupBy("cohort").agg(
        F.count("*").alias("cohort_size")
    )
    return weekly_activity.join(cohort_sizes, "cohort").selectExpr(
        "cohort",
        "week_start",
        "cohort_size",
        "active_accounts",
        "post_count",
        "active_accounts / cohort_size AS active_share",
    )


def estimate_posting_gap_quantiles(posts: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate daily quantiles of the gap in seconds between an author's consecutive posts.

    Each quantile is an observed gap with a relative rank error of at most ``1 / accuracy``.
    """
    authored_posts = posts.filter("username IS NOT NULL")
    with_previous_ts = add_running_aggregates(
        filter_timestamped_posts(authored_posts).select("username", "ts", "post_id"),
        ["username"],
        ["ts", "post_id"],
        HotKeys.of(authored_posts, ["username"]),
        previous=running_max("ts", before=True),
    )
    gap_seconds = micros_between("previous", "ts") / MICROS
    return (
        with_previous_ts.filter("previous IS NOT NULL")
        .groupBy(utc_date("ts").alias("post_day"))
        .agg(
            F.count("*").alias("gap_count"),
            F.percentile_approx(gap_seconds, [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
        .selectExpr(
            "post_day", "gap_count", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def estimate_hashtag_authors(posts: DataFrame, precision: int = 13) -> DataFrame:
    """Count posts and estimate daily and weekly distinct authors for each tag and day.

    The week is a rolling window of that day and the previous six. Each day has a HyperLogLog sketch
    of ``2 ** precision`` registers (about 1% error by default); a week is the union of its days.
    """
    daily_sketches = (
        explode_distinct_hashtags(
            filter_timestamped_posts(posts.filter("username IS NOT NULL"))
        )
        .groupBy("tag", utc_date("ts").alias("post_day"))
        .agg(
            F.count("*").alias("post_count"),
            # Hash first: sketches skip empty strings, but the empty username is a valid author.
            F.hll_sketch_agg(F.xxhash64("username"), precision).alias("authors"),
        )
    )
    week_window = (
        Window.partitionBy("tag").orderBy(F.unix_date("post_day")).rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "tag",
        "post_day",
        "post_count",
        F.hll_sketch_estimate("authors").alias("day_authors"),
        F.hll_sketch_estimate(F.hll_union_agg("authors").over(week_window)).alias(
            "week_authors"
        ),
    )
