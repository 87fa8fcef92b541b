"""Sessionize page requests and attribute follows to profile views."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.times import MICROS, MINUTE, micros_between, period_number
from feedlens.operators.follow_log import filter_valid_requests
from feedlens.scaling.ordering import lowest, add_running_aggregates

SESSION_GAP = 30 * MINUTE
FOLLOW_ATTRIBUTION_WINDOW = 10 * MINUTE

PROFILE_VIEW_KEYS = ["viewer", "owner_name"]
_COUNTER_COLUMNS = ["request_count", "home_count", "profile_count"]


def build_single_request_sessions(page_requests: DataFrame) -> DataFrame:
    """Build one session per logged-in request, as input for :func:`merge_sessions`."""
    return page_requests.filter("viewer IS NOT NULL").selectExpr(
        "viewer",
        "ts AS first_ts",
        "ts AS last_ts",
        "1L AS request_count",
        "bigint(route = 'home') AS home_count",
        "bigint(route = 'profile') AS profile_count",
    )


def merge_sessions(sessions: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Merge a viewer's sessions that are separated by at most ``gap`` seconds of inactivity.

    Sessions that start in the same ``gap``-second bucket always merge, so they are pre-aggregated
    before the shuffle. Even a crawler then has only one row per bucket to sort.
    """
    aggregates = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *(F.sum(counter).alias(counter) for counter in _COUNTER_COLUMNS),
    ]
    buckets = sessions.groupBy("viewer", period_number("first_ts", gap)).agg(
        *aggregates
    )
    viewer_window = Window.partitionBy("viewer").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        viewer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "after_pause", micros_between(previous_end, "first_ts") > gap * MICROS
        )
        .withColumn("session", F.count_if("after_pause").over(viewer_window))
        .groupBy("viewer", "session")
        .agg(*aggregates)
        .drop("session")
    )


def profile_views(page_requests: DataFrame) -> DataFrame:
    """Return ``(request_id, viewer, owner_name, ts)`` for profile requests with both users set."""
    views = page_requests.filter("route = 'profile'").dropna(subset=PROFILE_VIEW_KEYS)
    return views.select("request_id", *PROFILE_VIEW_KEYS, "ts")


def get_follow_events(follow_requests: DataFrame) -> DataFrame:
    """Return ``(seq, viewer, owner_name, ts)`` for each valid follow, including no-ops."""
    follows = filter_valid_requests(follow_requests).filter("is_follow")
    return follows.selectExpr(
        "seq", "follower AS viewer", "followee AS owner_name", "ts"
    )


def match_follows(
    views: DataFrame,
    follows: DataFrame,
    within_seconds: int = FOLLOW_ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Match each view to the pair's first follow at most ``within_seconds`` later.

    Adds ``follow_seq`` and ``follow_ts``. One reverse scan per pair finds each view's next follow,
    avoiding the row explosion of a join. One follow may match several views.
    """
    events = views.unionByName(follows, allowMissingColumns=True)
    descending_order = [F.desc("ts"), F.desc_nulls_last("seq"), "request_id"]
    next_follow = lowest(F.expr("if(seq IS NULL, NULL, struct(ts, seq))"))
    is_attributed = micros_between("ts", "next.ts") <= within_seconds * MICROS
    return (
        add_running_aggregates(
            events, PROFILE_VIEW_KEYS, descending_order, next=next_follow
        )
        .filter("request_id IS NOT NULL")
        .select(
            *views.columns,
            F.when(is_attributed, F.col("next.seq")).alias("follow_seq"),
            F.when(is_attributed, F.col("next.ts")).alias("follow_ts"),
        )
    )
