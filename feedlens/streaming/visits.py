"""Streaming jobs that process page requests.

Spark's built-in session windows and stream-stream joins emit results only after a watermark has
ruled out late rows. These jobs emit immediately and update their tables when late rows arrive.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.times import MICROS
from feedlens.operators.visits import (
    FOLLOW_ATTRIBUTION_WINDOW,
    SESSION_GAP,
    PROFILE_VIEW_KEYS,
    get_follow_events,
    match_follows,
    merge_sessions,
    profile_views,
    build_single_request_sessions,
)
from feedlens.sources.scratch import materialize
from feedlens.sources.tables import KeyedTable
from feedlens.streaming.runner import RunOptions, run_stream, build_time_range_metrics


def _to_timestamp_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


class ViewerSessions:
    """Sessionizes each viewer's requests, splitting on more than ``gap`` seconds of inactivity."""

    _KEY = ["viewer", "first_ts"]

    def __init__(self, spark: SparkSession, output: str, gap: int = SESSION_GAP):
        schema = (
            "viewer STRING, first_ts TIMESTAMP, last_ts TIMESTAMP, "
            "request_count BIGINT, home_count BIGINT, profile_count BIGINT"
        )
        self._sessions = KeyedTable(spark, f"{output}/sessions", schema, self._KEY)
        self._gap = gap

    def start(self, page_requests: DataFrame, options: RunOptions) -> StreamingQuery:
        """Start the streaming query, or resume from the checkpoint."""
        requests = page_requests.filter("viewer IS NOT NULL").drop("owner_name")
        requests = options.once_each(requests, "request_id")
        return run_stream(
            requests, self._update, options, first=build_time_range_metrics()["first"]
        )

    def read(self) -> DataFrame:
        """Return all sessions with their first and last timestamps and request counts."""
        return self._sessions.read().filter("last_ts IS NOT NULL")

    def _update(self, requests: DataFrame, batch_label: str, first: int) -> None:
        stored = self._sessions.matching(requests.select("viewer"))
        stored = stored.filter(
            F.col("last_ts") >= _to_timestamp_literal(first - self._gap * MICROS)
        )
        merged = merge_sessions(
            build_single_request_sessions(requests).unionByName(stored), self._gap
        )
        # When a session's start moves earlier, write a tombstone row under its old key.
        tombstones = stored.select(self._KEY).join(merged, self._KEY, "left_anti")
        self._sessions.upsert(
            merged.unionByName(tombstones, allowMissingColumns=True), batch_label
        )


class ProfileFollows:
    """Joins each profile view to the viewer's first follow of its owner ``within`` seconds."""

    def __init__(
        self, spark: SparkSession, output: str, within: int = FOLLOW_ATTRIBUTION_WINDOW
    ):
        fields = "viewer STRING, owner_name STRING, ts TIMESTAMP"
        schema = f"request_id BIGINT, {fields}, follow_seq BIGINT, follow_ts TIMESTAMP"
        self._views = KeyedTable(
            spark, f"{output}/profile_views", schema, ["request_id"], bucket_by="viewer"
        )
        self._follows = KeyedTable(
            spark,
            f"{output}/seen_follows",
            f"seq BIGINT, {fields}",
            ["seq"],
            bucket_by="viewer",
        )
        self._within = within

    def start(
        self, page_requests: DataFrame, follow_requests: DataFrame, options: RunOptions
    ) -> StreamingQuery:
        """Start joining the two streams, or resume from the checkpoint."""
        events = profile_views(page_requests).unionByName(
            get_follow_events(follow_requests), allowMissingColumns=True
        )
        return run_stream(
            events,
            self._update,
            options.without_lateness(),
            **build_time_range_metrics(),
        )

    def read(self) -> DataFrame:
        """Return all views, with null ``follow_seq`` and ``follow_ts`` if no follow matches."""
        return self._views.read().drop("ts")

    def _update(
        self, events: DataFrame, batch_label: str, first: int, last: int
    ) -> None:
        margin = self._within * MICROS

        def read_matching_rows(table: KeyedTable, end: int) -> DataFrame:
            in_range = F.col("ts").between(
                _to_timestamp_literal(first - margin), _to_timestamp_literal(end)
            )
            return table.matching(events.select(PROFILE_VIEW_KEYS), in_range)

        self._follows.upsert(events.filter("seq IS NOT NULL").distinct(), batch_label)
        # Rematch each view a new follow could affect against all follows in its attribution window.
        new_views = events.filter("request_id IS NOT NULL").drop("seq")
        stored_views = read_matching_rows(self._views, last).select(new_views.columns)
        views = materialize(new_views.union(stored_views).distinct())
        follows = read_matching_rows(self._follows, last + margin)
        self._views.upsert(match_follows(views, follows, self._within), batch_label)
