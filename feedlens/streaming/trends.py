"""Live hashtag counts, leaderboards and alerts from the post topic.

Counts are kept in the stream's checkpointed state. Each micro-batch emits only the counts it
changed, including updates from late messages, and these are upserted into an output table.
"""

import logging
import threading
import time
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.text import tags
from feedlens.functions.times import MICROS, MINUTE, micros_between
from feedlens.operators.posts import decode_messages
from feedlens.operators.trends import (
    LEADERBOARD_SIZE,
    TREND_WINDOW,
    SlidingWindow,
    hashtags,
    format_report_heading,
    compute_sliding_counts,
    sum_panes,
    get_top_hashtags,
    format_trend_report,
)
from feedlens.sources import files
from feedlens.sources.tables import KeyedTable
from feedlens.streaming.runner import RunOptions, run_stream

COUNTS_SCHEMA = "window_end TIMESTAMP, tag STRING, cnt BIGINT"
LEADERBOARD_SCHEMA = f"{COUNTS_SCHEMA}, rnk BIGINT"

_CLOCK_CHECK_SECONDS = 0.2

_log = logging.getLogger(__name__)


def _get_watermarked_texts(messages: DataFrame, options: RunOptions) -> DataFrame:
    return options.watermarked(decode_messages(messages))


def write_latest_trends(spark: SparkSession, report: str, path: str) -> None:
    """Overwrite the leaderboard file. A failure is logged, and the next report tries again."""
    try:
        files.write_text(spark, path, f"{report}\n")
    except (Py4JJavaError, PySparkException) as error:
        _log.error("could not write the leaderboard to %s: %s", path, error)


def print_trends(report: str) -> None:
    """Print a report to standard output."""
    print(report, flush=True)


class LiveCounts:
    """Maintains a table of counts per window and tag under ``output``."""

    def __init__(
        self, spark: SparkSession, output: str, window: SlidingWindow = TREND_WINDOW
    ):
        self._counts = KeyedTable(
            spark, f"{output}/counts", COUNTS_SCHEMA, ["window_end", "tag"]
        )
        self._window = window

    def start(self, messages: DataFrame, options: RunOptions) -> StreamingQuery:
        """Start the streaming query, or resume from the checkpoint."""
        counts = compute_sliding_counts(
            _get_watermarked_texts(messages, options), self._window
        )
        return run_stream(counts, self._counts.upsert, options, "update")

    def read(self) -> DataFrame:
        """Return the current counts as ``(window_end, tag, cnt)``."""
        return self._counts.read()


class LiveTrends:
    """Maintains per-pane tag counts in a table and the current leaderboard in a text file.

    Each occurrence is counted once, in its pane, and a leaderboard sums its window's panes.

    With a trigger interval, the job reports the window ending at the latest slide boundary of
    ``clock``, and advances with the clock even if no messages arrive. Without one, it runs as a
    replay: the window ends at the first slide boundary after the latest message, tagged or not.
    Future-dated messages are counted but do not advance the window.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: SlidingWindow = TREND_WINDOW,
        k: int = LEADERBOARD_SIZE,
        clock: Callable[[], float] = time.time,
    ):
        self.report_path = f"{output}/top_{k}_hashtags.txt"
        schema = "pane BIGINT, tag STRING, cnt BIGINT, first_ts TIMESTAMP"
        self._panes = KeyedTable(spark, f"{output}/panes", schema, ["pane", "tag"])
        self._window = window
        self._k = k
        self._clock = clock
        self._shown: int | None = None
        self._reporting = threading.RLock()

    def start(self, messages: DataFrame, options: RunOptions) -> StreamingQuery:
        """Start the streaming query, or resume from the checkpoint."""
        # Count untagged messages under the empty tag, because they also advance event time.
        pane_counts = (
            _get_watermarked_texts(messages, options)
            .select("ts", F.explode_outer(tags("text")).alias("tag"))
            .fillna("", ["tag"])
            .groupBy(F.window("ts", f"{self._window.slide} seconds"), "tag")
            .agg(F.count("*").alias("cnt"), F.min("ts").alias("first_ts"))
            .select(self._window.pane("window.start"), "tag", "cnt", "first_ts")
        )
        if options.interval:
            query = run_stream(
                pane_counts, self._update_live, options, "update", oldest=F.min("pane")
            )
            threading.Thread(
                target=self._follow_clock, args=[query], daemon=True
            ).start()
            return query
        latest_window = F.expr(
            "max(if(first_ts <= current_timestamp(), pane, NULL)) + 1"
        )
        self._show(
            self._panes.read().agg(latest_window).first()[0]
            if self._panes.exists()
            else None
        )
        return run_stream(
            pane_counts, self._update_replay, options, "update", newest=latest_window
        )

    def read(self) -> DataFrame:
        """Return the current leaderboard of every window as ``(window_end, tag, cnt, rnk)``."""
        return get_top_hashtags(
            sum_panes(self._panes.read().filter("tag != ''"), self._window), self._k
        )

    def _update_live(self, updates: DataFrame, batch_label: str, oldest: int) -> None:
        with self._reporting:
            self._panes.upsert(updates, batch_label)
            if self._shown is not None and oldest < self._shown:
                self._show(self._shown)

    def _update_replay(
        self, updates: DataFrame, batch_label: str, newest: int | None
    ) -> None:
        self._panes.upsert(updates, batch_label)
        self._show(max({self._shown, newest} - {None}, default=None))

    def _follow_clock(self, query: StreamingQuery) -> None:
        while query.isActive:
            current_window_no = int(self._clock() // self._window.slide)
            try:
                if current_window_no != self._shown:
                    self._show(current_window_no)
            except (Py4JJavaError, PySparkException) as error:
                _log.error("could not rank the current window: %s", error)
            time.sleep(_CLOCK_CHECK_SECONDS)

    def _show(self, window_no: int | None) -> None:
        with self._reporting:
            self._shown = window_no
            reports = [] if window_no is None else self._report(window_no).collect()
            report = reports[0].report if reports else format_report_heading(self._k)
            write_latest_trends(self._panes.spark, report, self.report_path)
            print_trends(report)

    def _report(self, window_no: int) -> DataFrame:
        first_pane = window_no - self._window.panes
        pane_keys = self._panes.spark.range(
            first_pane, window_no, numPartitions=1
        ).toDF("pane")
        pane_counts = self._panes.matching(
            pane_keys, f"pane >= {first_pane} AND tag != ''"
        )
        window_end = self._window.end(F.lit(window_no).cast("long"))
        counts = pane_counts.groupBy(window_end, "tag").agg(F.sum("cnt").alias("cnt"))
        return format_trend_report(get_top_hashtags(counts, self._k), self._k)


class ApproxTrends:
    """Estimates every window's leaderboard from a fixed-size frequent-items sketch.

    A window's state does not grow with tag cardinality. With the default of 1,000 ``tracked``
    tags, the error in each count is less than 0.2% of the window's total occurrences.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: SlidingWindow = TREND_WINDOW,
        k: int = LEADERBOARD_SIZE,
        tracked: int = 1000,
    ):
        schema = "window_end TIMESTAMP, rnk BIGINT, tag STRING, est_cnt BIGINT"
        self._boards = KeyedTable(
            spark, f"{output}/estimated_leaderboards", schema, ["window_end"]
        )
        self._window = window
        self._k = k
        self._tracked = tracked

    def start(self, messages: DataFrame, options: RunOptions) -> StreamingQuery:
        """Start the streaming query, or resume from the checkpoint."""
        frequent_tags = F.expr(
            f"approx_top_k(tag, {self._tracked}, {self._tracked}) AS frequent"
        )
        sort_sql = "sort_array(transform(frequent, tag -> struct(-tag.count AS negated, tag.item)))"
        leaderboards = (
            hashtags(_get_watermarked_texts(messages, options))
            .groupBy(self._window.grouping("ts"))
            .agg(frequent_tags)
            .selectExpr(
                "window", f"posexplode(slice({sort_sql}, 1, {self._k})) AS (pos, entry)"
            )
            .selectExpr(
                "window.end AS window_end",
                "pos + 1 AS rnk",
                "entry.item AS tag",
                "-entry.negated AS est_cnt",
            )
        )
        return run_stream(leaderboards, self._boards.upsert, options, "update")

    def read(self) -> DataFrame:
        """Return the current estimates as ``(window_end, rnk, tag, est_cnt)``."""
        return self._boards.read()


class BurstAlerts:
    """Raises an alert when a tag's count in a time slot spikes relative to the preceding slots.

    A burst has at least ``min_count`` occurrences and more than ``factor`` times the mean of the
    previous ``history`` slots. Late messages can raise or retract an alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        slot: int = 10 * MINUTE,
        history: int = 6,
        factor: int = 3,
        min_count: int = 5,
    ):
        schema = "slot_end TIMESTAMP, tag STRING, cnt BIGINT, prior_cnt BIGINT, is_burst BOOLEAN"
        self._alerts = KeyedTable(
            spark, f"{output}/burst_alerts", schema, ["slot_end", "tag"]
        )
        self._span = SlidingWindow(size=(history + 1) * slot, slide=slot)
        self._is_burst = f"cnt * {history} > prior_cnt * {factor}"
        self._min_count = min_count

    def start(self, messages: DataFrame, options: RunOptions) -> StreamingQuery:
        """Start the streaming query, or resume from the checkpoint."""
        in_last_slot = micros_between("ts", "span.end") <= self._span.slide * MICROS
        burst_candidates = (
            hashtags(_get_watermarked_texts(messages, options))
            .withColumn("span", self._span.grouping("ts"))
            .groupBy("span", "tag")
            .agg(
                F.count_if(in_last_slot).alias("cnt"),
                F.count_if(~in_last_slot).alias("prior_cnt"),
            )
            # Counts never decrease, so a slot below the minimum has no alert to retract.
            .filter(f"cnt >= {self._min_count}")
            .selectExpr("*", "span.end AS slot_end", f"{self._is_burst} AS is_burst")
        )
        return run_stream(burst_candidates, self._alerts.upsert, options, "update")

    def read(self) -> DataFrame:
        """Return ``(slot_end, tag, cnt, prior_cnt)`` for alerts that have not been retracted."""
        return self._alerts.read().filter("is_burst").drop("is_burst")
