"""Leaderboards that are published once, after a grace period, and never revised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.times import MINUTE
from feedlens.operators.posts import decode_messages
from feedlens.operators.trends import (
    LEADERBOARD_SIZE,
    TREND_WINDOW,
    SlidingWindow,
    hashtags,
    get_top_hashtags,
)
from feedlens.scaling.joins import join_lookup
from feedlens.scaling.ordering import lowest, add_running_aggregates
from feedlens.sources.scratch import ScratchTable, materialize
from feedlens.sources.tables import Table
from feedlens.streaming.runner import RunOptions, run_stream
from feedlens.streaming.trends import LEADERBOARD_SCHEMA

_LATE_SCHEMA = "msg_offset BIGINT, ts TIMESTAMP, text STRING, missed_windows INT"
_STATE_SCHEMA = "window_no BIGINT, tag STRING, cnt BIGINT"
_MIN_OFFSET = -(2**63)


class OnTimeTrends:
    """Appends each window's leaderboard when the window closes, and records late messages.

    A window closes at the first message whose ``ts`` is at least ``grace`` seconds past its end.
    Spark's watermark advances only between micro-batches, which would make the result depend on
    batch boundaries, so windows are closed by offset instead. Batches must arrive in offset order,
    as they do from a single-partition topic.

    The state holds the counts of open windows, plus a null-tag row marking the last closed window.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: SlidingWindow = TREND_WINDOW,
        k: int = LEADERBOARD_SIZE,
        grace: int = 2 * MINUTE,
    ):
        if grace < 0 or grace % window.slide:
            raise ValueError(
                "the grace period must be a multiple of the window's slide"
            )
        self._boards = Table(spark, f"{output}/final_leaderboards", LEADERBOARD_SCHEMA)
        self._late = Table(spark, f"{output}/late_messages", _LATE_SCHEMA)
        self._state = Table(spark, f"{output}/open_windows", _STATE_SCHEMA)
        self._window = window
        self._k = k
        self._grace_panes = grace // window.slide

    def start(self, messages: DataFrame, options: RunOptions) -> StreamingQuery:
        """Start the streaming query, or resume from the checkpoint."""
        texts = decode_messages(messages).select("*", self._window.pane("ts"))
        return run_stream(texts, self._advance, options)

    def close(self) -> None:
        """Close and publish all remaining windows at the end of the input."""
        counts = self._state.read().filter("tag IS NOT NULL")
        last_window_no = counts.agg(F.max("window_no")).first()[0]
        if last_window_no is not None:
            self._publish(counts, last_window_no, f"close-{last_window_no}")

    def read(self) -> DataFrame:
        """Return ``(window_end, tag, cnt, rnk)`` for the closed windows."""
        return self._boards.read()

    def late_messages(self) -> DataFrame:
        """Return late messages, each with the number of its windows that had already closed."""
        return self._late.read()

    def _advance(self, texts: DataFrame, batch_label: str) -> None:
        if self._state.has(batch_label):
            return
        state = self._state.read()
        scratch = ScratchTable(texts.sparkSession)
        close_offsets = scratch.write(
            self._closers(texts, state), last_closed=F.max("window_no")
        )
        texts = join_lookup(texts, self._deadlines(close_offsets), "pane").selectExpr(
            "*",
            "size(filter(deadlines, deadline -> deadline < msg_offset)) AS missed_windows",
        )
        self._late.append(texts.filter("missed_windows > 0"), batch_label)

        num_panes = self._window.panes
        counts = (
            hashtags(texts.filter(f"missed_windows < {num_panes}"))
            .groupBy("tag", "pane", "missed_windows")
            .agg(F.count("*").alias("cnt"))
            .selectExpr(
                f"explode(sequence(pane + missed_windows + 1, pane + {num_panes})) AS window_no",
                "tag",
                "cnt",
            )
            .unionByName(state.filter("tag IS NOT NULL"))
            .groupBy("window_no", "tag")
            .agg(F.sum("cnt").alias("cnt"))
        )
        self._publish(materialize(counts), scratch.metrics["last_closed"], batch_label)

    def _closers(self, texts: DataFrame, state: DataFrame) -> DataFrame:
        """Return each pane's first offset, which closes ``window_no`` and all earlier windows."""
        already_closed = state.filter("tag IS NULL").select(
            "window_no", F.lit(_MIN_OFFSET)
        )
        return (
            texts.groupBy(F.expr(f"pane - {self._grace_panes} AS window_no"))
            .agg(F.min("msg_offset").alias("closed_by"))
            .union(already_closed)
        )

    def _deadlines(self, close_offsets: DataFrame) -> DataFrame:
        """For each pane in the batch, return the offsets at which its windows close, if any."""
        panes = close_offsets.selectExpr(
            f"window_no + {self._grace_panes} AS pane"
        ).distinct()
        windows = panes.selectExpr(
            "pane",
            f"explode(sequence(pane + 1, pane + {self._window.panes})) AS window_no",
        )
        deadlines = add_running_aggregates(
            windows.unionByName(close_offsets, allowMissingColumns=True),
            [],
            [F.desc("window_no"), F.asc_nulls_first("pane")],
            deadline=lowest("closed_by"),
        )
        return materialize(
            deadlines.groupBy("pane").agg(F.expr("array_agg(deadline) deadlines"))
        )

    def _publish(self, counts: DataFrame, last_closed: int, batch_label: str) -> None:
        closed_counts = counts.filter(f"window_no <= {last_closed}")
        closed_counts = closed_counts.select(
            self._window.end("window_no"), "tag", "cnt"
        )
        self._boards.append(get_top_hashtags(closed_counts, self._k), batch_label)
        marker = self._state.spark.sql(f"SELECT {last_closed}L AS window_no")
        open_counts = counts.filter(f"window_no > {last_closed}")
        self._state.replace(
            open_counts.unionByName(marker, allowMissingColumns=True), batch_label
        )
