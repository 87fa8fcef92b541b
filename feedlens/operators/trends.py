"""Sliding-window hashtag counts and the leaderboards derived from them.

Input rows are ``(ts, text)``. Every occurrence of a tag counts, including duplicates within a
text. Occurrences are pre-aggregated per *pane*, an interval one slide long. Each tag then has one
row per pane regardless of its frequency, so hot tags do not skew later stages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName, as_column
from feedlens.functions.text import HASHTAG_PREFIX, pieces, tags
from feedlens.functions.times import MINUTE, period_number
from feedlens.scaling.ordering import rank_within_groups, get_top_k_per_key
from feedlens.session import get_shuffle_partitions

LEADERBOARD_SIZE = 10


@dataclass(frozen=True)
class SlidingWindow:
    """Windows ``[end - size, end)`` that end at every multiple of ``slide``, both in seconds."""

    size: int = 10 * MINUTE
    slide: int = MINUTE

    def __post_init__(self) -> None:
        if self.slide <= 0 or self.size <= 0 or self.size % self.slide:
            raise ValueError(
                "the window's size must be a positive multiple of its slide"
            )

    @property
    def panes(self) -> int:
        """Number of panes per window. Pane ``p`` is in windows ``p + 1`` to ``p + panes``."""
        return self.size // self.slide

    def pane(self, ts: ColumnOrName) -> Column:
        """Return the number of the pane containing ``ts``."""
        return period_number(ts, self.slide).alias("pane")

    def end(self, window_no: ColumnOrName) -> Column:
        """Return the end timestamp of the given window."""
        return F.timestamp_seconds(as_column(window_no) * self.slide).alias(
            "window_end"
        )

    def grouping(self, ts: ColumnOrName) -> Column:
        """Return the equivalent ``F.window`` grouping column, which supports watermarks."""
        return F.window(ts, f"{self.size} seconds", f"{self.slide} seconds")


TREND_WINDOW = SlidingWindow()


def tokenize(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with one ``(pos, token)`` row per non-empty token."""
    return texts.select("*", F.posexplode(pieces("text")).alias("pos", "token")).drop(
        "text"
    )


def hashtags(texts: DataFrame, prefix: str = HASHTAG_PREFIX) -> DataFrame:
    """Replace ``text`` with one row per ``tag`` occurrence."""
    return texts.withColumn("tag", F.explode(tags("text", prefix))).drop("text")


def hashtag_counts(texts: DataFrame) -> DataFrame:
    """Return ``(tag, cnt)`` aggregated over all texts."""
    return hashtags(texts).groupBy("tag").agg(F.count("*").alias("cnt"))


def _count_tags_per_pane(texts: DataFrame, window: SlidingWindow) -> DataFrame:
    """Return ``(tag, pane, cnt)``, partitioned by tag so the window aggregation needs no shuffle."""
    panes = (
        hashtags(texts).groupBy("tag", window.pane("ts")).agg(F.count("*").alias("cnt"))
    )
    return panes.repartition(get_shuffle_partitions(texts.sparkSession), "tag")


def _explode_panes_to_windows(panes: DataFrame, max_age: int) -> DataFrame:
    """Emit each pane once per ``window_no`` that ends 1 to ``max_age`` slides after its start."""
    exploded_panes = panes.selectExpr("*", f"explode(sequence(1, {max_age})) AS age")
    return exploded_panes.selectExpr("*", "pane + age AS window_no")


def _aggregate_window_counts(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    return (
        _explode_panes_to_windows(panes, window.panes)
        .groupBy("tag", "window_no")
        .agg(F.sum("cnt").alias("cnt"))
    )


def sum_panes(panes: DataFrame, window: SlidingWindow = TREND_WINDOW) -> DataFrame:
    """Aggregate ``(tag, pane, cnt)`` into ``(window_end, tag, cnt)``."""
    return _aggregate_window_counts(panes, window).select(
        window.end("window_no"), "tag", "cnt"
    )


def compute_sliding_counts(
    texts: DataFrame, window: SlidingWindow = TREND_WINDOW
) -> DataFrame:
    """Return ``(window_end, tag, cnt)`` per window and tag, for batch or streaming input."""
    if texts.isStreaming:
        counts = hashtags(texts).groupBy(window.grouping("ts"), "tag").count()
        return counts.selectExpr("window.end AS window_end", "tag", "count AS cnt")
    return sum_panes(_count_tags_per_pane(texts, window), window)


def compute_incremental_counts(
    texts: DataFrame, window: SlidingWindow = TREND_WINDOW
) -> DataFrame:
    """Compute sliding counts with the occurrences that ``entered`` and ``departed`` at each slide.

    A tag also gets a zero-count row in the first window after its last occurrence expires.
    """
    expiry_age = window.panes + 1
    return (
        _explode_panes_to_windows(_count_tags_per_pane(texts, window), expiry_age)
        .groupBy("tag", "window_no")
        .agg(
            F.expr(f"sum(if(age < {expiry_age}, cnt, 0)) AS cnt"),
            F.expr("sum(if(age = 1, cnt, 0)) AS entered"),
            F.expr(f"sum(if(age = {expiry_age}, cnt, 0)) AS departed"),
        )
        .select(window.end("window_no"), "tag", "cnt", "entered", "departed")
    )


def compute_counts_with_expired(
    texts: DataFrame, window: SlidingWindow = TREND_WINDOW
) -> DataFrame:
    """Compute sliding counts, zero-filled from each tag's first window to the last window overall."""
    stop_window_no = (
        hashtags(texts).agg(F.max(window.pane("ts")) + window.panes + 1).scalar()
    )
    next_window_no = F.lead("window_no").over(
        Window.partitionBy("tag").orderBy("window_no")
    )
    return (
        _aggregate_window_counts(_count_tags_per_pane(texts, window), window)
        .withColumn("until", next_window_no)
        .withColumn("until", F.coalesce("until", stop_window_no))
        .selectExpr("*", "explode(sequence(window_no, until - 1)) AS shown_in")
        .select(
            window.end("shown_in"),
            "tag",
            F.expr("if(shown_in = window_no, cnt, 0) AS cnt"),
        )
    )


def rank_hashtags(counts: DataFrame) -> DataFrame:
    """Add each tag's ``rnk`` within its window, ordered by count descending, then by tag."""
    return rank_within_groups(counts, ["window_end"], [F.desc("cnt"), "tag"])


def get_top_hashtags(counts: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``k`` tags per window in :func:`rank_hashtags` order, without a full sort."""
    return get_top_k_per_key(counts, ["window_end"], [F.desc("cnt"), "tag"], k)


def compute_trending_hashtags(
    texts: DataFrame, window: SlidingWindow = TREND_WINDOW, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the ``(window_end, tag, cnt, rnk)`` leaderboard of each window that contains a tag."""
    return get_top_hashtags(compute_sliding_counts(texts, window), k)


def format_report_heading(k: int = LEADERBOARD_SIZE) -> str:
    """Return the report heading, which is the entire report for a window with no tags."""
    return f"\nTop {k} hashtags:\n"


def format_trend_report(
    leaderboards: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return ``(window_end, report)``: a blank line, a heading and a ``(count,tag)`` line per tag."""
    line = F.format_string("(%s,%s)\n", "cnt", "tag").alias("line")
    lines = F.sort_array(F.collect_list(F.struct("rnk", line)))["line"]
    report = F.concat(F.lit(format_report_heading(k)), F.array_join(lines, ""))
    return (
        leaderboards.filter(f"rnk <= {k}")
        .groupBy("window_end")
        .agg(report.alias("report"))
    )


def compute_trending_by_authors(
    texts: DataFrame, window: SlidingWindow = TREND_WINDOW, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Compute leaderboards ranked by distinct ``authors``, so no single account can dominate.

    Requires a ``username`` column; rows where it is null are skipped. An author is counted only in
    their first pane of each window, which makes the distinct counts additive.
    """
    previous_pane = F.lag("pane").over(
        Window.partitionBy("tag", "username").orderBy("pane")
    )
    panes = (
        hashtags(texts.filter("username IS NOT NULL"))
        .groupBy("tag", "username", window.pane("ts"))
        .agg(F.count("*").alias("cnt"))
        .withColumn(
            "pause", F.least(F.col("pane") - previous_pane, F.lit(window.panes))
        )
        .groupBy("tag", "pane", "pause")
        .agg(F.count("*").alias("authors"), F.sum("cnt").alias("cnt"))
        .repartition(get_shuffle_partitions(texts.sparkSession), "tag")
    )
    counts = (
        _explode_panes_to_windows(panes, window.panes)
        .groupBy("tag", "window_no")
        .agg(
            F.expr(f"sum(if(age + pause > {window.panes}, authors, 0)) AS authors"),
            F.sum("cnt").alias("cnt"),
        )
        .select(window.end("window_no"), "tag", "authors", "cnt")
    )
    return get_top_k_per_key(counts, ["window_end"], [F.desc("authors"), "tag"], k)


def find_trend_streaks(
    leaderboards: DataFrame, window: SlidingWindow = TREND_WINDOW
) -> DataFrame:
    """Return each tag's streaks of consecutive leaderboard windows, with their length and peak.

    ``peak_end`` is the earliest window of the streak that reached ``peak_cnt``.
    """
    row_number = F.row_number().over(Window.partitionBy("tag").orderBy("window_end"))
    return (
        leaderboards.withColumn("spell", window.pane("window_end") - row_number)
        .groupBy("tag", "spell")
        .agg(
            F.min("window_end").alias("first_end"),
            F.max("window_end").alias("last_end"),
            F.count("*").alias("window_count"),
            F.min("rnk").alias("best_rnk"),
            F.max("cnt").alias("peak_cnt"),
            F.expr("min_by(window_end, struct(-cnt, window_end)) AS peak_end"),
        )
        .drop("spell")
    )
