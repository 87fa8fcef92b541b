"""Distributed prefix sums that avoid moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName
from feedlens.sources.scratch import materialize


def sort_into_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort and materialize the rows, adding ``slice`` (partition id) and ``place`` (row id).

    Both increase in sort order, and row ids are consecutive within a partition. Ties are broken by
    source partition so that a skewed key can be split across partitions. Spark samples the data to
    choose range boundaries, so materializing keeps them stable across reads and retries.
    """
    sorted_df = df.withColumn("origin", F.spark_partition_id()).orderBy(
        *order_by, "origin"
    )
    position_cols = {
        "slice": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.drop("origin").withColumns(position_cols))


def with_prefix_sums(sorted_df: DataFrame, weight_col: str) -> DataFrame:
    """Add the exclusive prefix sum (``before``) and grand total (``total``) of ``weight_col``.

    Each partition is summed independently and offset by the totals of the preceding partitions.
    There is only one total per partition, which keeps the global window and the broadcast small.
    """
    running_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals_df = sorted_df.groupBy("slice").agg(F.sum(weight_col).alias("own"))
    offsets_df = totals_df.select(
        "slice",
        (F.sum("own").over(running_window) - F.col("own")).alias("shift"),
        F.sum("own").over(total_window).alias("total"),
    )
    partition_window = running_window.partitionBy("slice").orderBy("place")
    prefix_sum = (
        F.col("shift") + F.sum(weight_col).over(partition_window) - F.col(weight_col)
    )
    return (
        sorted_df.join(F.broadcast(offsets_df), "slice")
        .withColumn("before", prefix_sum)
        .drop("shift")
    )
