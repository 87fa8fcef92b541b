"""Rankings, running aggregates and ordered lists within groups of any size.

A plain window function sorts each group in a single task, so it is used here only for non-skewed
groups. A hot group is range-partitioned into slices that are aggregated in parallel, and each
slice's results are then combined with a one-row aggregate of the preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName
from feedlens.scaling.hot_keys import HotKeys
from feedlens.session import get_shuffle_partitions
from feedlens.sources.scratch import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a group, up to the current row. Nulls are ignored."""

    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    value: ColumnOrName
    before: bool

    def over(self, window: WindowSpec) -> Column:
        """Return the aggregate as a window expression over the ordered ``window``."""
        frame_end = -1 if self.before else Window.currentRow
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def total(value: ColumnOrName, before: bool = False) -> RunningAggregate:
    """Return a running sum. If ``before`` is true, the current row is excluded."""
    return RunningAggregate(F.sum, lambda a, b: F.coalesce(a + b, a, b), value, before)


def running_max(value: ColumnOrName, before: bool = False) -> RunningAggregate:
    """Return a running maximum. For structs starting with the sort columns, this is the latest."""
    return RunningAggregate(F.max, F.greatest, value, before)


def lowest(value: ColumnOrName, before: bool = False) -> RunningAggregate:
    """Return a running minimum."""
    return RunningAggregate(F.min, F.least, value, before)


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    hot_keys: HotKeys | None = None,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed within each group of ``keys`` in the given order.

    Detecting hot groups takes an extra scan of ``rows``, unless the caller passes ``hot_keys``.
    """
    non_skewed_df, sliced_df = _split_hot_groups(rows, keys, order, hot_keys)
    group_window = Window.partitionBy(*keys).orderBy(*order)
    result = non_skewed_df.withColumns(
        {name: agg.over(group_window) for name, agg in aggs.items()}
    )
    if sliced_df is None:
        return result

    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_key = F.struct(*keys, "_slice").alias("_place")
    slice_aggs = sliced_df.groupBy(*keys, "_slice").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    # Small enough to broadcast: hot groups and slices are each capped by the shuffle partitions.
    prefix_aggs = slice_aggs.select(
        slice_key,
        *(
            agg.aggregate(name).over(prefix_window).alias(f"_before_{name}")
            for name, agg in aggs.items()
        ),
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    skewed_result = (
        sliced_df.select("*", slice_key)
        .join(F.broadcast(prefix_aggs), "_place")
        .withColumns(
            {
                name: agg.combine(agg.over(slice_window), F.col(f"_before_{name}"))
                for name, agg in aggs.items()
            }
        )
    )
    return result.unionByName(skewed_result.select(result.columns))


def rank_within_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    hot_keys: HotKeys | None = None,
    name: str = "rnk",
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return add_running_aggregates(
        rows, keys, order, hot_keys, **{name: total(F.lit(1))}
    )


def get_top_k_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    name: str = "rnk",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number.

    Each task limits its part of a group to ``k`` rows before the shuffle, so hot groups cost
    nothing extra. If ``k`` exceeds Spark's window group limit, all rows are ranked in slices.
    """
    if k > int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        return rank_within_groups(rows, keys, order, name=name).filter(f"{name} <= {k}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_k_df = rows.withColumn(name, row_number).filter(f"{name} <= {k}")
    return top_k_df.withColumn(name, F.expr(f"bigint({name})"))


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return get_top_k_per_key(rows, keys, order, 1, name="_first").drop("_first")


def with_row_index(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a consecutive 0-based row index in the given order.

    The table is sorted in parallel, and only one summary row per partition is collected.
    """
    sorted_df = materialize(
        rows.orderBy(*order).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    start_index = 0
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = start_index - min_row_id
        start_index += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return sorted_df.selectExpr(*rows.columns, f"_place + {offset_expr} AS {name}")


def collect_sorted_lists(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Collect ``value_col`` into one list per group, sorted ascending by ``order``.

    Use this only when the result must be a list. A hot group is sorted slice by slice, so its
    final task only has to concatenate the sorted partial lists.
    """

    def collect_sorted(sort_by: Sequence[str]) -> Column:
        entry = F.struct(*sort_by, F.col(value_col).alias("_item"))
        return F.sort_array(F.collect_list(entry))["_item"]

    non_skewed_df, sliced_df = _split_hot_groups(rows, keys, order, None)
    result = non_skewed_df.groupBy(*keys).agg(collect_sorted(order).alias(value_col))
    if sliced_df is None:
        return result
    partial_lists = sliced_df.groupBy(*keys, "_slice").agg(
        collect_sorted(order).alias(value_col)
    )
    return result.unionByName(
        partial_lists.groupBy(*keys).agg(
            F.flatten(collect_sorted(["_slice"])).alias(value_col)
        )
    )


def _split_hot_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    hot_keys: HotKeys | None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into non-skewed and hot groups, adding an ordered ``_slice`` id to the latter."""
    if hot_keys is None:
        hot_keys = HotKeys.of(rows, keys)
    if not hot_keys:
        return rows, None
    tagged_df = hot_keys.with_pieces(rows, keys)
    sliced_df = (
        tagged_df.filter("_pieces > 1")
        .drop("_pieces")
        .repartitionByRange(get_shuffle_partitions(rows.sparkSession), *keys, *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    # Range boundaries are sampled, so materialize to keep them stable across readers and retries.
    return tagged_df.filter("_pieces = 1").drop("_pieces"), materialize(sliced_df)
