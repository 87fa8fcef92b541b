"""Equi-joins for skewed keys.

:func:`join_lookup` is for joins that don't multiply rows, where adaptive query execution (AQE)
can detect and split a skewed partition. :func:`join_many_to_many` is for joins whose cost is
dominated by their output size, which AQE cannot detect.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedlens.scaling.hot_keys import add_hot_key_columns, collect_hot_keys, hash_keys
from feedlens.session import hot_rows, get_shuffle_partitions
from feedlens.sources.scratch import materialize


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, with a lookup table that has few rows per key.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle,
    and it skips the shuffle of a table that was just grouped by the join key. The ``coalesce``
    moves no data, but discards that known partitioning so the shuffle still happens.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        lookup_df.coalesce(get_shuffle_partitions(df.sparkSession)), join_keys, how
    )


def flag_matches(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column marking rows that match ``keys_df``, whose rows must be distinct."""
    flagged_df = join_lookup(
        df, keys_df.withColumn(flag_col, F.lit(True)), keys_df.columns, "left"
    )
    return flagged_df.select(*df.columns, F.isnotnull(flag_col).alias(flag_col))


def compute_join_loads(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], limit: int
) -> list[Row]:
    """Return the hottest join keys as ``(_key, lefts, rights, load)``, by descending load."""
    tagged_keys = left.select(hash_keys(join_keys), F.expr("true AS is_left")).union(
        right.select(hash_keys(join_keys), F.lit(False))
    )
    key_counts = tagged_keys.groupBy("_key").agg(
        F.expr("greatest(count_if(is_left), 1) AS lefts"),
        F.expr("greatest(count_if(NOT is_left), 1) AS rights"),
    )
    return collect_hot_keys(
        key_counts.selectExpr("*", "double(lefts) * rights AS load"), limit
    )


def compute_loads_from_counts(
    left: DataFrame, join_keys: Sequence[str], count_col: str
) -> list[Row]:
    """Compute join loads from the match counts in ``count_col``, without reading the right side."""
    key_counts = left.groupBy(hash_keys(join_keys)).agg(
        F.count("*").alias("lefts"),
        F.max(count_col).alias("rights"),
        F.sum(count_col).alias("load"),
    )
    return collect_hot_keys(key_counts, get_shuffle_partitions(left.sparkSession))


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    loads: Sequence[Row] | None = None,
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key.

    Hot keys are salted on a two-dimensional grid: each row gets one salt value for its own side
    and is replicated across the other side's salt values, so every match occurs in exactly one
    cell. Detecting hot keys takes an extra scan of both sides, unless the caller passes
    ``loads`` from :func:`compute_join_loads`.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    spark = left.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    rows_per_cell = hot_rows(spark)
    if loads is None:
        loads = compute_join_loads(left, right, join_keys, num_partitions)
    if loads:
        salt_counts = {"_left_bands": {}, "_right_bands": {}}
        for row in loads:
            num_cells = min(math.ceil(row.load / rows_per_cell), 4 * num_partitions)
            num_left_salts = min(
                math.ceil(math.sqrt(num_cells * row.lefts / row.rights)), num_cells
            )
            salt_counts["_left_bands"][row["_key"]] = num_left_salts
            salt_counts["_right_bands"][row["_key"]] = math.ceil(
                num_cells / num_left_salts
            )
        left = _salt_grid_cells(
            left, join_keys, salt_counts, own="_left", other="_right"
        )
        right = _salt_grid_cells(
            right, join_keys, salt_counts, own="_right", other="_left"
        )
        join_keys = [*join_keys, "_left", "_right"]
    # An explicit partition count stops AQE from coalescing small inputs that have a large output.
    joined_df = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return joined_df.drop("_left", "_right")


def _salt_grid_cells(
    df: DataFrame, join_keys: list[str], salt_counts: dict, own: str, other: str
) -> DataFrame:
    return add_hot_key_columns(df, join_keys, salt_counts, default=1).select(
        *df.columns,
        F.pmod(F.xxhash64(*df.columns), f"{own}_bands").alias(own),
        F.expr(f"explode(sequence(0L, {other}_bands - 1)) AS {other}"),
    )


def intersect_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Intersect the two sets of each pair.

    ``pairs`` has the set ids ``a`` and ``b``; ``sets`` has one row ``(id, member, value)`` per
    member. The result is ``(a, b, member, a_value, b_value)``. Each pair scans its smaller set
    and probes the larger, so its cost is bounded by the size of the smaller set.
    """
    set_sizes = sets.groupBy("id").count()
    pair_sizes = join_lookup(
        join_lookup(pairs, set_sizes.toDF("a", "a_size"), "a"),
        set_sizes.toDF("b", "b_size"),
        "b",
    )
    smaller_set_ids = materialize(
        pair_sizes.selectExpr("a", "b", "if(a_size <= b_size, a, b) AS id")
    )
    probe_df = join_many_to_many(smaller_set_ids, sets, "id").selectExpr(
        "a", "b", "if(id = a, b, a) AS id", "member", "value AS walked"
    )
    return join_lookup(probe_df, sets, ["id", "member"]).selectExpr(
        "a",
        "b",
        "member",
        "if(id = a, value, walked) AS a_value",
        "if(id = a, walked, value) AS b_value",
    )
