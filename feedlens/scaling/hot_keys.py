"""Detection of hot keys, the few keys with too many rows for a single task."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedlens.session import hot_rows, get_shuffle_partitions


def hash_keys(key_cols: Sequence[str]) -> Column:
    """Hash key columns of any type to 64 bits to reduce shuffle size when counting keys."""
    return F.xxhash64(F.lit(0), *key_cols).alias("_key")


def collect_hot_keys(loads_df: DataFrame, limit: int) -> list[Row]:
    """Collect up to ``limit`` keys whose ``load`` exceeds the per-task threshold, highest first.

    Any hot key omitted accounts for at most 1 / ``limit`` of the total load.
    """
    hot_keys_df = loads_df.filter(f"load > {hot_rows(loads_df.sparkSession)}")
    return hot_keys_df.orderBy(F.desc("load"), "_key").limit(limit).collect()


def add_hot_key_columns(
    df: DataFrame,
    key_cols: Sequence[str],
    columns: Mapping[str, Mapping[int, int]],
    default: int,
) -> DataFrame:
    """Add integer columns, looked up by key hash, for the keys from :func:`collect_hot_keys`."""
    hashes = list(next(iter(columns.values())))
    values = {
        name: [by_hash[key] for key in hashes] for name, by_hash in columns.items()
    }
    lookup_df = df.sparkSession.createDataFrame(pa.table({"_key": hashes, **values}))
    return (
        df.select("*", hash_keys(key_cols))
        .join(F.broadcast(lookup_df), "_key", "left")
        .drop("_key")
        .fillna(default, list(columns))
    )


@dataclass(frozen=True)
class HotKeys:
    """A table's hottest keys, capped at the shuffle partition count. Falsy if there are none."""

    pieces: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, key_cols: Sequence[str], weight: str = "1") -> "HotKeys":
        """Detect the hot keys in ``df``, counting each row as ``weight`` rows."""
        spark = df.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        rows_per_task = hot_rows(spark)
        loads_df = df.groupBy(hash_keys(key_cols)).agg(F.expr(f"sum({weight}) AS load"))
        hot_keys = collect_hot_keys(loads_df, num_partitions)
        return cls(
            {
                row["_key"]: min(
                    math.ceil(row.load / rows_per_task), 4 * num_partitions
                )
                for row in hot_keys
            }
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def with_pieces(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Add ``_pieces``, the number of buckets to split the row's group into (1 unless hot)."""
        return add_hot_key_columns(df, key_cols, {"_pieces": self.pieces}, default=1)


class _AllHotKeys(HotKeys):
    """Variant for tables containing only hot keys, which avoids a second scan for non-hot keys."""

    def __bool__(self) -> bool:
        return True

    def with_pieces(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        return df.withColumn(
            "_pieces", F.lit(4 * get_shuffle_partitions(df.sparkSession))
        )


NO_HOT_KEYS = HotKeys({})
ALL_HOT_KEYS = _AllHotKeys({})
