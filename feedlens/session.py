"""Spark session configuration for the library's jobs."""

from pyspark.sql import SparkSession

HOT_ROWS_SETTING = "spark.feedlens.hotRows"
DEFAULT_HOT_ROWS = 100_000

_ROWS_PER_TASK = 1_000_000
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state off-heap and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Unlike legacy INT96, this encoding has statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let iterative jobs reuse generated code across iterations.
    "spark.sql.codegen.useIdInClassName": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults to a session without overriding explicit settings."""
    defaults = dict(_DEFAULTS)
    if is_local(spark):
        defaults[_PARTITIONS_SETTING] = str(spark.sparkContext.defaultParallelism)
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_PARTITIONS_SETTING))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate partitions to sort narrow rows without spilling, never below the shuffle setting."""
    return max(get_shuffle_partitions(spark), row_count // _ROWS_PER_TASK + 1)


def hot_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
