"""Read JSON Lines dumps with line numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.scaling.hot_keys import NO_HOT_KEYS
from feedlens.scaling.joins import join_lookup
from feedlens.scaling.ordering import add_running_aggregates, total
from feedlens.session import configure_session
from feedlens.sources.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory's files in name order, as ``(line_no, line)``.

    Line numbers start at 1. A large file is read in parallel blocks, whose line counts determine
    each block's offset. Spark may split a file differently on each read, so the dump is scanned
    once, and both counts and line numbers come from a materialized copy.
    """
    block_keys = ["file", "block_start"]
    lines = materialize(
        configure_session(spark)
        .read.text(path, lineSep="\n")
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS read_order",
            "make_valid_utf8(value) AS line",
        )
    )
    block_stats = lines.groupBy(block_keys).agg(
        F.count("*").alias("size"), F.min("read_order").alias("low")
    )
    # There is one row per block, no more than the number of tasks, so no skew handling is needed.
    running_totals = add_running_aggregates(
        block_stats, [], block_keys, NO_HOT_KEYS, through=total("size")
    )
    offsets = materialize(
        running_totals.selectExpr(*block_keys, "through - size - low + 1 AS shift")
    )
    return join_lookup(lines, offsets, block_keys).selectExpr(
        "read_order + shift AS line_no", "line"
    )
