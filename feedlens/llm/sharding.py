"""Contiguous, byte-balanced sharding using global prefix sums. No Python runs on the executors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.prefix_sums import sort_into_slices, with_prefix_sums
from feedlens.session import configure_session
from feedlens.sources.scratch import materialize


def assign_shards(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, replacing any existing columns with those names.

    A document's size is its UTF-8 byte length plus one separator, so null or empty text has size 1.
    Documents are ordered by id and the cumulative size is split into equal byte ranges. Each
    document goes to the shard containing its midpoint. A shard therefore differs from the target
    size by at most the largest document, and may be empty next to a document that exceeds the
    target. Slots are zero-based within each shard.

    Null ids sort last, ties on id are broken by a hash of the text, and each duplicate row gets its
    own slot. Empty input returns no rows. The text is shuffled once.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    configure_session(docs.sparkSession)
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    sized_docs = docs.drop("size", "shard", "slot").select(
        F.struct("*").alias("doc"),
        size.alias("size"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("content"),
    )
    slices = sort_into_slices(sized_docs, [F.asc_nulls_last("id"), "content"])
    shard_ranges = materialize(
        _compute_shard_ranges(slices.select("slice", "place", "size"), shards)
    )
    return (
        slices.join(F.broadcast(shard_ranges), "slice")
        .filter("place >= first_place AND place < first_place + members")
        .select(
            "doc.*", "size", "shard", F.expr("first_slot + place - first_place AS slot")
        )
    )


def _compute_shard_ranges(sizes: DataFrame, shards: int) -> DataFrame:
    """Return the row range per (slice, shard) pair. There are fewer than slices + shards ranges."""
    shard_expr = f"int(cast(2 * before + size AS DECIMAL(20)) * {shards} div (2 * total)) AS shard"
    shard_ranges = (
        with_prefix_sums(sizes, "size")
        .groupBy("slice", F.expr(shard_expr))
        .agg(F.min("place").alias("first_place"), F.count("*").alias("members"))
    )
    running_count = F.sum("members").over(Window.partitionBy("shard").orderBy("slice"))
    return shard_ranges.withColumn("first_slot", running_count - F.col("members"))


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by shard.

    Rows are already contiguous, so no shuffle is needed and many tasks can write one large shard.
    """
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
