"""Write streams to tables with exactly-once semantics across restarts.

Spark's checkpoint determines the contents of each micro-batch and replays an unfinished one after
a restart. The output tables record each batch's label, which makes the replay idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.sources.scratch import ScratchTable, scratch_scope
from feedlens.sources.tables import Table

LIVE_INTERVAL = "1 second"

BatchHandler = Callable[..., None]


@dataclass(frozen=True)
class RunOptions:
    """Checkpoint, trigger and watermark settings for a streaming job.

    With an ``interval`` such as ``1 second``, the job runs until it is stopped. Without one, it
    processes the available data and exits, and the next run resumes from the checkpoint.

    Without ``max_lateness``, arbitrarily late rows are processed and state is never evicted. With
    a value such as ``2 hours``, rows whose ``ts`` lags further behind may be dropped and the state
    stays bounded.
    """

    checkpoint: str
    interval: str | None = None
    max_lateness: str | None = None

    def watermarked(self, stream: DataFrame) -> DataFrame:
        """Add a watermark on ``ts`` if ``max_lateness`` is set."""
        return (
            stream.withWatermark("ts", self.max_lateness)
            if self.max_lateness
            else stream
        )

    def without_lateness(self) -> "RunOptions":
        """Require ``max_lateness`` to be unset, for jobs with no state a watermark could bound."""
        if self.max_lateness:
            raise ValueError(
                "this job counts rows however late they are; leave max_lateness unset"
            )
        return self

    def once_each(self, stream: DataFrame, id_column: str) -> DataFrame:
        """Deduplicate an at-least-once stream on ``id_column`` and ``ts``."""
        return self.watermarked(stream).dropDuplicates([id_column, "ts"])


def build_time_range_metrics() -> dict[str, Column]:
    """Build ``first`` and ``last`` metrics: min and max ``ts`` in microseconds, to skip files."""
    return {"first": F.unix_micros(F.min("ts")), "last": F.unix_micros(F.max("ts"))}


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    options: RunOptions,
    output_mode: str = "append",
    **metrics: Column,
) -> StreamingQuery:
    """Start the stream and call ``handler(df, batch_label)`` for each non-empty micro-batch.

    The batch is first staged in a scratch table. This updates the stream's state exactly once, no
    matter how often the handler reads the rows, and lets the handler's joins use adaptive query
    execution, which Spark disables for stateful streams. The aggregates in ``metrics`` are
    computed during that write and passed to the handler as keyword arguments.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            table = ScratchTable(spark)
            staged_df = table.write(batch, batch_rows=F.count("*"), **metrics)
            if table.metrics.pop("batch_rows"):
                handler(staged_df, f"{query_id}-{batch_id}", **table.metrics)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", options.checkpoint)
        .trigger(**trigger)
        .start()
    )


def archive_stream(
    stream: DataFrame, path: str, options: RunOptions
) -> tuple[Table, StreamingQuery]:
    """Append every row of a stream to the table at ``path`` exactly once."""
    table = Table(stream.sparkSession, path, stream.schema.toDDL())
    return table, run_stream(stream, table.append, options)
