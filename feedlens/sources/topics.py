"""The message topic for the text of new posts, backed by Kafka or a directory.

Both implementations return the columns of the ``post_messages`` input table, and both publish
the output of :func:`feedlens.operators.posts.to_messages`.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import configure_session
from feedlens.sources import files
from feedlens.sources.inputs import read_files, stream_files

# The topic and partition that the service publishes to.
POST_TOPIC = "tweets"
POST_PARTITION = 0

_KAFKA_SCHEME = "kafka://"


class Topic(Protocol):
    """Interface for publishing and subscribing to messages."""

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish messages with at-least-once delivery. ``label`` identifies the batch."""

    def subscribe(
        self, spark: SparkSession, batch_size: int | None = None
    ) -> DataFrame:
        """Stream all existing and new messages, optionally limiting the micro-batch size."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, one directory per batch, with the post id as the offset.

    A batch is committed by a rename and is never republished under the same label, so delivery
    is exactly-once on file systems with atomic renames.
    """

    path: str

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish a batch of messages, unless a batch with this label already exists."""
        spark = messages.sparkSession
        batch_dir = f"{self.path}/batch-{label}"
        if not files.exists(spark, batch_dir):
            staging_dir = f"{self.path}/_pending/{uuid.uuid4().hex}"
            messages.withColumnRenamed("post_id", "msg_offset").write.parquet(
                staging_dir
            )
            files.rename(spark, staging_dir, batch_dir)

    def subscribe(
        self, spark: SparkSession, batch_size: int | None = None
    ) -> DataFrame:
        """Stream all existing and new messages, at most ``batch_size`` files per micro-batch."""
        published_path = self._published(spark)
        return stream_files(
            spark, published_path, "post_messages", files_per_batch=batch_size
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages published so far."""
        return read_files(spark, self._published(spark), "post_messages")

    def _published(self, spark: SparkSession) -> str:
        """Return a glob that excludes pending batches, or the path itself for a single file."""
        return (
            f"{self.path}/[^_.]*"
            if files.get_file_size(spark, self.path) is None
            else self.path
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str = POST_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish a batch of messages. ``label`` is ignored, so a replayed batch is sent again."""
        writer = (
            to_kafka_records(messages).write.format("kafka").option("topic", self.name)
        )
        writer.options(**self._connection()).save()

    def subscribe(
        self, spark: SparkSession, batch_size: int | None = None
    ) -> DataFrame:
        """Stream from the earliest offset, at most ``batch_size`` messages per micro-batch."""
        reader = configure_session(spark).readStream.format("kafka")
        reader = reader.options(subscribe=self.name, startingOffsets="earliest")
        if batch_size is not None:
            reader = reader.option("maxOffsetsPerTrigger", batch_size)
        return from_kafka_records(reader.options(**self._connection()).load())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Map message columns to the names that the Kafka sink expects."""
    return messages.selectExpr(
        "topic", "msg_partition AS partition", "msg_key AS key", "msg_value AS value"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source records to the ``post_messages`` schema."""
    return records.selectExpr(
        "offset AS msg_offset",
        "topic",
        "partition AS msg_partition",
        "key AS msg_key",
        "value AS msg_value",
        "timestamp AS ts",
    )


def open_topic(location: str) -> Topic:
    """Return a Kafka topic for ``kafka://<servers>[/<topic>]``, or else a :class:`FolderTopic`."""
    if location.startswith(_KAFKA_SCHEME):
        servers, _, topic_name = location.removeprefix(_KAFKA_SCHEME).partition("/")
        return KafkaTopic(servers, topic_name or POST_TOPIC)
    return FolderTopic(location.rstrip("/"))
