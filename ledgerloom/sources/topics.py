"""Kafka-backed and file-backed topics with a common interface."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftleft,
)

from ledgerloom.files import Folder
from ledgerloom.operators.keyed import union_by_name
from ledgerloom.schemas import TOPIC_MESSAGES
from ledgerloom.sources.keyed_table import KeyedTable

# Maximum number of Kafka messages read per micro-batch.
MAX_BATCH_MESSAGES = 10_000_000

# The low bits of a message ID hold the Kafka partition; the high bits hold the offset.
_PARTITION_BITS = 16


class Topics(Protocol):
    """Interface for publishing and consuming messages."""

    def subscribe(self, *topics: str) -> DataFrame:
        """Stream the topics' messages from the beginning, using the topic_messages schema."""

    def publish(self, topic: str, messages_df: DataFrame, label: str) -> None:
        """Publish a batch of (key, value) rows, unless this label was already published to the topic."""

    def published(self, topic: str) -> set[str]:
        """Return the labels of the batches published to a topic."""


class FolderTopics:
    """Topics stored as one Parquet directory each. Batches are published atomically and exactly once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def subscribe(self, *topics: str) -> DataFrame:
        return union_by_name(self._log(topic).additions() for topic in topics)

    def publish(self, topic: str, messages_df: DataFrame, label: str) -> None:
        topic_log = self._log(topic)
        metadata_cols = {
            "message_id": monotonically_increasing_id() + self._next_id(topic_log),
            "topic": lit(topic),
            "timestamp": current_timestamp(),
        }
        topic_log.commit(label, added=messages_df.withColumns(metadata_cols))

    def published(self, topic: str) -> set[str]:
        return set(self._log(topic).labels())

    def read(self, topic: str) -> DataFrame:
        """Return all messages currently in a topic."""
        return self._log(topic).read()

    def _log(self, topic: str) -> KeyedTable:
        return KeyedTable(self.spark, self.folder, TOPIC_MESSAGES.extended(topic))

    @cached_property
    def _footer_session(self) -> SparkSession:
        """A session with aggregate pushdown, so `max` uses Parquet footer statistics instead of scanning rows."""
        session = self.spark.newSession()
        session.conf.set("spark.sql.sources.useV1SourceList", "")
        session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        return session

    def _next_id(self, topic_log: KeyedTable) -> int:
        topic_log = KeyedTable(self._footer_session, self.folder, topic_log.spec)
        for label in reversed(topic_log.labels()):
            if changes := topic_log.changes(label):
                return changes.added.agg(F.max("message_id")).first()[0] + 1
        return 0


class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's spark-sql-kafka-0-10 package.

    Published batches are tracked by markers in the `receipts` directory. Delivery is at least once: a batch is
    resent if the job stops before its marker is written, and consumers handle that like any other replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        receipts: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.receipts = receipts
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def subscribe(self, *topics: str) -> DataFrame:
        defaults = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(MAX_BATCH_MESSAGES),
        }
        options = {**defaults, **self.options, "subscribe": ",".join(topics)}
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def publish(self, topic: str, messages_df: DataFrame, label: str) -> None:
        marker = Folder(self.spark, f"{self.receipts}/{topic}/{label}")
        if not marker.exists():
            messages_df.select("key", "value").write.save(
                format="kafka", mode="append", topic=topic, **self.options
            )
            marker.create()

    def published(self, topic: str) -> set[str]:
        return set(Folder(self.spark, f"{self.receipts}/{topic}").names())


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic messages. IDs are unique per topic and increase with the offset."""
    message_id = shiftleft("offset", _PARTITION_BITS) + col("partition")
    return kafka_df.withColumn("message_id", message_id).select(*TOPIC_MESSAGES.columns)
