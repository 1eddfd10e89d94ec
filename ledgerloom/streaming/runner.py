"""Shared infrastructure for streaming jobs: triggers, checkpoints, decoding and rejected messages.

Messages can arrive days late and must still be processed, so state cannot be expired by a watermark.
Jobs therefore store their state in keyed tables. Each micro-batch looks up the affected keys and
commits the changed rows under its own label, which makes replaying it after a restart idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerloom.files import BATCH_BYTES, Folder, ManagedFolder
from ledgerloom.operators.messages import RecordFormat, decode, filter_by_topic
from ledgerloom.schemas import REJECTED_MESSAGES, TOPIC_MESSAGES, TableSpec
from ledgerloom.scratch import scratch_scope, stage
from ledgerloom.session import configured, run_concurrently
from ledgerloom.sources.keyed_table import KeyedTable

BATCH_SECONDS = 20

# RocksDB keeps state on executor disks instead of the heap, and changelog checkpointing writes only the changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A micro-batch's valid records by ledger table, each with its `message_id` and `timestamp`.
RecordsByTable = Mapping[TableSpec, DataFrame]


def create_stream_writer(
    stream: DataFrame, checkpoint: str, live: bool
) -> DataStreamWriter:
    """Create a writer that triggers every 20 seconds if `live`, or otherwise processes available data and stops."""
    trigger = (
        {"processingTime": f"{BATCH_SECONDS} seconds"}
        if live
        else {"availableNow": True}
    )
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    live: bool,
    process_batch: Callable[[DataFrame, str], None],
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch, label)`. A batch replayed after a restart keeps its label."""

    def process_with_label(batch: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so labels from a new checkpoint can't collide with old ones.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            process_batch(batch, f"{query_id}.{batch_id}")

    spark = stream.sparkSession
    with configured(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_DEFAULTS.items()
        },
    ):
        return (
            create_stream_writer(stream, checkpoint, live)
            .outputMode(mode)
            .foreachBatch(process_with_label)
            .start()
        )


def read_pinned_settings(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the settings that a folder's tables were built with, or an empty dict if none were pinned."""
    return dict(
        pair.split("=")
        for name in Folder(spark, f"{folder}/settings").names()
        for pair in name.split(",")
    )


def pin_settings(spark: SparkSession, folder: str, **settings: object) -> None:
    """Persist the settings that a job's tables are built with. Raise ValueError if different ones are already pinned."""
    requested = ",".join(f"{name}={value}" for name, value in settings.items())
    pinned = Folder(spark, f"{folder}/settings").names()
    if pinned not in ([], [requested]):
        raise ValueError(
            f"{folder} was built with {pinned[0]}; use a new folder for {requested}"
        )
    Folder(spark, f"{folder}/settings/{requested}").create()


class StreamJob(ABC):
    """Base class for jobs that consume a stream and keep an output up to date."""

    folder: str

    @abstractmethod
    def start(self, stream: DataFrame, live: bool = True) -> StreamingQuery:
        """Start consuming the stream, resuming from the last checkpoint."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the output."""
        self.start(stream, live=False).awaitTermination()
        return self.result()

    def replay_in_order(
        self, messages: DataFrame, batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Replay messages by arrival time and id, in batches of about `batch_bytes`, and return the output.

        Jobs that close windows need this ordering, which a table's files don't guarantee. Messages not yet
        in the job's inbox are range-partitioned, and the files are moved there one micro-batch at a time.
        """
        spark = messages.sparkSession
        inbox = Folder(spark, f"{self.folder}/inbox")
        backlog = ManagedFolder(spark, f"{self.folder}/_backlog")
        inbox.create()
        if inbox.names():
            messages = messages.join(
                spark.read.parquet(inbox.path), TOPIC_MESSAGES.key, "left_anti"
            )
        messages.repartitionByRange("timestamp", "message_id").write.parquet(
            backlog.path
        )
        part_files = sorted(
            (n for n in backlog.names() if n.startswith("part-")),
            key=lambda n: int(n.split("-")[1]),
        )
        files_per_batch = max(len(part_files) * batch_bytes // backlog.size(), 1)
        for offset in range(0, len(part_files), files_per_batch):
            for name in part_files[offset : offset + files_per_batch]:
                Folder(spark, f"{backlog.path}/{name}").rename(
                    Folder(spark, f"{inbox.path}/{name}")
                )
            self.start(
                spark.readStream.schema(TOPIC_MESSAGES.ddl).parquet(inbox.path),
                live=False,
            ).awaitTermination()
        backlog.remove()
        return self.result()


class TopicJob(StreamJob):
    """A consumer of ledger topics that keeps its tables and its checkpoint in one folder."""

    def __init__(
        self, spark: SparkSession, folder: str, formats: Sequence[RecordFormat]
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.formats = formats
        self._tables: dict[str, KeyedTable] = {}
        self.rejects = self.table(REJECTED_MESSAGES)

    @abstractmethod
    def apply(self, records: RecordsByTable, label: str) -> None:
        """Apply one micro-batch to the job's tables."""

    def finish(self, messages: DataFrame, label: str) -> None:
        """Hook called after `apply` with all messages in the batch, including rejected ones."""

    def objection(self) -> Column:
        """Return the job-specific rejection reason for a well-formed record, or null if it is accepted."""
        return lit(None)

    def start(self, stream: DataFrame, live: bool = True) -> StreamingQuery:
        def process_batch(batch: DataFrame, label: str) -> None:
            self._process(stage(batch), label)

        return start_foreach_batch(
            self._decode(stream), f"{self.folder}/checkpoint", live, process_batch
        )

    def table(self, spec: TableSpec) -> KeyedTable:
        """Get or create the job's keyed table for `spec`."""
        if spec.name not in self._tables:
            self._tables[spec.name] = KeyedTable(self.spark, self.folder, spec)
        return self._tables[spec.name]

    def first_records(self, spec: TableSpec) -> KeyedTable:
        """Return the job's deduplication table, which holds the first message per key of a ledger table."""
        return self.table(
            spec.extended(
                f"first_{spec.name}", message_id="bigint", timestamp="timestamp"
            )
        )

    def _decode(self, stream: DataFrame) -> DataFrame:
        decoded = decode(filter_by_topic(stream, self.formats), self.formats)
        decoded = decoded.withColumn("reason", coalesce("reason", self.objection()))
        return decoded.withColumn(
            "value", when(col("reason").isNotNull(), col("value"))
        )

    def _process(self, batch: DataFrame, label: str) -> None:
        valid_messages = batch.filter("reason is null")
        records = {
            fmt.spec: valid_messages.filter(col("topic") == fmt.topic).select(
                *fmt.spec.columns, "message_id", "timestamp"
            )
            for fmt in self.formats
        }
        commit_rejects = partial(
            self.rejects.commit, label, batch.filter("reason is not null")
        )
        run_concurrently(
            self.spark, [commit_rejects, partial(self.apply, records, label)]
        )
        self.finish(batch, label)
