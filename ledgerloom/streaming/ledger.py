"""Streaming jobs that write the four topics to the ledger and to a live display feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.strict_json import decode_utf8
from ledgerloom.operators.documents import with_parsed_json
from ledgerloom.operators.keyed import deduplicate_by_key
from ledgerloom.operators.messages import LEDGER_FORMATS, filter_by_topic, valid_records
from ledgerloom.operators.records import union_ledger_tables
from ledgerloom.schemas import BTC_BLOCK, LEDGER_TABLES, LEDGER_TYPES, TableSpec, table
from ledgerloom.scratch import stage
from ledgerloom.session import run_concurrently
from ledgerloom.sources.ledger import Ledger, parse_table_versions
from ledgerloom.sources.merging import keep_first
from ledgerloom.streaming.recall import STORED_KEY_HASHES, KeyIndexedTopicJob
from ledgerloom.streaming.runner import RecordsByTable, StreamJob, create_stream_writer

FEED = table(
    "feed",
    ["topic", "message_id"],
    message_id="bigint",
    topic="string",
    arrived_at="timestamp",
    **LEDGER_TYPES,
)


class LedgerWriter(KeyIndexedTopicJob):
    """Write records from the four topics to a ledger, preserving rows loaded from other sources.

    `appended` tracks the source message of each appended row, so an earlier message that arrives
    out of order can still replace it.
    """

    def __init__(self, ledger: Ledger) -> None:
        super().__init__(ledger.spark, f"{ledger.folder}/consumer", LEDGER_FORMATS)
        self.ledger = ledger
        self.appended = {spec: self.first_records(spec) for spec in LEDGER_TABLES}
        # The commit label records the ledger's table versions when the job was first created.
        self.note_stored(
            ledger.rows().select(self.subject().alias("id")), ledger.versions()
        )
        self._stored_version = parse_table_versions(
            self.table(STORED_KEY_HASHES).labels()[0]
        )

    def subject(self) -> Column:
        return coalesce("txid", "hash")

    def subjects_in(self, messages: DataFrame) -> DataFrame:
        # Spark evaluates each branch of a stream separately. Parse only the id here to avoid decoding records twice.
        parsed = with_parsed_json(
            filter_by_topic(messages, self.formats),
            decode_utf8(col("value")),
            ["hash", "txid"],
        )
        key = when(col("topic") == BTC_BLOCK.name, col("json.hash")).otherwise(
            col("json.txid")
        )
        return parsed.select(key.try_cast("string").alias("id")).dropna()

    def apply(self, records: RecordsByTable, label: str) -> None:
        run_concurrently(
            self.spark,
            [partial(self._append, spec, records[spec], label) for spec in records],
        )

    def result(self) -> DataFrame:
        """Return the records appended so far, tagged with `table_name`."""
        return union_ledger_tables(
            {spec: appended.read() for spec, appended in self.appended.items()}
        )

    def _append(self, spec: TableSpec, records: DataFrame, label: str) -> None:
        target = self.recalled(self.ledger[spec], self._stored_version[spec])
        appended = self.recalled(self.appended[spec])
        if not target.is_blank():
            deduplicated = stage(deduplicate_by_key(records, spec.key, ["message_id"]))
            external_rows = target.lookup(deduplicated).join(
                appended.lookup(deduplicated), spec.key, "left_anti"
            )
            records = deduplicated.join(external_rows, spec.key, "left_anti")
        if changes := keep_first(appended, records, label):
            target.commit(label, changes.added, changes.removed)


class LiveFeed(StreamJob):
    """Stream every valid record as a typed row to a Parquet table for a live display."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.path = f"{folder}/{FEED.name}"

    @staticmethod
    def records(messages: DataFrame) -> DataFrame:
        """Return the feed as a streaming DataFrame for use with other sinks."""
        return (
            valid_records(messages)
            .withColumnRenamed("timestamp", "arrived_at")
            .select(*FEED.columns)
        )

    def start(self, stream: DataFrame, live: bool = True) -> StreamingQuery:
        """Resume the feed from its checkpoint. In live mode, there is no delay between micro-batches."""
        feed_writer = create_stream_writer(
            self.records(stream), f"{self.folder}/checkpoint", live
        )
        if live:
            feed_writer = feed_writer.trigger(processingTime="0 seconds")
        return feed_writer.start(self.path, format="parquet")

    def result(self) -> DataFrame:
        return self.spark.read.schema(FEED.ddl).parquet(self.path)
