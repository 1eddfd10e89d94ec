"""Ingest jobs over a folder of tables. Each writes to a new folder under spark.checkpoint.dir."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import json_tuple

from ledgerloom.operators import chain
from ledgerloom.operators.keyed import union_by_name
from ledgerloom.operators.messages import encode
from ledgerloom.operators.ordered import running_sum, with_running_aggregates
from ledgerloom.operators.records import record_key
from ledgerloom.plans.ingest import exports, node_log
from ledgerloom.plans.ingest.rollback import roll_back_stale_blocks
from ledgerloom.schemas import LEDGER_TABLES, TableSpec, get_ledger_table
from ledgerloom.scratch import allocate_job_folder
from ledgerloom.session import run_concurrently
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.topics import FolderTopics


def ledger_backfill(
    spark: SparkSession, folder: str, after: int | None = None, limit: int | None = None
) -> DataFrame:
    """Load an exported chain into four new ledger tables and return the rows written."""
    ledger = Ledger(spark, allocate_job_folder(spark, "ledger"))
    exports.backfill(Dataset(spark, folder), ledger, after, limit)
    return ledger.rows()


def ledger_load_rounds(
    spark: SparkSession,
    folder: str,
    last: int | None = None,
    limit: int | None = None,
    heights_per_round: int = chain.HEIGHTS_PER_FETCH,
) -> DataFrame:
    """Load an export in insert-only rounds and return the metrics for each round."""
    ledger = Ledger(spark, allocate_job_folder(spark, "ledger"))
    exports.backfill(
        Dataset(spark, folder),
        ledger,
        last,
        limit,
        None,
        heights_per_round,
        least_block_wins=False,
    )
    return with_running_aggregates(
        ledger[exports.LOAD_ROUNDS].read(),
        [],
        ["first_height"],
        transactions_so_far=running_sum("meta_rows"),
    )


def ledger_resume(
    spark: SparkSession, folder: str, last: int | None = None, limit: int | None = None
) -> DataFrame:
    """Incrementally load the export into a copy of the ledger, publish the new rows, and report on each height."""
    dataset = Dataset(spark, folder)
    ledger = Ledger.copy_of(dataset, allocate_job_folder(spark, "ledger"))
    return exports.resume(
        dataset,
        ledger,
        FolderTopics(spark, allocate_job_folder(spark, "topics")),
        last,
        limit,
    ).heights


def ledger_replay_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the export into a copy of the stored ledger, and return inserted and ignored counts per table."""
    dataset = Dataset(spark, folder)
    return exports.replay(
        dataset, Ledger.copy_of(dataset, allocate_job_folder(spark, "ledger"))
    )


def reorg_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back stale blocks in a copy of the stored ledger, and list the deleted or updated rows."""
    dataset = Dataset(spark, folder)
    return roll_back_stale_blocks(
        Ledger.copy_of(dataset, allocate_job_folder(spark, "ledger")),
        dataset.block_index,
        dataset.raw_transactions,
    )


def node_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new ledger from the node's raw replies, and report the load status of each height."""
    return node_log.load_node_log(
        Dataset(spark, folder).node_replies,
        Ledger(spark, allocate_job_folder(spark, "ledger")),
    )


def decode_block_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return a typed document or a rejection reason for each block reply."""
    return node_log.store_block_documents(
        Dataset(spark, folder).node_replies, allocate_job_folder(spark, "documents")
    )


def decode_transaction_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return a typed nested document or a rejection reason for each transaction reply."""
    return node_log.store_transaction_documents(
        Dataset(spark, folder).node_replies, allocate_job_folder(spark, "documents")
    )


def chain_tip_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fetcher's lag behind the chain tip at each poll of the node."""
    return node_log.compute_poll_backlog(Dataset(spark, folder).node_replies)


def ingest_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fetcher run's last height, transaction count, error count and elapsed time."""
    return node_log.summarize_run_progress(Dataset(spark, folder).node_replies)


def pending_heights(
    spark: SparkSession, folder: str, last: int | None = None, limit: int | None = None
) -> DataFrame:
    """Return the heights and hashes between the ledger's last block and the tip, in fetch batches of 10,000."""
    dataset = Dataset(spark, folder)
    return chain.pending_heights(
        dataset.block_index,
        chain.get_max_height(dataset.blocks) if last is None else last,
        limit,
    )


def topic_publish(
    spark: SparkSession, folder: str, tables: Sequence[str] | None = None
) -> DataFrame:
    """Publish every stored row to its table's topic, and return the messages read back from the topics.

    `tables` selects a subset of the four ledger tables; any other name raises an error.
    """
    specs = (
        LEDGER_TABLES
        if tables is None
        else [get_ledger_table(name) for name in dict.fromkeys(tables)]
    )
    dataset = Dataset(spark, folder)
    topics = FolderTopics(spark, allocate_job_folder(spark, "topics"))

    def publish(spec: TableSpec) -> DataFrame:
        topics.publish(spec.name, encode(dataset.read(spec), spec.name), "stored")
        messages = topics.read(spec.name).selectExpr(
            "topic", "string(key)", "string(value)"
        )
        keyed_messages = messages.select(
            "*", json_tuple("value", *spec.key).alias(*spec.key)
        )
        return keyed_messages.select("topic", record_key(spec), "key", "value")

    return union_by_name(
        run_concurrently(spark, [partial(publish, spec) for spec in specs])
    )
