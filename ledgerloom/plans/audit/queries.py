"""Entry points for auditing a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.messages import decode
from ledgerloom.plans.audit import chain, topics
from ledgerloom.schemas import LEDGER_TABLES, REJECTED_MESSAGES
from ledgerloom.scratch import allocate_job_folder
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.keyed_table import KeyedTable


def export_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check an export for missing documents, count mismatches, broken parent links and unlisted transactions."""
    dataset = Dataset(spark, folder)
    return chain.find_export_problems(
        dataset.block_index, dataset.raw_blocks, dataset.raw_transactions
    )


def height_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return height ranges that are missing or duplicated in the stored ledger."""
    return chain.find_height_anomalies(Dataset(spark, folder).blocks)


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write invalid messages and their raw payloads to a new dead-letter table and return the rejection reasons."""
    rejects = KeyedTable(spark, allocate_job_folder(spark, "audit"), REJECTED_MESSAGES)
    rejects.commit(
        "audit",
        added=decode(Dataset(spark, folder).messages).filter("reason is not null"),
    )
    return rejects.read().selectExpr(
        "message_id",
        "topic",
        "reason",
        "field",
        "bigint(octet_length(value)) as value_bytes",
    )


def topic_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each ledger table with its topic, counting table-only, topic-only, matching and differing records."""
    dataset = Dataset(spark, folder)
    return topics.reconcile(
        dataset.messages, {spec: dataset.read(spec) for spec in LEDGER_TABLES}
    )


def feed_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Report hourly lag, replays and out-of-order arrivals of block messages, to help tune the monitor's grace period."""
    return topics.compute_block_latency(Dataset(spark, folder).messages)
