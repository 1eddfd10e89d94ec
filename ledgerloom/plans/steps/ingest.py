"""Individual ingestion steps, each run against a folder of tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode

from ledgerloom.functions.documents import address_or_nonstandard, is_coinbase
from ledgerloom.operators import flatten
from ledgerloom.operators.chain import (
    DEFAULT_HEIGHT_LIMIT,
    get_max_height,
    height_between,
    get_main_chain_blocks,
    pending_heights,
)
from ledgerloom.operators.keyed import skew_join, union_by_name
from ledgerloom.operators.messages import LEDGER_FORMATS, valid_records
from ledgerloom.operators.records import union_ledger_tables
from ledgerloom.plans.ingest.exports import backfill
from ledgerloom.plans.ingest.load import build_load_batch
from ledgerloom.schemas import LEDGER_TABLES, LEDGER_TYPES
from ledgerloom.scratch import allocate_job_folder
from ledgerloom.session import run_concurrently
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.merging import insert_absent
from ledgerloom.sources.topics import FolderTopics


def chain_tip(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with the export's `tip`, the ledger's `last_height` (-1 if empty) and the `backlog` between them."""
    dataset = Dataset(spark, folder)
    heights = union_by_name(
        [
            dataset.block_index.selectExpr("height as indexed"),
            dataset.blocks.selectExpr("height as stored"),
        ]
    )
    max_heights = heights.selectExpr(
        "max(indexed) as tip", "coalesce(max(stored), -1) as last_height"
    )
    return max_heights.selectExpr("*", "greatest(tip - last_height, 0) as backlog")


def height_limit(
    spark: SparkSession, folder: str, limit: int = DEFAULT_HEIGHT_LIMIT
) -> DataFrame:
    """Group pending heights into fetch batches of at most 10,000, up to the tip or the inclusive `limit`."""
    dataset = Dataset(spark, folder)
    return (
        pending_heights(dataset.block_index, get_max_height(dataset.blocks), limit)
        .groupBy("round_no")
        .agg(
            F.min("height").alias("first_height"),
            F.max("height").alias("last_height"),
            count("hash").alias("indexed"),
        )
    )


def height_to_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main-chain hash for each indexed height above the ledger's maximum height."""
    dataset = Dataset(spark, folder)
    return dataset.block_index.filter(
        height_between(get_max_height(dataset.blocks), None)
    )


def hash_to_block(spark: SparkSession, folder: str) -> DataFrame:
    """Return the block documents that match an indexed hash."""
    dataset = Dataset(spark, folder)
    return get_main_chain_blocks(dataset.raw_blocks, dataset.block_index)


def block_txs(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each main-chain block into one row per distinct txid, keeping the block's fields."""
    return flatten.explode_block_txids(hash_to_block(spark, folder)).drop("position")


def txid_to_tx(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each block's txids to their transaction documents. Null counts indicate a missing document."""
    documents = Dataset(spark, folder).raw_transactions.selectExpr(
        "txid", "blockhash", "size(vin) as inputs", "size(vout) as outputs"
    )
    return skew_join(
        block_txs(spark, folder).select("hash", "height", "txid"),
        documents.distinct(),
        ["txid"],
        "left",
    )


def coinbase_split(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each exported transaction as a coinbase or a regular transfer."""
    return (
        Dataset(spark, folder)
        .raw_transactions.select("txid", is_coinbase().alias("is_coinbase"))
        .distinct()
    )


def block_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Build btc_block rows from main-chain coinbase transactions, with a rejection reason for invalid rows."""
    return flatten.block_rows(
        hash_to_block(spark, folder), _read_distinct_transactions(spark, folder)
    )


def tx_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Build btc_tx_meta rows from exported transactions, with a rejection reason for invalid rows."""
    return flatten.build_transaction_rows(_read_distinct_transactions(spark, folder))


def tx_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Build btc_vin rows from exported transactions, with a rejection reason for invalid rows."""
    return flatten.build_input_rows(_read_distinct_transactions(spark, folder))


def tx_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Build btc_vout rows from exported transactions, with a rejection reason for invalid rows."""
    return flatten.build_output_rows(_read_distinct_transactions(spark, folder))


def output_address(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exported output's address list and the address it is attributed to."""
    outputs = _read_distinct_transactions(spark, folder).select(
        "txid", posexplode("vout").alias("position", "output")
    )
    addr = address_or_nonstandard(col("output"))
    return outputs.select(
        "txid", "position", "output.scriptpubkey.addresses", addr.alias("addr")
    )


def table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Union the stored ledger tables. Each row keeps its table's columns and is tagged with its `table_name`."""
    dataset = Dataset(spark, folder)
    return union_ledger_tables({spec: dataset.read(spec) for spec in LEDGER_TABLES})


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Insert exported rows with new keys into a copy of the stored ledger and return the inserted rows."""
    dataset = Dataset(spark, folder)
    ledger = Ledger.copy_of(dataset, allocate_job_folder(spark, "ledger"))
    rows_by_table = build_load_batch(
        dataset.block_index, dataset.raw_blocks, dataset.raw_transactions
    ).rows()
    inserts = [
        partial(insert_absent, ledger[spec], flatten.filter_valid_rows(df), "export")
        for spec, df in rows_by_table.items()
    ]
    return union_ledger_tables(
        {
            spec: changes.added
            for spec, changes in zip(rows_by_table, run_concurrently(spark, inserts))
        }
    )


def ledger_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export into a copy of the stored ledger and return all rows of its four tables."""
    dataset = Dataset(spark, folder)
    ledger = Ledger.copy_of(dataset, allocate_job_folder(spark, "ledger"))
    backfill(dataset, ledger)
    return ledger.rows()


def fanout_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Fan out the export to new tables and topics and return the rows written to each `sink`."""
    ledger = Ledger(spark, allocate_job_folder(spark, "ledger"))
    topics = FolderTopics(spark, allocate_job_folder(spark, "topics"))
    backfill(Dataset(spark, folder), ledger, topics=topics)
    published = union_by_name(
        valid_records(topics.read(fmt.topic), [fmt]) for fmt in LEDGER_FORMATS
    )
    stored = ledger.rows().selectExpr("'table' as sink", "*")
    return stored.unionByName(
        published.selectExpr("'topic' as sink", "topic as table_name", *LEDGER_TYPES)
    )


def _read_distinct_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).raw_transactions.dropDuplicates(["txid"])
