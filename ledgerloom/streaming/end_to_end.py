"""End-to-end pipeline: ingest node documents, publish to the block topic and store the concentration time series."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.functions.calendar import HOURLY_WINDOWS, Windows
from ledgerloom.operators.flatten import filter_valid_rows, block_rows
from ledgerloom.plans.ingest.load import build_load_batch
from ledgerloom.schemas import BTC_BLOCK
from ledgerloom.scratch import scratch_scope
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.keyed_table import generate_commit_label
from ledgerloom.sources.ledger import Ledger, outgoing
from ledgerloom.sources.merging import insert_absent
from ledgerloom.sources.topics import Topics
from ledgerloom.streaming.monitor import Monitor


def ingest_and_monitor_export(
    export: Dataset, ledger: Ledger, topics: Topics, windows: Windows = HOURLY_WINDOWS
) -> DataFrame:
    """Store and publish an export's new blocks, run the monitor on the block topic, and return monitor_data."""
    with scratch_scope():
        batch = build_load_batch(
            export.block_index, export.raw_blocks, export.raw_transactions
        )
        blocks_df = filter_valid_rows(block_rows(batch.blocks, batch.transactions))
        insert_absent(
            ledger[BTC_BLOCK], blocks_df, outgoing(generate_commit_label("blocks"))
        )
    ledger.publish(topics)
    return Monitor(ledger.spark, f"{ledger.folder}/monitor", windows).catch_up(
        topics.subscribe(BTC_BLOCK.name)
    )
