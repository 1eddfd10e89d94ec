"""Roll back stale blocks from the ledger after a chain reorganisation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ledgerloom.operators.chain import filter_confirmed, stale_blocks
from ledgerloom.operators.keyed import present_in, union_by_name
from ledgerloom.operators.records import record_key
from ledgerloom.plans.ingest.load import HELD_BACK
from ledgerloom.schemas import BTC_BLOCK, BTC_TX_META, BTC_VIN, BTC_VOUT, TableSpec
from ledgerloom.scratch import stage
from ledgerloom.session import run_concurrently
from ledgerloom.sources.keyed_table import generate_commit_label
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.merging import upsert


def roll_back_stale_blocks(
    ledger: Ledger, block_index: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    """Delete the stale blocks and return one row per changed ledger row.

    A transaction in a stale block is reassigned to the main-chain block that confirmed it, or else
    deleted with its inputs and outputs. A height whose main-chain block is missing is held back for
    the next ingest to load. Child rows are deleted before their parents, so the next run can
    complete an interrupted rollback.
    """
    label = generate_commit_label("rollback")
    stale_block_rows = stage(stale_blocks(ledger[BTC_BLOCK].read(), block_index))
    stale_txs = stage(
        ledger[BTC_TX_META].lookup(
            stale_block_rows.selectExpr("hash as blockhash"), ["blockhash"]
        )
    )
    documents = raw_transactions.filter("time is not null").join(
        stale_txs, "txid", "left_semi"
    )
    confirmed_txs = filter_confirmed(documents, block_index).selectExpr(
        "txid", "blockhash as new_blockhash", "time as new_time"
    )
    tx_changes = stage(
        stale_txs.join(confirmed_txs.distinct(), "txid", "left").withColumn(
            "stale_hash", col("blockhash")
        )
    )
    orphaned_txs = tx_changes.filter("new_blockhash is null").select(
        "txid", "stale_hash"
    )
    reassigned_txs = tx_changes.filter("new_blockhash is not null")

    def delete_orphaned(spec: TableSpec) -> DataFrame:
        table = ledger[spec]
        return table.commit(
            label, removed=table.lookup(orphaned_txs, ["txid"])
        ).removed.join(orphaned_txs, "txid")

    missing_heights = present_in(block_index, stale_block_rows, ["height"]).join(
        ledger[BTC_BLOCK].read(), "hash", "left_anti"
    )
    deleted_inputs, deleted_outputs, _ = run_concurrently(
        ledger.spark,
        [
            partial(delete_orphaned, BTC_VIN),
            partial(delete_orphaned, BTC_VOUT),
            partial(
                upsert,
                ledger[HELD_BACK],
                missing_heights.withColumn("reason", lit("reorganised")),
                label,
            ),
        ],
    )
    updated_tx_meta = reassigned_txs.selectExpr(
        "txid", "new_blockhash as blockhash", "new_time as time"
    )
    ledger[BTC_TX_META].commit(label, added=updated_tx_meta, removed=tx_changes)
    ledger[BTC_BLOCK].commit(label, removed=stale_block_rows)

    changes_by_table = {
        BTC_BLOCK: stale_block_rows.withColumn("stale_hash", col("hash")),
        BTC_TX_META: tx_changes,
        BTC_VIN: deleted_inputs,
        BTC_VOUT: deleted_outputs,
    }
    report = union_by_name(
        df.withColumns({"table_name": lit(spec.name), "record_key": record_key(spec)})
        for spec, df in changes_by_table.items()
    )
    action = when(col("new_blockhash").isNull(), "deleted").otherwise("updated")
    return report.select(
        "table_name",
        "record_key",
        action.alias("action"),
        "stale_hash",
        "new_blockhash",
        "new_time",
    )
