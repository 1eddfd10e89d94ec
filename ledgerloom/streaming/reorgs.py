"""Roll back and restore stale blocks in a ledger and its monitor series as the block index changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, count_if, explode, lit
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.calendar import floor_to_hour
from ledgerloom.operators.keyed import (
    build_key_filter,
    deduplicate_by_key,
    present_in,
    union_by_name,
)
from ledgerloom.operators.monitor import miner_totals, score_windows
from ledgerloom.schemas import (
    BTC_BLOCK,
    BTC_TX_META,
    BTC_VIN,
    BTC_VOUT,
    INDEX_CHANGES,
    MONITOR_DATA,
    TableSpec,
    table,
)
from ledgerloom.scratch import stage
from ledgerloom.session import run_concurrently
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.keyed_table import Changes
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.merging import (
    accumulate,
    keep_first,
    replace_groups,
    get_changed_groups,
)
from ledgerloom.streaming.monitor import MINER_TOTALS
from ledgerloom.streaming.runner import StreamJob, start_foreach_batch, pin_settings

# The latest index change per height. `age` decreases as `change_id` increases, so the latest sorts first.
CURRENT_INDEX = table("current_index", ["height"], **INDEX_CHANGES.types, age="bigint")
STALE_BLOCKS = BTC_BLOCK.extended("stale_blocks")
# Stored transactions from stale blocks, each with the main-chain block that includes it, if any.
STRANDED_TRANSACTIONS = BTC_TX_META.extended(
    "stranded_transactions", new_blockhash="string", new_time="bigint"
)
DELETED_ROW_SPECS = {
    spec: spec.extended(f"deleted_{spec.name}") for spec in (BTC_VIN, BTC_VOUT)
}


class ReorgRollbackJob(StreamJob):
    """Keeps a copy of a stored ledger and its hourly monitor_data in sync with a stream of index changes.

    Most changes only extend the chain and affect no stored block. Transactions are re-evaluated only when a
    block becomes stale or is reconnected, or when a changed block includes a transaction from a stale block.
    """

    def __init__(self, stored: Dataset, folder: str) -> None:
        pin_settings(stored.spark, folder, job=type(self).__name__)
        self.folder = folder
        self.stored = stored
        self.ledger = Ledger.copy_of(stored, folder)
        self.ledger[MINER_TOTALS].seed(miner_totals(stored.blocks))
        self.ledger[MONITOR_DATA].seed(score_windows(self.ledger[MINER_TOTALS].read()))

    def start(self, stream: DataFrame, live: bool = True) -> StreamingQuery:
        return start_foreach_batch(
            stream, f"{self.folder}/checkpoint", live, self._process
        )

    def result(self) -> DataFrame:
        """Return moved and deleted row counts and post-rollback monitor metrics for each hour with a stale block."""
        stale_blocks = (
            self.ledger[STALE_BLOCKS]
            .read()
            .select(col("hash").alias("blockhash"), floor_to_hour())
        )
        stranded_txs = (
            self.ledger[STRANDED_TRANSACTIONS].read().join(stale_blocks, "blockhash")
        )
        dfs_by_metric = {
            "stale_blocks": stale_blocks,
            "moved_transactions": stranded_txs.filter("new_blockhash is not null"),
            "deleted_transactions": stranded_txs.filter("new_blockhash is null"),
            "deleted_inputs": self.ledger[DELETED_ROW_SPECS[BTC_VIN]]
            .read()
            .join(stranded_txs, "txid"),
            "deleted_outputs": self.ledger[DELETED_ROW_SPECS[BTC_VOUT]]
            .read()
            .join(stranded_txs, "txid"),
        }
        tagged = union_by_name(
            df.select("window_start", lit(name).alias("kind"))
            for name, df in dfs_by_metric.items()
        )
        counts = tagged.groupBy("window_start").agg(
            *[count_if(col("kind") == name).alias(name) for name in dfs_by_metric]
        )
        monitor_metrics = (
            self.ledger[MONITOR_DATA]
            .read()
            .select("window_start", "time", "gini_index", "max_hash_rate")
        )
        return counts.join(monitor_metrics, "window_start", "left")

    def _process(self, batch: DataFrame, label: str) -> None:
        batch_with_age = batch.withColumn("age", bitwise_not("change_id"))
        index_changes = keep_first(
            self.ledger[CURRENT_INDEX], batch_with_age, label, order=["age"]
        )
        if not index_changes:
            return
        if stale_changes := self._judge_blocks(index_changes, label):
            self._apply_to_blocks(stale_changes, label)
        if stranded_changes := self._judge_transactions(
            index_changes, stale_changes, label
        ):
            self._apply_to_transactions(stranded_changes, label)

    def _judge_blocks(self, index_changes: Changes, label: str) -> Changes:
        current_index = self.ledger[CURRENT_INDEX].read()
        affected_blocks = union_by_name(
            present_in(self.stored.blocks, index_changes.signed(), [column])
            for column in ("height", "hash")
        )
        affected_blocks = stage(affected_blocks.distinct())
        stale_blocks = present_in(affected_blocks, current_index, ["height"]).join(
            current_index.filter("connected"), "hash", "left_anti"
        )
        return replace_groups(
            self.ledger[STALE_BLOCKS],
            affected_blocks.select("hash"),
            stale_blocks,
            label,
        )

    def _apply_to_blocks(self, stale_changes: Changes, label: str) -> None:
        block_changes = self.ledger[BTC_BLOCK].commit(
            label, added=stale_changes.removed, removed=stale_changes.added
        )
        totals = self.ledger[MINER_TOTALS]
        if totals_changes := accumulate(
            totals,
            miner_totals(block_changes.signed(), sign=col("sign")),
            label,
            count="blocks",
        ):
            windows, window_totals = get_changed_groups(
                totals, totals_changes, ["window_start"]
            )
            replace_groups(
                self.ledger[MONITOR_DATA], windows, score_windows(window_totals), label
            )

    def _judge_transactions(
        self, index_changes: Changes, stale_changes: Changes, label: str
    ) -> Changes | None:
        stranded_table = self.ledger[STRANDED_TRANSACTIONS]
        reindexed_txs = present_in(
            stranded_table.read(),
            index_changes.signed().select(explode("tx").alias("txid")),
            ["txid"],
        )
        changed_block_txs = build_key_filter(
            stale_changes.signed().selectExpr("hash as blockhash"), ["blockhash"]
        )(self.stored.transactions)
        affected_txs = stage(
            changed_block_txs.unionByName(
                reindexed_txs.select(*BTC_TX_META.columns)
            ).distinct()
        )
        if affected_txs.isEmpty():
            return None
        main_chain = self.ledger[CURRENT_INDEX].read().filter("connected")
        main_chain_txs = main_chain.selectExpr(
            "explode(tx) as txid", "height", "hash as new_blockhash", "time as new_time"
        )
        target_blocks = deduplicate_by_key(
            main_chain_txs.join(affected_txs, "txid", "left_semi"), ["txid"], ["height"]
        )
        stranded_txs = present_in(
            affected_txs,
            self.ledger[STALE_BLOCKS].read().selectExpr("hash as blockhash"),
            ["blockhash"],
        )
        return replace_groups(
            stranded_table,
            affected_txs.select("txid"),
            stranded_txs.join(target_blocks, "txid", "left"),
            label,
        )

    def _apply_to_transactions(self, stranded_changes: Changes, label: str) -> None:
        def resolve_transactions(
            outcomes: DataFrame, other_outcomes: DataFrame
        ) -> DataFrame:
            """Return the changed transactions with `outcomes` applied. Those with no outcome keep their stored values."""
            moved_txs = outcomes.filter("new_blockhash is not null").select(
                "txid", "new_blockhash", "new_time"
            )
            return (
                other_outcomes.join(outcomes, "txid", "left_anti")
                .select(*BTC_TX_META.columns)
                .union(moved_txs)
            )

        def cascade_changes(spec: TableSpec) -> None:
            orphaned_rows = build_key_filter(
                stranded_changes.added.filter("new_blockhash is null"), ["txid"]
            )(self.stored.read(spec))
            txids = stranded_changes.signed().select("txid").distinct()
            deletion_changes = replace_groups(
                self.ledger[DELETED_ROW_SPECS[spec]], txids, orphaned_rows, label
            )
            self.ledger[spec].commit(
                label, added=deletion_changes.removed, removed=deletion_changes.added
            )

        current = stranded_changes.added
        previous = stranded_changes.removed
        commit_txs = partial(
            self.ledger[BTC_TX_META].commit,
            label,
            resolve_transactions(current, previous),
            resolve_transactions(previous, current),
        )
        run_concurrently(
            self.ledger.spark,
            [
                commit_txs,
                *(partial(cascade_changes, spec) for spec in DELETED_ROW_SPECS),
            ],
        )
