"""Write a multi-round batch so that each round's cost depends only on its own rows.

Keys are hashes, so a separate key lookup per round would scan the whole ledger each time. Instead, one
pass computes every round's changes against the existing rows and the preceding rounds. That pass
also writes the final files, since a single round has too few rows to keep a cluster busy.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, last, lit

from ledgerloom.operators.flatten import filter_valid_rows, build_ledger_rows
from ledgerloom.operators.keyed import sieve, union_by_name
from ledgerloom.operators.records import as_rejected
from ledgerloom.plans.ingest.load import HELD_BACK, LOADED_HASHES, LoadBatch
from ledgerloom.schemas import (
    BTC_BLOCK,
    BTC_TX_META,
    BTC_VIN,
    BTC_VOUT,
    LEDGER_TABLES,
    REJECTED_ROWS,
    TableSpec,
)
from ledgerloom.scratch import stage
from ledgerloom.session import run_concurrently
from ledgerloom.sources.keyed_table import ADDED, REMOVED, PreparedCommits
from ledgerloom.sources.ledger import Ledger, outgoing
from ledgerloom.sources.merging import compute_changes_by_round
from ledgerloom.sources.topics import Topics

_TRANSACTION_TABLES = (BTC_TX_META, BTC_VIN, BTC_VOUT)


class RoundWriter:
    """Prepare and commit the same ledger changes as calling `load.store` on each round of a batch in order.

    Rounds must be stored in ascending order, with no other writes to the ledger in between.
    """

    def __init__(
        self, batch: LoadBatch, ledger: Ledger, least_block_wins: bool
    ) -> None:
        self._ledger = ledger
        incoming = build_ledger_rows(batch.blocks, batch.transactions, "round_no")
        rejected_rows = union_by_name(
            as_rejected(incoming[spec].filter("reason is not null"), spec, "round_no")
            for spec in incoming
        )
        held_heights, loaded_heights = (
            batch.heights.filter(f"status {operator} 'loaded'")
            for operator in ("!=", "=")
        )
        changes = {
            **_compute_transaction_changes(ledger, incoming, batch.transactions),
            **_compute_block_changes(
                ledger, stage(filter_valid_rows(incoming[BTC_BLOCK])), least_block_wins
            ),
            REJECTED_ROWS: compute_changes_by_round(
                ledger[REJECTED_ROWS], rejected_rows.distinct(), last
            ),
            HELD_BACK: compute_changes_by_round(ledger[HELD_BACK], held_heights, last),
        }
        released_heights = (
            ledger[HELD_BACK]
            .read()
            .join(loaded_heights.select("height", "round_no").distinct(), "height")
        )
        change_sets = [
            *changes.items(),
            (HELD_BACK, released_heights.withColumn("change", lit(REMOVED))),
        ]
        write_tasks = [
            partial(ledger[spec].prepare, df, "round_no") for spec, df in change_sets
        ]
        *prepared, self._released = run_concurrently(ledger.spark, write_tasks)
        self._changes = dict(zip(changes, prepared))

    def signs(self) -> DataFrame:
        """Return `round_no`, `table_name` and `sign` for each change to the four tables. Call before storing a round."""
        sign_expr = f"if(change = '{ADDED}', 1, -1) as sign"
        changes_by_table = {
            spec.name: self._changes[spec].read(self._ledger.spark)
            for spec in LEDGER_TABLES
        }
        return union_by_name(
            df.selectExpr("round_no", f"'{name}' as table_name", sign_expr)
            for name, df in changes_by_table.items()
        )

    def store(self, round_no: int, label: str, topics: Topics | None = None) -> None:
        """Commit one round's changes to the ledger and publish them.

        btc_block is the ingest's restart checkpoint, so it is written after the other tables, and heights
        are removed from `held_back` only after that. An interruption at any point therefore loses no data.
        """
        if topics is not None:
            label = outgoing(label)

        def commit(spec: TableSpec, prepared: PreparedCommits, label: str) -> None:
            if round_no in prepared.folders:
                self._ledger[spec].commit_marked(label, prepared.folders[round_no])

        commit_tasks = [
            partial(commit, spec, prepared, label)
            for spec, prepared in self._changes.items()
            if spec is not BTC_BLOCK
        ]
        run_concurrently(self._ledger.spark, commit_tasks)
        commit(BTC_BLOCK, self._changes[BTC_BLOCK], label)
        commit(HELD_BACK, self._released, f"{label}.released")
        if topics is not None:
            self._ledger.publish(topics)


def _compute_transaction_changes(
    ledger: Ledger, incoming: dict[TableSpec, DataFrame], transactions: DataFrame
) -> dict[TableSpec, DataFrame]:
    """Return inserts for new keys. Every key includes the txid, so it is assigned to the first round with that txid."""
    round_ranges = transactions.groupBy("txid").agg(
        F.min("round_no").alias("first"), F.max("round_no").alias("last")
    )
    duplicate_txids = stage(
        round_ranges.filter("first < last").selectExpr("txid as relisted", "first")
    )
    is_duplicate = expr("txid = relisted and round_no > first")
    inserts = {
        spec: filter_valid_rows(incoming[spec]).join(
            duplicate_txids, is_duplicate, "left_anti"
        )
        for spec in _TRANSACTION_TABLES
    }
    if populated_specs := [spec for spec in inserts if not ledger[spec].is_blank()]:
        ledger_keys = union_by_name(
            ledger[spec].read().select(lit(spec.name).alias("table_name"), *spec.key)
            for spec in populated_specs
        )
        existing_keys = stage(sieve(ledger_keys, transactions, "txid"))
        for spec in populated_specs:
            inserts[spec] = inserts[spec].join(
                existing_keys.filter(col("table_name") == spec.name),
                spec.key,
                "left_anti",
            )
    return {spec: df.withColumn("change", lit(ADDED)) for spec, df in inserts.items()}


def _compute_block_changes(
    ledger: Ledger, incoming: DataFrame, least_block_wins: bool
) -> dict[TableSpec, DataFrame]:
    """Return the changes that keep the first row per hash, or the minimum row so far with `least_block_wins`.

    Existing rows that were not written by a load are never replaced.
    """
    blocks = ledger[BTC_BLOCK]
    loaded_hashes = ledger[LOADED_HASHES]
    if not least_block_wins:
        return {BTC_BLOCK: compute_changes_by_round(blocks, incoming, first)}
    if not blocks.is_blank():
        external_blocks = blocks.lookup(incoming).join(
            loaded_hashes.lookup(incoming), "hash", "left_anti"
        )
        incoming = stage(incoming.join(external_blocks, "hash", "left_anti"))
    return {
        LOADED_HASHES: compute_changes_by_round(loaded_hashes, incoming, first),
        BTC_BLOCK: compute_changes_by_round(blocks, incoming, F.min),
    }
