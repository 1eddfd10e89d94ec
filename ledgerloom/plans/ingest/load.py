"""Core ingest logic: resolve heights to block and transaction documents, then flatten them into ledger rows.

A block is loaded completely or not at all. A block that can't be loaded yet is recorded in `held_back`
and doesn't prevent later blocks from loading.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, count, lit, size, struct, when

from ledgerloom.functions.arithmetic import sum_amounts, total
from ledgerloom.functions.documents import first_address, is_coinbase, miner, rewards
from ledgerloom.operators.flatten import (
    filter_valid_rows,
    find_invalid_transactions,
    build_input_rows,
    build_ledger_rows,
    explode_block_txids,
    build_output_rows,
    build_transaction_rows,
)
from ledgerloom.operators.keyed import (
    skew_join,
    deduplicate_matching,
    present_in,
    sieve,
    union_by_name,
)
from ledgerloom.operators.records import as_rejected
from ledgerloom.schemas import (
    BTC_BLOCK,
    BTC_TX_META,
    BTC_VIN,
    BTC_VOUT,
    REJECTED_ROWS,
    TableSpec,
    table,
)
from ledgerloom.scratch import stage
from ledgerloom.session import run_concurrently
from ledgerloom.sources.ledger import Ledger, outgoing
from ledgerloom.sources.merging import insert_absent, upsert_min_rows, upsert
from ledgerloom.sources.topics import Topics

HELD_BACK = table(
    "held_back", ["height"], height="bigint", hash="string", reason="string"
)
# Hashes whose btc_block row was built from documents. Conflicts resolve to the minimum row, regardless of load order.
LOADED_HASHES = table("loaded_hashes", ["hash"], hash="string")

_TXID_ROUND_KEY = ["txid", "round_no"]


@dataclass(frozen=True)
class LoadBatch:
    """The load status and available documents for a set of heights.

    `heights` has each height's `hash`, its `status` ('no_hash', 'no_block', 'incomplete' or 'loaded')
    and, unless loaded, a `reason`. `blocks` has the block documents for the loaded heights, and
    `transactions` has their transaction documents, deduplicated per round. All three include `round_no`.
    """

    heights: DataFrame
    blocks: DataFrame
    transactions: DataFrame

    def rows(self) -> dict[TableSpec, DataFrame]:
        """Return the incoming rows for each ledger table. Assumes a single-round batch."""
        return build_ledger_rows(self.blocks, self.transactions)


def build_load_batch(
    requested_heights: DataFrame, raw_blocks: DataFrame, raw_transactions: DataFrame
) -> LoadBatch:
    """Look up the documents for the requested (height, hash) pairs, as a single round if `round_no` is absent.

    The large transaction documents are read once and prefiltered map-side, so few unreferenced ones
    are shuffled. Completeness is then checked on txids alone, and the few transactions referenced
    only by incomplete blocks are removed.
    """
    if "round_no" not in requested_heights.columns:
        requested_heights = requested_heights.withColumn("round_no", lit(1))
    matched_blocks = deduplicate_matching(
        raw_blocks.select("hash", "height", "time", "ntx", "tx"),
        requested_heights,
        "hash",
    )
    matched_blocks = stage(
        matched_blocks.join(
            requested_heights.select("hash", "round_no").distinct(), "hash"
        )
    )
    block_txids = explode_block_txids(matched_blocks, "round_no")
    candidates = sieve(raw_transactions.drop("vsize"), block_txids, "txid")
    documents = skew_join(
        candidates, block_txids.select(*_TXID_ROUND_KEY).distinct(), ["txid"]
    )
    documents = stage(documents.dropDuplicates(_TXID_ROUND_KEY))
    missing_txids = block_txids.join(documents, "txid", "left_anti")
    failures = [
        missing_txids.selectExpr("hash", "'missing_transactions' as fault"),
        matched_blocks.filter("tx is null").selectExpr(
            "hash", "'no_transaction_list' as fault"
        ),
    ]
    incomplete_hashes = stage(union_by_name(failures).distinct())
    complete_blocks = matched_blocks.join(incomplete_hashes, "hash", "left_anti")
    incomplete_blocks = matched_blocks.join(incomplete_hashes, "hash", "left_semi")
    incomplete_block_txids = (
        explode_block_txids(incomplete_blocks, "round_no")
        .select(*_TXID_ROUND_KEY)
        .distinct()
    )
    shared_txids = (
        present_in(
            explode_block_txids(complete_blocks, "round_no"),
            incomplete_block_txids,
            _TXID_ROUND_KEY,
        )
        .select(*_TXID_ROUND_KEY)
        .distinct()
    )
    excluded_txids = stage(
        incomplete_block_txids.join(shared_txids, _TXID_ROUND_KEY, "left_anti")
    )

    status = (
        when(col("hash").isNull(), "no_hash")
        .when(col("found").isNull(), "no_block")
        .when(col("fault").isNotNull(), "incomplete")
        .otherwise("loaded")
    )
    heights = (
        requested_heights.join(
            matched_blocks.selectExpr("hash", "round_no", "true as found"),
            ["hash", "round_no"],
            "left",
        )
        .join(incomplete_hashes, "hash", "left")
        .withColumn("status", status)
        .selectExpr(
            "height",
            "hash",
            "round_no",
            "status",
            "coalesce(fault, nullif(status, 'loaded')) as reason",
        )
    )
    return LoadBatch(
        heights,
        complete_blocks,
        documents.join(excluded_txids, _TXID_ROUND_KEY, "left_anti"),
    )


def store(
    delivery: LoadBatch,
    ledger: Ledger,
    label: str,
    topics: Topics | None = None,
    least_block_wins: bool = False,
) -> None:
    """Insert one round's rows into the ledger, leaving existing keys unchanged, and publish the changes.

    Corrupt documents can produce conflicting btc_block rows for one hash. With `least_block_wins`, a row that
    sorts lower replaces one from an earlier batch, so the result doesn't depend on batch boundaries.

    btc_block is the ingest's restart checkpoint, so it is written after the other tables, and heights
    are removed from `held_back` only after that. An interruption at any point therefore loses no data.
    """
    if topics is not None:
        label = outgoing(label)
    incoming = delivery.rows()
    # Materialize the result: resolving btc_block conflicts requires a join, and it is read several times.
    incoming[BTC_BLOCK] = stage(incoming[BTC_BLOCK])
    held_back = ledger[HELD_BACK]
    has_held_back = not held_back.is_blank()

    def insert(spec: TableSpec) -> None:
        insert_absent(ledger[spec], filter_valid_rows(incoming[spec]), label)

    run_concurrently(
        ledger.spark,
        [
            *(partial(insert, spec) for spec in incoming if spec is not BTC_BLOCK),
            partial(
                _record_rejected_rows,
                ledger,
                incoming[BTC_BLOCK],
                delivery.transactions,
                label,
            ),
            partial(
                upsert, held_back, delivery.heights.filter("status != 'loaded'"), label
            ),
        ],
    )
    if least_block_wins:
        upsert_min_rows(
            ledger[BTC_BLOCK],
            ledger[LOADED_HASHES],
            filter_valid_rows(incoming[BTC_BLOCK]),
            label,
        )
    else:
        insert(BTC_BLOCK)
    if has_held_back:
        loaded_heights = delivery.heights.filter("status = 'loaded'")
        held_back.commit(
            f"{label}.released",
            removed=held_back.read().join(loaded_heights, "height", "left_semi"),
        )
    if topics is not None:
        ledger.publish(topics)


def summarize_loaded_blocks(
    delivery: LoadBatch, stored_transactions: DataFrame | None = None
) -> DataFrame:
    """Return one row per loaded block, with metrics aggregated over its distinct transactions.

    `miner` and `rewards` come from its first coinbase. `inputs`, `outputs`, `nonstandard` and `moved`
    cover non-coinbase transactions. `new_transactions` counts transactions not in `stored_transactions`.
    """
    output_values = array_compact(col("vout.value"))
    nonstandard_outputs = F.filter(
        "vout", lambda output: first_address(output).isNull()
    )
    tx_metrics = delivery.transactions.select(
        *_TXID_ROUND_KEY,
        is_coinbase().alias("is_coinbase"),
        when(is_coinbase(), miner()).alias("miner"),
        rewards(),
        size("vin").alias("inputs"),
        size("vout").alias("outputs"),
        size(nonstandard_outputs).alias("nonstandard"),
        sum_amounts(output_values).alias("moved"),
    )
    if stored_transactions is None:
        tx_metrics = tx_metrics.withColumn("is_stored", lit(None))
    else:
        tx_metrics = tx_metrics.join(
            stored_transactions.selectExpr("txid", "true as is_stored"), "txid", "left"
        )

    block_columns = ["hash", "height", "time", "ntx", "round_no"]
    block_transactions = explode_block_txids(delivery.blocks, "round_no").join(
        tx_metrics, _TXID_ROUND_KEY
    )
    empty_blocks = delivery.blocks.filter(size("tx") == 0).select(*block_columns)
    is_transfer = ~col("is_coinbase")
    count_columns = ["inputs", "outputs", "nonstandard"]
    summary = (
        union_by_name([block_transactions, empty_blocks])
        .groupBy(*block_columns)
        .agg(
            count("txid").alias("transactions"),
            (count("txid") - count("is_stored")).alias("new_transactions"),
            F.min(when(~is_transfer, struct("position", "miner", "rewards"))).alias(
                "coinbase"
            ),
            *[
                F.sum(when(is_transfer, col(name)).otherwise(0)).alias(name)
                for name in count_columns
            ],
            total(when(is_transfer, col("moved"))).alias("moved"),
        )
    )
    payout = when(col("coinbase.miner").isNotNull(), col("coinbase"))
    return summary.withColumns(
        {"miner": payout["miner"], "rewards": payout["rewards"]}
    ).drop("coinbase")


def _record_rejected_rows(
    ledger: Ledger, offered_blocks: DataFrame, transactions: DataFrame, label: str
) -> None:
    # Find the documents with rejected rows in one pass, so only those are flattened a second time.
    invalid_transactions = stage(find_invalid_transactions(transactions))
    incoming = {
        BTC_BLOCK: offered_blocks,
        BTC_TX_META: build_transaction_rows(invalid_transactions),
        BTC_VIN: build_input_rows(invalid_transactions),
        BTC_VOUT: build_output_rows(invalid_transactions),
    }
    rejected_rows = union_by_name(
        as_rejected(df.filter("reason is not null"), spec)
        for spec, df in incoming.items()
    )
    upsert(ledger[REJECTED_ROWS], rejected_rows.distinct(), label)
