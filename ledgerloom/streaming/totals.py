"""Streaming aggregations over the transaction and output topics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, inline, lit, when
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.arithmetic import total
from ledgerloom.functions.calendar import floor_to_hour
from ledgerloom.operators.keyed import deduplicate_by_key
from ledgerloom.operators.messages import RecordFormat, valid_records
from ledgerloom.operators.records import completeness_status
from ledgerloom.operators.spends import OUTPUT_KEY, filter_addressed_outputs
from ledgerloom.schemas import (
    AMOUNT_TYPE,
    BTC_BLOCK,
    BTC_TX_META,
    BTC_VOUT,
    TOTAL_TYPE,
    table,
)
from ledgerloom.scratch import stage
from ledgerloom.session import run_concurrently
from ledgerloom.sources.keyed_table import Changes, KeyedTable
from ledgerloom.sources.merging import keep_first, replace_groups, get_changed_groups
from ledgerloom.streaming.recall import KeyIndexedTopicJob
from ledgerloom.streaming.runner import RecordsByTable, StreamJob, start_foreach_batch

TRANSACTION_VOLUMES = table(
    "transaction_volumes",
    ["txid"],
    txid="string",
    window_start="bigint",
    outputs="bigint",
    moved=TOTAL_TYPE,
    largest=AMOUNT_TYPE,
)
HOURLY_VOLUME = table(
    "hourly_volume",
    ["window_start"],
    window_start="bigint",
    transactions="bigint",
    outputs="bigint",
    moved=TOTAL_TYPE,
    largest=AMOUNT_TYPE,
)
BLOCK_COMPLETENESS = table(
    "block_completeness",
    ["hash"],
    hash="string",
    height="bigint",
    ntx="int",
    received="bigint",
    status="string",
)
ADDRESS_TOTALS = table(
    "address_totals",
    ["addr"],
    addr="string",
    outputs="bigint",
    received=TOTAL_TYPE,
    new_outputs="bigint",
    new_received=TOTAL_TYPE,
)
# Append-only changelog: an address has one row for every commit that changed its totals.
ADDRESS_DELTAS = ADDRESS_TOTALS.extended("address_deltas")
STORED_OUTPUTS = table("stored_outputs", OUTPUT_KEY, txid="string", vout_n="int")
HEAVY_ADDRESSES = table(
    "heavy_addresses", ["addr"], addr="string", estimate="bigint", total="bigint"
)


class HourlyVolume(KeyIndexedTopicJob):
    """Aggregates value transferred per clock hour. Outputs are buffered indefinitely until their transaction time is known."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark, folder, [RecordFormat(BTC_VOUT), RecordFormat(BTC_TX_META)]
        )
        self.outputs = self.first_records(BTC_VOUT)
        self.transactions = self.first_records(BTC_TX_META)
        self.volumes = self.table(TRANSACTION_VOLUMES)
        self.hours = self.table(HOURLY_VOLUME)

    def subject(self) -> Column:
        return col("txid")

    def apply(self, records: RecordsByTable, label: str) -> None:
        output_changes, tx_changes = run_concurrently(
            self.spark,
            [
                partial(
                    keep_first, self.recalled(self.outputs), records[BTC_VOUT], label
                ),
                partial(
                    keep_first,
                    self.recalled(self.transactions),
                    records[BTC_TX_META],
                    label,
                ),
            ],
        )
        if not (output_changes or tx_changes):
            return
        if volume_changes := self._match(output_changes, tx_changes, label):
            hours, volumes = get_changed_groups(
                self.volumes, volume_changes, ["window_start"]
            )
            hourly_totals = volumes.groupBy("window_start").agg(
                count("*").alias("transactions"),
                F.sum("outputs").alias("outputs"),
                total("moved").alias("moved"),
                F.max("largest").alias("largest"),
            )
            replace_groups(self.hours, hours, hourly_totals, label)

    def result(self) -> DataFrame:
        return self.hours.read()

    def _match(
        self, output_changes: Changes, tx_changes: Changes, label: str
    ) -> Changes:
        """Recompute the volume and hourly window of each transaction whose outputs or metadata changed."""
        txids = (
            output_changes.signed()
            .select("txid")
            .union(tx_changes.signed().select("txid"))
            .distinct()
        )
        outputs = output_changes.added
        transactions = tx_changes.added
        if not (output_changes.is_first and tx_changes.is_first):
            txids = stage(txids)
            outputs = self.recalled(self.outputs).lookup(txids, ["txid"])
            transactions = self.recalled(self.transactions).lookup(txids)
        tx_totals = outputs.groupBy("txid").agg(
            count("*").alias("outputs"),
            total("val").alias("moved"),
            F.max("val").alias("largest"),
        )
        volumes = tx_totals.join(transactions.select("txid", floor_to_hour()), "txid")
        return replace_groups(self.recalled(self.volumes), txids, volumes, label)


class BlockCompleteness(KeyIndexedTopicJob):
    """Compares the number of transactions received for each block with its declared transaction count."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark, folder, [RecordFormat(BTC_BLOCK), RecordFormat(BTC_TX_META)]
        )
        self.blocks = self.first_records(BTC_BLOCK)
        self.transactions = self.first_records(BTC_TX_META)
        self.statuses = self.table(BLOCK_COMPLETENESS)

    def subject(self) -> Column:
        return coalesce("txid", "hash")

    def apply(self, records: RecordsByTable, label: str) -> None:
        block_changes, tx_changes = run_concurrently(
            self.spark,
            [
                partial(
                    keep_first, self.recalled(self.blocks), records[BTC_BLOCK], label
                ),
                partial(
                    keep_first,
                    self.recalled(self.transactions),
                    records[BTC_TX_META],
                    label,
                ),
            ],
        )
        if not (block_changes or tx_changes):
            return
        signed_counts = tx_changes.signed().selectExpr("blockhash as hash", "sign")
        signed_counts = signed_counts.union(
            block_changes.added.selectExpr("hash", "0 as sign")
        )
        deltas = stage(signed_counts.groupBy("hash").agg(F.sum("sign").alias("delta")))
        status = (
            when(col("height").isNull(), "no_block")
            .when(col("received") == 0, "no_transactions")
            .otherwise(completeness_status("received"))
        )
        updated_statuses = (
            deltas.join(
                self.statuses.lookup(deltas).select("hash", "received"), "hash", "left"
            )
            .join(self.blocks.lookup(deltas), "hash", "left")
            .withColumn("received", coalesce("received", lit(0)) + col("delta"))
            .filter("received > 0 or height is not null")
            .withColumn("status", status)
        )
        replace_groups(self.statuses, deltas.select("hash"), updated_statuses, label)

    def result(self) -> DataFrame:
        return self.statuses.read()


class AddressTotals(KeyIndexedTopicJob):
    """Maintains the total received per address, from an initial snapshot of stored outputs plus new streamed ones.

    One query converts messages into per-address deltas. A second sums them in the state store and
    upserts the affected rows, which avoids lookups against the full address table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stored_outputs: DataFrame
    ) -> None:
        super().__init__(spark, folder, [RecordFormat(BTC_VOUT)])
        self.stored_outputs = self.table(STORED_OUTPUTS)
        self.new_outputs = self.first_records(BTC_VOUT)
        self.deltas = self.table(ADDRESS_DELTAS)
        self.totals = self.table(ADDRESS_TOTALS)
        self._summing: StreamingQuery | None = None
        initial_totals = self._sums(stored_outputs.withColumn("sign", lit(1)))
        self.deltas.seed(
            initial_totals.selectExpr("*", "0 as new_outputs", "0 as new_received")
        )
        self.stored_outputs.seed(stored_outputs)
        self.note_stored(self.stored_outputs.read().select(self.subject()))

    def subject(self) -> Column:
        return col("txid")

    def apply(self, records: RecordsByTable, label: str) -> None:
        outputs = records[BTC_VOUT]
        if self.touches_stored:
            deduplicated = stage(
                deduplicate_by_key(outputs, OUTPUT_KEY, ["message_id"])
            )
            outputs = deduplicated.join(
                self.stored_outputs.lookup(deduplicated), OUTPUT_KEY, "left_anti"
            )
        if changes := keep_first(self.recalled(self.new_outputs), outputs, label):
            deltas = self._sums(changes.signed()).selectExpr(
                "*", "outputs as new_outputs", "received as new_received"
            )
            self.deltas.commit(label, added=deltas)

    def finish(self, messages: DataFrame, label: str) -> None:
        if self._summing is not None and (error := self._summing.exception()):
            raise error

    def start(self, stream: DataFrame, live: bool = True) -> StreamingQuery:
        """Run the two queries concurrently if `live`, with the first as the handle for both, or otherwise sequentially."""
        self._summing = self._start_summing(live) if live else None
        ingest_query = super().start(stream, live)
        if live:
            return ingest_query
        ingest_query.awaitTermination()
        return self._start_summing(live)

    def result(self) -> DataFrame:
        return self.totals.read()

    def _start_summing(self, live: bool) -> StreamingQuery:
        agg_exprs = [
            F.sum(name).alias(name) for name in ADDRESS_TOTALS.columns if name != "addr"
        ]
        totals = self.deltas.additions().groupBy("addr").agg(*agg_exprs)
        return start_foreach_batch(
            totals,
            f"{self.folder}/sums_checkpoint",
            live,
            self._overwrite,
            mode="update",
        )

    def _overwrite(self, totals: DataFrame, label: str) -> None:
        totals = stage(totals)
        self.totals.commit(
            label,
            added=totals.filter("outputs != 0"),
            removed=None if self.totals.is_blank() else totals,
        )

    @staticmethod
    def _sums(signed_outputs: DataFrame) -> DataFrame:
        by_address = filter_addressed_outputs(signed_outputs).groupBy("addr")
        return by_address.agg(
            F.sum("sign").alias("outputs"),
            total(col("val") * col("sign")).alias("received"),
        )


class HeavyAddresses(StreamJob):
    """Tracks the most frequently paid addresses with a fixed-size frequent-items sketch in Spark's state store.

    For N messages, a 10,000-item sketch has an error below 0.00035 N for any address. The job
    reports estimates of at least 0.0015 N, which includes every address with a true count above
    0.002 N and none below 0.001 N. Fewer than 1,000 addresses can reach this threshold.
    """

    SKETCH_ITEMS = 10_000
    CANDIDATES = 1_000
    REPORTED_SHARE = 0.0015

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = KeyedTable(spark, folder, HEAVY_ADDRESSES)

    def start(self, stream: DataFrame, live: bool = True) -> StreamingQuery:
        payments = filter_addressed_outputs(
            valid_records(stream, [RecordFormat(BTC_VOUT, ["addr"])])
        )
        top_k = expr(f"approx_top_k(addr, {self.CANDIDATES}, {self.SKETCH_ITEMS})")
        summary = payments.agg(top_k.alias("frequent"), count("*").alias("total"))
        return start_foreach_batch(
            summary, f"{self.folder}/checkpoint", live, self._store, mode="complete"
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _store(self, summary: DataFrame, label: str) -> None:
        # Materialize the batch so the state store advances even when a replayed batch has nothing to commit.
        estimates = stage(summary).select(
            inline("frequent").alias("addr", "estimate"), "total"
        )
        self.table.replace(
            label,
            estimates.filter(col("estimate") >= col("total") * self.REPORTED_SHARE),
        )
