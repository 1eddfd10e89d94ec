"""Streaming alerts. Each job keeps one current row per alert and retracts it if later messages invalidate it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from ledgerloom.functions.arithmetic import total
from ledgerloom.operators.concentration import find_majority_holders
from ledgerloom.operators.keyed import union_by_name, with_group_totals
from ledgerloom.operators.messages import RecordFormat
from ledgerloom.operators.owners import THEFT, get_address_owners, with_entity
from ledgerloom.operators.spends import (
    OUTPUT_KEY,
    SPENT_OUTPUT_KEY,
    as_spent_outputs,
    get_referenced_outputs,
)
from ledgerloom.schemas import AMOUNT_TYPE, BTC_BLOCK, BTC_VIN, BTC_VOUT, table
from ledgerloom.scratch import stage
from ledgerloom.session import run_concurrently
from ledgerloom.sources.keyed_table import Changes
from ledgerloom.sources.merging import (
    keep_first,
    replace_groups,
    get_changed_groups,
    upsert,
)
from ledgerloom.streaming.monitor import MinerTotals
from ledgerloom.streaming.recall import KeyIndexedTopicJob
from ledgerloom.streaming.runner import RecordsByTable, TopicJob

MAJORITY_ALERTS = table(
    "majority_alerts",
    ["window_start", "entity"],
    window_start="bigint",
    entity="string",
    share="double",
    entity_blocks="bigint",
    all_blocks="bigint",
)
BLOCK_OBSERVATIONS = table(
    "sightings",
    ["height", "hash", "miner"],
    height="bigint",
    hash="string",
    miner="string",
    timestamp="timestamp",
)
FORK_ALERTS = table(
    "fork_alerts",
    ["height"],
    height="bigint",
    hashes="array<string>",
    miners="array<string>",
    first_seen="timestamp",
    detected_at="timestamp",
)
LIVE_INPUTS = BTC_VIN.extended("live_inputs")
STORED_INPUTS = BTC_VIN.extended("stored_inputs")
DOUBLE_SPEND_ALERTS = table(
    "double_spend_alerts",
    SPENT_OUTPUT_KEY,
    vin_txid="string",
    vin_n="int",
    spenders="array<string>",
    stored_spenders="bigint",
)
WATCHED_PAYMENTS = table(
    "watched_payments",
    OUTPUT_KEY,
    txid="string",
    vout_n="int",
    addr="string",
    val=AMOUNT_TYPE,
    owner="string",
    spent_by="array<string>",
)


class MajorityAlerts(MinerTotals):
    """Alerts while a single pool or address has over 51% of the rewards in an hourly tumbling window."""

    def __init__(
        self, spark: SparkSession, folder: str, known_addresses: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.known_addresses = known_addresses
        self.alerts = self.table(MAJORITY_ALERTS)

    def totals_changed(self, changes: Changes, label: str) -> None:
        windows_df, totals_df = get_changed_groups(
            self.totals, changes, ["window_start"]
        )
        entity_totals = with_entity(totals_df, self.known_addresses).groupBy(
            "window_start", "entity"
        )
        entity_totals = entity_totals.agg(
            total("total_rewards").alias("total_rewards"),
            F.sum("blocks").alias("blocks"),
        )
        alerts_df = find_majority_holders(
            entity_totals, ["window_start"]
        ).withColumnRenamed("blocks", "entity_blocks")
        replace_groups(self.alerts, windows_df, alerts_df, label)

    def result(self) -> DataFrame:
        return self.alerts.read()


class ForkAlerts(TopicJob):
    """Alerts when a second block appears at the same height, no matter how late it arrives."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark, folder, [RecordFormat(BTC_BLOCK, BLOCK_OBSERVATIONS.key)]
        )
        self.sightings = self.table(BLOCK_OBSERVATIONS)
        self.alerts = self.table(FORK_ALERTS)

    def apply(self, records: RecordsByTable, label: str) -> None:
        changes = keep_first(
            self.sightings, records[BTC_BLOCK], label, order=["timestamp"]
        )
        if not changes:
            return
        _, observations_df = get_changed_groups(self.sightings, changes, ["height"])
        forks_df = with_group_totals(
            observations_df, ["height"], is_fork=F.min("hash") < F.max("hash")
        ).filter("is_fork")
        competing_blocks_df = forks_df.groupBy("height", "hash").agg(
            F.min("timestamp").alias("arrival"), collect_list("miner").alias("miners")
        )
        sort_key = struct("arrival", "hash")
        alerts = with_group_totals(
            stage(competing_blocks_df), ["height"], first=F.min(sort_key)
        ).groupBy("height")
        alerts = alerts.agg(
            sort_array(collect_list("hash")).alias("hashes"),
            sort_array(array_distinct(flatten(collect_list("miners")))).alias("miners"),
            F.min("arrival").alias("first_seen"),
            F.min(when(sort_key > col("first"), col("arrival"))).alias("detected_at"),
        )
        upsert(self.alerts, alerts, label)

    def result(self) -> DataFrame:
        return self.alerts.read()


class DoubleSpendAlerts(KeyIndexedTopicJob):
    """Alerts when an incoming input references an output that another live or stored transaction also spends.

    The stored inputs are a snapshot taken when the job was first created.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stored_inputs_df: DataFrame
    ) -> None:
        super().__init__(spark, folder, [RecordFormat(BTC_VIN)])
        self.stored_inputs = self.table(STORED_INPUTS)
        self.live_inputs = self.table(LIVE_INPUTS)
        self.alerts = self.table(DOUBLE_SPEND_ALERTS)
        self.stored_inputs.seed(stored_inputs_df)
        self.note_stored(
            self.stored_inputs.read().select(self.subject().alias("output"))
        )

    def subject(self) -> Column:
        return struct(*SPENT_OUTPUT_KEY)

    def apply(self, records: RecordsByTable, label: str) -> None:
        live_inputs = self.recalled(self.live_inputs)
        changes = upsert(
            live_inputs, records[BTC_VIN].select(*BTC_VIN.columns).distinct(), label
        )
        if not changes:
            return
        spent_keys_df = stage(changes.added.select(*SPENT_OUTPUT_KEY).distinct())
        stored_df = self.recalled(self.stored_inputs, stored_version=1).lookup(
            spent_keys_df, SPENT_OUTPUT_KEY
        )
        inputs_df = union_by_name(
            [
                live_inputs.lookup(spent_keys_df, SPENT_OUTPUT_KEY),
                stored_df.withColumn("stored", lit(True)),
            ]
        )
        spenders_df = inputs_df.groupBy(*BTC_VIN.key).agg(
            F.max("stored").alias("stored")
        )
        outputs_df = spenders_df.groupBy(*SPENT_OUTPUT_KEY).agg(
            sort_array(collect_list("txid")).alias("spenders"),
            count("stored").alias("stored_spenders"),
        )
        upsert(
            self.recalled(self.alerts), outputs_df.filter(size("spenders") > 1), label
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class Watchlist(KeyIndexedTopicJob):
    """Reports each payment to a watched address and the transactions that spend it, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        known_addresses: DataFrame,
        category: str = THEFT,
    ) -> None:
        super().__init__(spark, folder, [RecordFormat(BTC_VOUT), RecordFormat(BTC_VIN)])
        self.watched = get_address_owners(known_addresses, category)
        self.outputs = self.first_records(BTC_VOUT)
        self.inputs = self.table(LIVE_INPUTS)
        self.payments = self.table(WATCHED_PAYMENTS)

    def subject(self) -> Column:
        return struct(
            *[
                coalesce(spent_col, output_col)
                for spent_col, output_col in zip(SPENT_OUTPUT_KEY, OUTPUT_KEY)
            ]
        )

    def apply(self, records: RecordsByTable, label: str) -> None:
        spends_df = records[BTC_VIN].select(*BTC_VIN.columns).distinct()
        output_changes, input_changes = run_concurrently(
            self.spark,
            [
                partial(
                    keep_first, self.recalled(self.outputs), records[BTC_VOUT], label
                ),
                partial(upsert, self.recalled(self.inputs), spends_df, label),
            ],
        )
        if not (output_changes or input_changes):
            return
        # Upsert a row for each new watched payment and each existing payment referenced by a new input.
        newly_spent_df = (
            self.recalled(self.payments)
            .lookup(stage(get_referenced_outputs(input_changes.added)))
            .drop("spent_by")
        )
        still_valid_df = newly_spent_df.join(
            output_changes.removed, OUTPUT_KEY, "left_anti"
        )
        upserts_df = stage(
            output_changes.added.join(self.watched, "addr")
            .select(*still_valid_df.columns)
            .unionByName(still_valid_df)
        )
        affected_keys_df = (
            upserts_df.select(*OUTPUT_KEY)
            .union(output_changes.removed.select(*OUTPUT_KEY))
            .distinct()
        )
        replace_groups(
            self.recalled(self.payments),
            affected_keys_df,
            self._with_spenders(upserts_df),
            label,
        )

    def result(self) -> DataFrame:
        return self.payments.read()

    def _with_spenders(self, payments_df: DataFrame) -> DataFrame:
        spends_by_output = (
            self.recalled(self.inputs)
            .lookup(as_spent_outputs(payments_df), SPENT_OUTPUT_KEY)
            .groupBy(*SPENT_OUTPUT_KEY)
        )
        spenders_df = spends_by_output.agg(sort_array(collect_list("txid"))).toDF(
            *OUTPUT_KEY, "spent_by"
        )
        return payments_df.join(spenders_df, OUTPUT_KEY, "left").withColumn(
            "spent_by", coalesce("spent_by", array())
        )
