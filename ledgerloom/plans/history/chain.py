"""Ledger aggregations by transaction, block and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from ledgerloom.functions.arithmetic import amount_or_zero, total
from ledgerloom.functions.calendar import utc_day
from ledgerloom.operators.keyed import union_by_name
from ledgerloom.operators.ordered import mark_median_values, top_n_per_group
from ledgerloom.operators.records import completeness_status
from ledgerloom.operators.spends import resolve_inputs
from ledgerloom.schemas import NONSTANDARD

TARGET_INTERVAL_SECONDS = 600


def build_transaction_details(
    blocks: DataFrame, transactions: DataFrame, inputs: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Build one nested record per transaction, with its block height and all of its inputs and outputs.

    The result requires complete arrays, so each transaction's entries are collected in a single task.
    Their size is bounded because the source document already had to fit in one row.
    """

    def collect_by_txid(df: DataFrame, name: str, *fields: str) -> DataFrame:
        return df.groupBy("txid").agg(
            sort_array(collect_list(struct(*fields))).alias(name)
        )

    records = (
        transactions.join(
            blocks.selectExpr("hash as blockhash", "height"), "blockhash", "left"
        )
        .join(
            collect_by_txid(
                resolve_inputs(inputs, outputs, "left"),
                "inputs",
                "vin_txid",
                "vin_n",
                "addr",
                "val",
            ),
            "txid",
            "left",
        )
        .join(
            collect_by_txid(outputs, "outputs", "vout_n", "addr", "val"), "txid", "left"
        )
    )
    array_columns = [
        coalesce(name, array()).alias(name) for name in ("inputs", "outputs")
    ]
    return records.select("txid", "blockhash", "time", "height", *array_columns)


def get_largest_transactions_per_day(
    transactions: DataFrame, outputs: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's `top_n` transactions by total output value, each with its largest output."""
    output_stats = outputs.groupBy("txid").agg(
        total("val").alias("moved"),
        F.count("*").alias("outputs"),
        F.min(struct(-col("val"), "vout_n", "addr", "val")).alias("top"),
    )
    stats_with_day = output_stats.join(
        transactions.select("txid", "blockhash", utc_day()), "txid"
    )
    return top_n_per_group(
        stats_with_day, ["day"], [desc("moved"), "txid"], top_n
    ).selectExpr(
        "day",
        "place",
        "txid",
        "blockhash",
        "moved",
        "outputs",
        "top.addr as top_addr",
        "top.val as top_val",
    )


def summarize_blocks(
    blocks: DataFrame, transactions: DataFrame, inputs: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Aggregate each block's stored data and check completeness against its declared transaction count."""
    input_counts = inputs.groupBy("txid").agg(F.count("*").alias("inputs"))
    output_sums = outputs.groupBy("txid").agg(
        F.count("*").alias("outputs"), total("val").alias("moved")
    )
    block_totals = (
        transactions.join(input_counts, "txid", "left")
        .join(output_sums, "txid", "left")
        .groupBy(col("blockhash").alias("hash"))
        .agg(
            F.count("*").alias("transactions"),
            F.sum("inputs").alias("inputs"),
            F.sum("outputs").alias("outputs"),
            total("moved").alias("moved"),
        )
    )
    count_columns = ["transactions", "inputs", "outputs"]
    status = when(col("height").isNull(), "no_block_row").otherwise(
        completeness_status("transactions")
    )
    summary = blocks.join(block_totals, "hash", "full").fillna(0, count_columns)
    return summary.select(
        "hash",
        "height",
        "miner",
        "ntx",
        *count_columns,
        amount_or_zero("moved").alias("moved"),
        status.alias("status"),
    )


def compute_daily_activity(
    blocks: DataFrame, transactions: DataFrame, inputs: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Compute daily dashboard metrics by unioning partial aggregates from each table and summing by day."""
    tx_days = transactions.select("txid", utc_day())
    block_metrics = blocks.select(
        utc_day(), lit(1).alias("blocks"), col("rewards").alias("total_rewards")
    )
    input_counts = inputs.groupBy("txid").agg(F.count("*").alias("inputs"))
    tx_metrics = tx_days.join(input_counts, "txid", "left").select(
        "day", lit(1).alias("transactions"), "inputs"
    )
    output_metrics = outputs.join(tx_days, "txid").groupBy("addr", "day")
    output_metrics = output_metrics.agg(
        F.count("*").alias("outputs"), total("val").alias("moved")
    )
    is_address = col("addr") != NONSTANDARD
    # Each address has at most one row per day, so the window partition size is bounded by the number of days.
    is_first_seen = lag("day").over(Window.partitionBy("addr").orderBy("day")).isNull()
    output_metrics = output_metrics.withColumns(
        {
            "nonstandard_outputs": when(~is_address, col("outputs")),
            "paid_addresses": is_address.cast("int"),
            "new_addresses": (is_address & is_first_seen).cast("int"),
        }
    )

    def sum_counts(*names: str) -> list[Column]:
        return [coalesce(F.sum(name), lit(0)).alias(name) for name in names]

    return (
        union_by_name([block_metrics, tx_metrics, output_metrics])
        .groupBy("day")
        .agg(
            *sum_counts("blocks"),
            total("total_rewards").alias("total_rewards"),
            *sum_counts("transactions", "inputs", "outputs"),
            total("moved").alias("moved"),
            *sum_counts("nonstandard_outputs", "paid_addresses", "new_addresses"),
        )
    )


def compute_daily_block_intervals(blocks: DataFrame) -> DataFrame:
    """Compute daily statistics on the seconds between consecutive heights, using each height's earliest block time."""
    heights = blocks.groupBy("height").agg(F.min("time").alias("time"))
    parents = heights.selectExpr("height + 1 as height", "time as parent_time")
    seconds, count = col("seconds"), col("count")
    intervals = heights.join(parents, "height").withColumn(
        "seconds", col("time") - col("parent_time")
    )
    histogram = mark_median_values(
        intervals.groupBy(utc_day(), "seconds").count(), ["day"], "seconds", "count"
    )
    return histogram.groupBy("day").agg(
        F.sum(count).alias("intervals"),
        (F.sum(seconds * count) / F.sum(count)).alias("mean_seconds"),
        avg("middle").alias("median_seconds"),
        F.min(seconds).alias("min_seconds"),
        F.max(seconds).alias("max_seconds"),
        F.sum(when(seconds < 0, count).otherwise(0)).alias("backwards"),
        F.sum(when(seconds > TARGET_INTERVAL_SECONDS, count).otherwise(0)).alias(
            "over_ten_minutes"
        ),
    )
