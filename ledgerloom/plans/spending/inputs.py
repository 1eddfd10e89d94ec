"""Join stored inputs to the outputs they spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, when

from ledgerloom.functions.calendar import SECONDS_PER_DAY
from ledgerloom.operators.keyed import with_group_totals
from ledgerloom.operators.ordered import row_number, with_running_aggregates
from ledgerloom.operators.spends import SPENT_OUTPUT_KEY, resolve_inputs


def resolve_inputs_with_age(
    transactions: DataFrame, inputs: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Return each input with the address, value and age of the output it spends, where available."""
    joined = (
        resolve_inputs(inputs, outputs, "left")
        .join(
            transactions.selectExpr("txid as vin_txid", "time as created"),
            "vin_txid",
            "left",
        )
        .join(transactions.selectExpr("txid", "time as spent"), "txid", "left")
    )
    status = (
        when(col("addr").isNotNull(), "resolved")
        .when(col("created").isNotNull(), "no_output")
        .otherwise("unknown")
    )
    age = col("spent") - col("created")
    return joined.select(
        "txid",
        *SPENT_OUTPUT_KEY,
        status.alias("status"),
        "addr",
        "val",
        age.alias("age_seconds"),
        (col("val").cast("double") * age / SECONDS_PER_DAY).alias("coin_days"),
    )


def contested(
    blocks: DataFrame, transactions: DataFrame, inputs: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Find double spends: inputs that spend the same output, ranked by time, each with its block and miner."""
    conflicts = with_group_totals(inputs, SPENT_OUTPUT_KEY, spenders=count("*")).filter(
        "spenders > 1"
    )
    order_by = [asc_nulls_last("time"), "txid"]
    ranked = with_running_aggregates(
        conflicts.join(transactions, "txid", "left"),
        SPENT_OUTPUT_KEY,
        order_by,
        spend_no=row_number(),
    )
    block_miners = blocks.selectExpr("hash as blockhash", "height", "miner")
    return (
        resolve_inputs(ranked, outputs, "left")
        .join(block_miners, "blockhash", "left")
        .select(
            *SPENT_OUTPUT_KEY,
            "txid",
            "spenders",
            "spend_no",
            "val",
            "blockhash",
            "time",
            "height",
            "miner",
        )
    )
