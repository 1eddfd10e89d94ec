"""Spending analysis on the node's raw transactions, which, unlike the ledger, include coinbase outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    count,
    explode_outer,
    get,
    size,
    when,
)

from ledgerloom.functions.arithmetic import sum_amounts, share, total, units
from ledgerloom.functions.documents import (
    address_or_nonstandard,
    is_coinbase,
    miner,
    rewards,
)
from ledgerloom.operators.chain import filter_confirmed
from ledgerloom.operators.keyed import skew_join, deduplicate_by_key, union_by_name
from ledgerloom.operators.spends import (
    OUTPUT_KEY,
    SPENT_OUTPUT_KEY,
    as_spent_outputs,
    explode_inputs,
    explode_outputs,
)
from ledgerloom.schemas import TOTAL_TYPE


def compute_fees(
    raw_transactions: DataFrame, block_index: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Compute each confirmed non-coinbase's fee and fee rate (units per byte); null if any input is unresolved.

    Input amounts are looked up in the referenced raw transaction, falling back to the ledger.
    """
    all_outputs = union_by_name(
        [
            explode_outputs(raw_transactions),
            outputs.withColumnRenamed("val", "stored_val"),
        ]
    )
    amounts = all_outputs.groupBy(*OUTPUT_KEY).agg(
        coalesce(F.max("val"), F.max("stored_val")).alias("amount")
    )

    transfers = raw_transactions.filter(~is_coinbase()).select(
        "txid",
        "blockhash",
        "vin",
        "vsize",
        sum_amounts(col("vout.value")).alias("output_value"),
    )
    transfers = (
        filter_confirmed(transfers, block_index)
        .dropDuplicates(["txid"])
        .withColumn("inputs", size("vin"))
    )
    tx_columns = ["txid", "inputs", "vsize", "output_value"]
    tx_inputs = transfers.select(*tx_columns, explode_outer("vin").alias("entry"))
    tx_inputs = tx_inputs.selectExpr(
        *tx_columns, "entry.txid as vin_txid", "entry.vout as vin_n"
    )

    resolved_count = count("amount")
    tx_totals = skew_join(
        tx_inputs, as_spent_outputs(amounts), SPENT_OUTPUT_KEY, "left"
    ).groupBy(*tx_columns)
    tx_totals = tx_totals.agg(
        (col("inputs") - resolved_count).alias("unresolved"),
        when(resolved_count == count("*"), total("amount")).alias("input_value"),
    )
    fee = (col("input_value") - col("output_value")).cast(TOTAL_TYPE)
    return tx_totals.select(
        "txid",
        col("inputs").cast("bigint"),
        "unresolved",
        "input_value",
        "output_value",
        fee.alias("fee"),
        when(col("vsize") > 0, share(units(fee), "vsize")).alias("fee_rate"),
    )


def find_reward_spends(
    raw_transactions: DataFrame, block_index: DataFrame
) -> DataFrame:
    """Return each confirmed mining reward with its first spend and the recipient of that spend's largest output."""
    values = col("vout.value")
    largest_output = get(
        "vout", (array_position(values, array_max(values)) - 1).cast("int")
    )
    timestamped = raw_transactions.filter("time is not null").withColumn(
        "paid_to",
        when(array_max(values).isNotNull(), address_or_nonstandard(largest_output)),
    )

    coinbases = timestamped.filter(is_coinbase()).select(
        "txid", "blockhash", "time", miner(), rewards()
    )
    coinbases = (
        filter_confirmed(coinbases.filter("miner is not null"), block_index)
        .drop("blockhash")
        .dropDuplicates(["txid"])
    )
    spends = filter_confirmed(
        explode_inputs(timestamped, "blockhash", "time", "paid_to").filter("vin_n = 0"),
        block_index,
    )
    spends = spends.selectExpr(
        "vin_txid as txid", "time as spent_at", "txid as spent_by", "paid_to"
    )
    return coinbases.join(
        deduplicate_by_key(spends, ["txid"], ["spent_at", "spent_by"]), "txid", "left"
    ).selectExpr(
        "txid",
        "time",
        "miner",
        "rewards",
        "spent_by",
        "spent_at - time as wait_seconds",
        "paid_to",
    )
