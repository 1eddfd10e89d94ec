"""Ledger reports by address and owner. Spent rewards are not stored, so these totals are not balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit, when

from ledgerloom.functions.arithmetic import total
from ledgerloom.functions.calendar import utc_day
from ledgerloom.operators.keyed import union_by_name
from ledgerloom.operators.ordered import (
    row_number,
    running_sum,
    with_running_aggregates,
)
from ledgerloom.operators.owners import get_address_owners
from ledgerloom.operators.spends import (
    filter_addressed_outputs,
    mark_spent,
    resolve_inputs,
)
from ledgerloom.schemas import TOTAL_TYPE

UNKNOWN_OWNER = "unknown"


def summarize_addresses(
    blocks: DataFrame, transactions: DataFrame, inputs: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Return each address's mined, received and spent totals, with its first and last receipt times."""
    received = mark_spent(filter_addressed_outputs(outputs), inputs).join(
        transactions, "txid", "left"
    )
    mined = filter_addressed_outputs(
        blocks.selectExpr("miner as addr", "rewards", "time")
    )
    return (
        union_by_name([received.select("addr", "val", "is_spent", "time"), mined])
        .groupBy("addr")
        .agg(
            count("rewards").alias("blocks_mined"),
            total("rewards").alias("mined"),
            count("val").alias("outputs"),
            total("val").alias("received"),
            total(when(col("is_spent"), col("val"))).alias("spent"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def build_address_statements(
    transactions: DataFrame, inputs: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Return each address's transfers, numbered chronologically, with a running net total."""
    credits = filter_addressed_outputs(outputs).selectExpr(
        "addr", "txid", "val as received"
    )
    debits = resolve_inputs(inputs, filter_addressed_outputs(outputs)).selectExpr(
        "addr", "txid", "val as sent"
    )
    entries = union_by_name([credits, debits]).groupBy("addr", "txid")
    entries = entries.agg(
        total("received").alias("received"), total("sent").alias("sent")
    )
    statements = with_running_aggregates(
        entries.join(transactions.select("txid", "time"), "txid", "left"),
        ["addr"],
        [asc_nulls_last("time"), "txid"],
        entry_no=row_number(),
        running_net=running_sum((col("received") - col("sent")).cast(TOTAL_TYPE)),
    )
    return statements.select(
        "addr",
        "txid",
        "time",
        "entry_no",
        "received",
        "sent",
        col("running_net").cast(TOTAL_TYPE),
    )


def compute_owner_flows(
    transactions: DataFrame,
    inputs: DataFrame,
    outputs: DataFrame,
    known_addresses: DataFrame,
) -> DataFrame:
    """Compute daily value flows between owners. A transaction's sender is the known input owner that sorts first."""
    address_owners = get_address_owners(known_addresses).dropna()
    senders = (
        resolve_inputs(inputs, outputs.join(address_owners, "addr"))
        .groupBy("txid")
        .agg(F.min("owner").alias("from_owner"))
    )
    payments = (
        outputs.join(address_owners, "addr", "left")
        .groupBy("txid", coalesce("owner", lit(UNKNOWN_OWNER)).alias("to_owner"))
        .agg(count("*").alias("outputs"), total("val").alias("moved"))
    )
    txs_with_sender = (
        transactions.select("txid", utc_day())
        .join(senders, "txid", "left")
        .fillna({"from_owner": UNKNOWN_OWNER})
    )
    flows = payments.join(txs_with_sender, "txid").groupBy(
        "day", "from_owner", "to_owner"
    )
    return flows.agg(
        count("*").alias("transactions"),
        F.sum("outputs").alias("outputs"),
        total("moved").alias("moved"),
    )
