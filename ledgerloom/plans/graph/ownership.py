"""Address clustering by the common-input-ownership heuristic: co-spent addresses are assumed to share an owner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from ledgerloom.functions.documents import is_coinbase, miner, rewards
from ledgerloom.operators.chain import filter_confirmed
from ledgerloom.operators.graphs.merging import connected_components
from ledgerloom.operators.keyed import with_group_totals
from ledgerloom.operators.spends import (
    filter_addressed_outputs,
    explode_inputs,
    explode_outputs,
    resolve_inputs,
)
from ledgerloom.plans.mining.daily import (
    compute_daily_totals,
    compute_entity_concentration,
)
from ledgerloom.scratch import stage


def cluster_addresses(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return each output address with its cluster ID (the cluster's minimum address) and cluster size."""
    addressed_outputs = filter_addressed_outputs(outputs)
    return label_address_groups(
        addressed_outputs, _co_spend_components(inputs, addressed_outputs)
    ).toDF("addr", "cluster_id", "cluster_size")


def compute_owner_concentration(
    raw_transactions: DataFrame, block_index: DataFrame
) -> DataFrame:
    """Compute daily mining concentration with miner addresses grouped by inferred owner."""
    confirmed_txs = filter_confirmed(raw_transactions, block_index).select(
        "txid", "time", "vin", "vout"
    )
    confirmed_txs = stage(confirmed_txs.dropDuplicates(["txid"]))
    owners = _co_spend_components(
        explode_inputs(confirmed_txs),
        explode_outputs(confirmed_txs).filter("addr is not null"),
    )
    miner_rewards = (
        confirmed_txs.filter(is_coinbase()).select("time", miner(), rewards()).dropna()
    )
    totals = compute_daily_totals(miner_rewards).join(
        owners.withColumnRenamed("node", "miner"), "miner", "left"
    )
    return compute_entity_concentration(
        totals.withColumn("entity", coalesce("label", "miner"))
    ).drop("top_entity")


def label_address_groups(outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each output `addr` with its group's minimum address (`least`) and `size`.

    Unlabelled addresses form singleton groups.
    """
    addresses = (
        outputs.select("addr")
        .distinct()
        .join(labels.withColumnRenamed("node", "addr"), "addr", "left")
    )
    addresses = stage(addresses)
    grouped = with_group_totals(
        addresses.filter("label is not null"),
        ["label"],
        least=F.min("addr"),
        size=count("*"),
    )
    singletons = addresses.filter("label is null").selectExpr(
        "addr", "addr as least", "bigint(1) as size"
    )
    return grouped.select("addr", "least", "size").unionByName(singletons)


def _co_spend_components(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    return connected_components(
        resolve_inputs(inputs, outputs).selectExpr("txid as group", "addr as node")
    )
