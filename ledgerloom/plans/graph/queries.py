"""Graph reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.graph import depth, ownership, payments, tracing
from ledgerloom.sources.dataset import Dataset


def address_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster addresses by inferred owner, using connected components of the co-spend graph."""
    data = Dataset(spark, folder)
    return ownership.cluster_addresses(data.inputs, data.outputs)


def miner_entity_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily mining concentration, treating co-spent miner addresses as one entity."""
    data = Dataset(spark, folder)
    return ownership.compute_owner_concentration(
        data.raw_transactions, data.block_index
    )


def address_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each address's PageRank to identify hubs in the payment graph."""
    data = Dataset(spark, folder)
    return payments.compute_centrality(data.inputs, data.outputs)


def address_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of addresses that mostly pay one another, such as a pool and its members."""
    data = Dataset(spark, folder)
    return payments.detect_payment_communities(data.inputs, data.outputs)


def fund_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction reachable from outputs to theft addresses, with its minimum hop count."""
    data = Dataset(spark, folder)
    return tracing.reach(data.inputs, data.outputs, data.known_addresses)


def taint_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each output's value-weighted taint from theft addresses, propagated up to ten hops."""
    data = Dataset(spark, folder)
    return tracing.taint(data.inputs, data.outputs, data.known_addresses)


def stale_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each stale block back to its branch's fork point on the main chain."""
    data = Dataset(spark, folder)
    return depth.find_stale_branches(data.raw_blocks, data.block_index)


def in_block_spend_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each transaction's dependency depth within its block."""
    data = Dataset(spark, folder)
    return depth.compute_spend_depths(data.transactions, data.inputs)


def peel_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Find peel chains: three or more transactions that each pay out a smaller amount and forward the remainder."""
    data = Dataset(spark, folder)
    return tracing.find_peel_chains(data.inputs, data.outputs)
