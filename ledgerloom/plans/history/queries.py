"""History reports over a folder of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.history import addresses, chain, reorgs
from ledgerloom.plans.history.extract import downsample_output_values, extract
from ledgerloom.sources.dataset import Dataset


def history_query(
    spark: SparkSession,
    folder: str,
    table: str = "btc_vout",
    start: int = 1_546_473_600,
    end: int = 1_561_939_200,
    columns: Sequence[str] | None = ("txid", "vout_n", "addr", "val", "time"),
    predicate: str | None = "val >= 1 and addr != 'nonstandard'",
) -> DataFrame:
    """Query a table by time range. Defaults to payments of at least 1 BTC from 3 January to 30 June 2019."""
    return extract(Dataset(spark, folder), table, start, end, columns, predicate)


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample the output value time series to at most 1,000 chart points, preserving extremes and endpoints."""
    data = Dataset(spark, folder)
    return downsample_output_values(data.transactions, data.outputs)


def transaction_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored transaction as a nested record with its block, inputs and outputs."""
    data = Dataset(spark, folder)
    return chain.build_transaction_details(
        data.blocks, data.transactions, data.inputs, data.outputs
    )


def largest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten transactions by total output value, each with its largest output's recipient."""
    data = Dataset(spark, folder)
    return chain.get_largest_transactions_per_day(data.transactions, data.outputs)


def block_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the four ledger tables by block and flag incomplete blocks."""
    data = Dataset(spark, folder)
    return chain.summarize_blocks(
        data.blocks, data.transactions, data.inputs, data.outputs
    )


def daily_chain_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily totals for blocks, rewards, transactions, inputs, outputs, volume and receiving addresses."""
    data = Dataset(spark, folder)
    return chain.compute_daily_activity(
        data.blocks, data.transactions, data.inputs, data.outputs
    )


def block_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily block interval statistics, including how many intervals exceed the ten-minute target."""
    return chain.compute_daily_block_intervals(Dataset(spark, folder).blocks)


def address_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each address's mined, received and spent totals, with its first and last receipt times."""
    data = Dataset(spark, folder)
    return addresses.summarize_addresses(
        data.blocks, data.transactions, data.inputs, data.outputs
    )


def address_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each address's transfers, numbered chronologically, with a running net total."""
    data = Dataset(spark, folder)
    return addresses.build_address_statements(
        data.transactions, data.inputs, data.outputs
    )


def owner_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily value flows between known pools, exchanges and other owners."""
    data = Dataset(spark, folder)
    return addresses.compute_owner_flows(
        data.transactions, data.inputs, data.outputs, data.known_addresses
    )


def main_chain_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity intervals of the blocks at each height and the confirmations reverted by each reorg."""
    return reorgs.build_main_chain_history(Dataset(spark, folder).index_changes)
