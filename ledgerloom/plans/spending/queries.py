"""Spending reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.spending import ages, documents, inputs
from ledgerloom.plans.spending.unspent import UnspentOutputs, holder_inequality
from ledgerloom.scratch import allocate_job_folder
from ledgerloom.sources.dataset import Dataset


def resolved_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored input with the address, amount and coin age of the output it spends."""
    dataset = Dataset(spark, folder)
    return inputs.resolve_inputs_with_age(
        dataset.transactions, dataset.inputs, dataset.outputs
    )


def double_spends(spark: SparkSession, folder: str) -> DataFrame:
    """Find outputs spent by more than one stored transaction, with the block and miner of each spend."""
    dataset = Dataset(spark, folder)
    return inputs.contested(
        dataset.blocks, dataset.transactions, dataset.inputs, dataset.outputs
    )


def unspent_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored ledger's unspent outputs to a new table, merge the export into it, and return it."""
    dataset = Dataset(spark, folder)
    utxos = UnspentOutputs(
        allocate_job_folder(spark, "unspent"), dataset.inputs, dataset.outputs
    )
    utxos.merge(dataset.raw_transactions, dataset.block_index)
    return utxos.table.read()


def holder_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute concentration metrics for unspent transfer outputs across all addresses."""
    dataset = Dataset(spark, folder)
    return holder_inequality(dataset.inputs, dataset.outputs)


def transaction_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fee and fee rate of each confirmed transaction, where all its inputs can be resolved."""
    dataset = Dataset(spark, folder)
    return documents.compute_fees(
        dataset.raw_transactions, dataset.block_index, dataset.outputs
    )


def reward_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether, how soon and to which address each mining reward was spent."""
    dataset = Dataset(spark, folder)
    return documents.find_reward_spends(dataset.raw_transactions, dataset.block_index)


def coin_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily unspent value by coin age band."""
    dataset = Dataset(spark, folder)
    return ages.compute_unspent_by_age(
        dataset.transactions, dataset.inputs, dataset.outputs
    )
