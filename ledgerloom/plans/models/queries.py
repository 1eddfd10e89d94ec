"""Model-based reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.models.anomalies import score_hours
from ledgerloom.plans.models.attribution import attribute_pools
from ledgerloom.plans.models.forecast import forecast_shares
from ledgerloom.plans.models.segments import segment_addresses
from ledgerloom.sources.dataset import Dataset


def concentration_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each known pool's actual and forecast reward share for the last 20% of the hours."""
    dataset = Dataset(spark, folder)
    return forecast_shares(dataset.blocks, dataset.known_addresses)


def pool_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the mining pool for each coinbase, including those that pay an unknown address."""
    dataset = Dataset(spark, folder)
    return attribute_pools(dataset.raw_transactions, dataset.known_addresses)


def address_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster addresses into eight segments by output count, amount received and fraction of outputs spent."""
    dataset = Dataset(spark, folder)
    return segment_addresses(dataset.inputs, dataset.outputs)


def mining_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each mining hour's joint anomaly score over concentration, block rate, forks and empty blocks."""
    return score_hours(Dataset(spark, folder).blocks)
