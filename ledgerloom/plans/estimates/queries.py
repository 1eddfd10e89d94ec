"""Approximate queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.estimates import daily
from ledgerloom.sources.dataset import Dataset


def approx_active_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative active address counts."""
    data = Dataset(spark, folder)
    return daily.estimate_active_addresses(data.transactions, data.inputs, data.outputs)


def approx_output_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate seven percentiles of output value for each day."""
    data = Dataset(spark, folder)
    return daily.estimate_output_quantiles(data.transactions, data.outputs)


def approx_receipt_gini(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily Gini index of value received across all addresses."""
    data = Dataset(spark, folder)
    return daily.estimate_receipt_gini(data.transactions, data.outputs)
