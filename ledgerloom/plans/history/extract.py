"""On-demand extraction and downsampling of historical data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, min_by, struct

from ledgerloom.functions.arithmetic import total
from ledgerloom.schemas import (
    BTC_VIN,
    BTC_VOUT,
    MONITOR_DATA,
    WIDE_INTEGER_TYPE,
    get_ledger_table,
)
from ledgerloom.scratch import stage
from ledgerloom.sources.dataset import Dataset


def extract(
    data: Dataset,
    table: str,
    start: int,
    end: int,
    columns: Sequence[str] | None = None,
    predicate: Column | str | None = None,
) -> DataFrame:
    """Return rows from a ledger table or monitor_data that satisfy start <= time < end and the predicate.

    Inputs and outputs use their transaction's time and are excluded if it is missing. An unknown table
    or column raises an error. The predicate is evaluated as Spark SQL and must come from a trusted caller.
    """
    spec = MONITOR_DATA if table == MONITOR_DATA.name else get_ledger_table(table)
    df = data.read(spec)
    if spec in (BTC_VIN, BTC_VOUT):
        df = df.join(data.transactions, "txid").select(*spec.columns, "time")
    if unknown_columns := [
        column for column in columns or () if column not in df.columns
    ]:
        raise ValueError(
            f"{table} has no column {unknown_columns[0]!r}; it has {df.columns}"
        )
    df = df.filter((col("time") >= start) & (col("time") < end))
    if predicate is not None:
        df = df.filter(predicate)
    return df.select(*(columns or df.columns))


def downsample_output_values(
    transactions: DataFrame, outputs: DataFrame, num_buckets: int = 1000
) -> DataFrame:
    """Downsample output values into equal-width time buckets, each with its first, last, min, max and total value."""
    output_stats = outputs.groupBy("txid").agg(
        count("*").alias("outputs"),
        min_by("val", "vout_n").alias("first_val"),
        max_by("val", "vout_n").alias("last_val"),
        F.min("val").alias("min_val"),
        F.max("val").alias("max_val"),
        total("val").alias("total_val"),
    )
    series = stage(output_stats.join(transactions.select("txid", "time"), "txid"))
    min_time, max_time = (
        time or 0 for time in series.agg(F.min("time"), F.max("time")).first()
    )
    bucket = expr(
        f"int({num_buckets} * (cast(time as {WIDE_INTEGER_TYPE}) - ({min_time})) div {max_time - min_time + 1})"
    )
    buckets = series.groupBy(bucket.alias("bucket")).agg(
        F.sum("outputs").alias("outputs"),
        F.min(struct("time", "txid", "first_val")).alias("opening"),
        F.max(struct("time", "txid", "last_val")).alias("closing"),
        F.min("min_val").alias("min_val"),
        F.max("max_val").alias("max_val"),
        total("total_val").alias("total_val"),
    )
    return buckets.selectExpr(
        "bucket",
        "outputs",
        "opening.time as first_time",
        "closing.time as last_time",
        "opening.first_val",
        "closing.last_val",
        "min_val",
        "max_val",
        "total_val",
    )
