"""Daily age distribution of unspent outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    unix_date,
)

from ledgerloom.functions.arithmetic import amount_or_zero, total
from ledgerloom.functions.calendar import utc_day
from ledgerloom.operators.keyed import union_by_name
from ledgerloom.operators.ordered import running_sum, with_running_aggregates
from ledgerloom.operators.spends import OUTPUT_KEY, SPENT_OUTPUT_KEY
from ledgerloom.scratch import stage

AGE_BANDS = (0, 1, 7, 30, 90, 180, 365)


def compute_unspent_by_age(
    transactions: DataFrame,
    inputs: DataFrame,
    outputs: DataFrame,
    bands: Sequence[int] = AGE_BANDS,
) -> DataFrame:
    """Compute the UTXO count (`outputs`) and value (`held`) per day with a transaction and age band (`min_age` days).

    To avoid exploding each output into one row per day, outputs are grouped into cohorts by creation and
    spend day. Each cohort emits deltas on entering and leaving a band, and their running sum gives the daily totals.
    """
    tx_days = transactions.select("txid", unix_date(utc_day()).alias("day"))
    spends = (
        inputs.join(tx_days, "txid")
        .groupBy(*SPENT_OUTPUT_KEY)
        .agg(F.min("day"))
        .toDF(*OUTPUT_KEY, "spent")
    )
    cohorts = (
        outputs.join(tx_days, "txid")
        .join(spends, OUTPUT_KEY, "left")
        .groupBy(col("day").alias("created"), "spent")
    )
    cohorts = cohorts.agg(count("*").alias("outputs"), total("val").alias("held"))

    min_ages = lit(sorted(bands))
    next_band_day = col("created") + get(min_ages, col("band") + 1)
    intervals = cohorts.select("*", posexplode(min_ages).alias("band", "min_age"))
    intervals = intervals.withColumns(
        {"enters": expr("created + min_age"), "leaves": least("spent", next_band_day)}
    )
    deltas = intervals.filter("leaves is null or enters < leaves").selectExpr(
        "min_age",
        "stack(2, enters, outputs, held, leaves, -outputs, -held) as (day, outputs, held)",
    )
    date_spine = (
        tx_days.select("day")
        .distinct()
        .select("day", explode(min_ages).alias("min_age"), lit(True).alias("shown"))
    )
    daily = union_by_name([deltas.filter("day is not null"), date_spine]).groupBy(
        "min_age", "day"
    )
    daily = daily.agg(
        F.sum("outputs").alias("count"),
        total("held").alias("value"),
        F.max("shown").alias("shown"),
    )
    daily = stage(daily)
    balances = with_running_aggregates(
        daily,
        ["min_age"],
        ["day"],
        outputs=running_sum("count"),
        held=running_sum("value"),
    )
    return balances.filter("shown and outputs > 0").select(
        date_from_unix_date("day").alias("day"),
        "min_age",
        "outputs",
        amount_or_zero("held").alias("held"),
    )
