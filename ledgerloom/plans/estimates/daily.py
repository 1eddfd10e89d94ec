"""Approximate metrics per UTC day, computed with sketches and histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    when,
    xxhash64,
)

from ledgerloom.functions.arithmetic import (
    units_to_coins,
    magnitude_bucket,
    total,
    units,
)
from ledgerloom.functions.calendar import utc_day
from ledgerloom.operators.ordered import RunningAggregate, with_running_aggregates
from ledgerloom.operators.spends import filter_addressed_outputs, resolve_inputs
from ledgerloom.schemas import AMOUNT_TYPE

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# Sketch and histogram sizes. HyperLogLog: 0.6% standard error in 32 KB. KLL: rank error
# below 0.1%. Histogram: totals in the same bucket are within 0.4% of each other.
_HYPERLOGLOG_BITS = 15
_KLL_ITEMS = 4096
_BUCKET_RESOLUTION = 256


def estimate_active_addresses(
    transactions: DataFrame, inputs: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Estimate distinct sending or receiving addresses per day, over a rolling 30 days and cumulatively."""
    hashed_outputs = filter_addressed_outputs(outputs).select(
        "txid", "vout_n", xxhash64("addr").alias("party")
    )
    participants = hashed_outputs.select("txid", "party").union(
        resolve_inputs(inputs, hashed_outputs).select("txid", "party")
    )
    sketch = hll_sketch_agg("party", _HYPERLOGLOG_BITS)
    daily_sketches = (
        _with_transaction_day(participants, transactions)
        .groupBy("day")
        .agg(sketch.alias("sketch"))
    )
    exploded = daily_sketches.select(
        "*", explode(sequence(lit(0), lit(29))).alias("age")
    )
    rolling_30d = exploded.groupBy(date_add("day", "age").alias("day")).agg(
        F.max(when(col("age") == 0, col("sketch"))).alias("sketch"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("active_30d"),
    )
    cumulative = with_running_aggregates(
        rolling_30d.filter("sketch is not null"),
        [],
        ["day"],
        ever=RunningAggregate(hll_union_agg, col("sketch")),
    )
    return cumulative.selectExpr(
        "day",
        "hll_sketch_estimate(sketch) as active_1d",
        "active_30d",
        "hll_sketch_estimate(ever) as active_ever",
    )


def estimate_output_quantiles(
    transactions: DataFrame,
    outputs: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate daily percentiles of output value. The KLL sketch stores integer units to avoid precision loss."""
    daily_sketches = (
        _with_transaction_day(outputs, transactions)
        .groupBy("day")
        .agg(
            count("*").alias("outputs"),
            kll_sketch_agg_bigint(units("val").cast("bigint"), _KLL_ITEMS).alias(
                "sketch"
            ),
        )
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    exploded_quantiles = inline(arrays_zip(lit(list(percentiles)), quantiles)).alias(
        "percentile", "units"
    )
    return daily_sketches.select("day", "outputs", exploded_quantiles).select(
        "day",
        "percentile",
        "outputs",
        units_to_coins("units").cast(AMOUNT_TYPE).alias("val"),
    )


def estimate_receipt_gini(transactions: DataFrame, outputs: DataFrame) -> DataFrame:
    """Estimate the daily Gini index of value received per address. Bucketing introduces an error of about 0.001."""
    receipts = (
        _with_transaction_day(filter_addressed_outputs(outputs), transactions)
        .groupBy("day", "addr")
        .agg(total("val").alias("received"))
    )
    buckets = receipts.filter("received > 0").groupBy(
        "day", magnitude_bucket("received", _BUCKET_RESOLUTION).alias("band")
    )
    buckets = buckets.agg(
        count("*").alias("addresses"), total("received").alias("received")
    )
    buckets = buckets.withColumn(
        "through", F.sum("addresses").over(Window.partitionBy("day").orderBy("band"))
    )
    rank_weighted_sum = expr("sum(double(received) * (2 * through - addresses))")
    gini = rank_weighted_sum / F.sum("addresses") / F.sum("received").cast("double") - 1
    return buckets.groupBy("day").agg(
        F.sum("addresses").alias("addresses"),
        total("received").alias("received"),
        greatest(gini, lit(0.0)).alias("gini_index"),
    )


def _with_transaction_day(df: DataFrame, transactions: DataFrame) -> DataFrame:
    return df.join(transactions.select("txid", utc_day()), "txid")
