"""Exact concentration metrics: Gini index, largest share and related measures.

The input has one row per group and holder (a miner, pool or address). No step collects all of a
group's holders in one task, so a group can have billions of them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, least, lit, log2, when

from ledgerloom.functions.arithmetic import (
    MAJORITY_PERCENT,
    units_to_coins,
    floor_div,
    is_majority,
    magnitude_bucket,
    rounded_ratio,
    share,
    total,
    units,
)
from ledgerloom.operators.keyed import with_group_totals
from ledgerloom.operators.ordered import group_sum, running_sum, with_running_aggregates

_BUCKET_RESOLUTION = 1024


def compute_concentration(
    holdings: DataFrame,
    by: Sequence[str],
    amount_col: str,
    extra_aggs: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Compute `holders`, `held` and `largest` per group, plus `gini_index` and `max_hash_rate` to two decimal places.

    For ascending amounts x1..xn with total S, `ranked` is the sum of (2i - 1) * xi in units, and the
    Gini index is ranked / (n * S) - 1. Equal amounts are counted instead of sorted. Distinct amounts
    are ranked within narrow magnitude buckets, and then the buckets are ranked. A bucket holds at most
    sqrt(S / 1024) distinct amounts, and the number of buckets is bounded by the amount's data type.

    `extra_aggs` maps additional columns to their aggregate functions, which must be associative.
    """
    extra_exprs = [
        agg_func(name).alias(name) for name, agg_func in (extra_aggs or {}).items()
    ]

    def merge_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("largest")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        with_offsets = partials.withColumn(
            "below", coalesce(F.sum("holders").over(preceding_window), lit(0))
        )
        return with_offsets.groupBy(*keys).agg(
            F.sum("holders").alias("holders"),
            total("held").alias("held"),
            F.max("largest").alias("largest"),
            F.sum(col("ranked") + units("held") * col("below") * 2).alias("ranked"),
            *extra_exprs,
        )

    amount_counts = holdings.groupBy(*by, col(amount_col).alias("largest")).agg(
        F.count("*").alias("holders"), *extra_exprs
    )
    amount_counts = amount_counts.withColumns(
        {
            "held": _multiply_exact("largest", "holders"),
            "ranked": units("largest") * col("holders") * col("holders"),
            "band": magnitude_bucket("largest", _BUCKET_RESOLUTION),
        }
    )
    return merge_partials(merge_partials(amount_counts, [*by, "band"]), by).withColumns(
        {
            "gini_index": rounded_gini(col("ranked"), col("holders"), col("held")),
            "max_hash_rate": rounded_ratio(units("largest"), units("held")),
        }
    )


def rounded_gini(
    rank_weighted_sum: Column, holder_count: Column, total_amount: Column
) -> Column:
    """Compute the Gini index from `compute_concentration` aggregates: 0 for a single holder, null for a zero total."""
    equality_baseline = units(total_amount) * holder_count
    return rounded_ratio(rank_weighted_sum - equality_baseline, equality_baseline)


def compute_dominance(
    holdings: DataFrame,
    by: Sequence[str],
    amount_col: str,
    leaders: Callable[[Column], Column],
) -> DataFrame:
    """Compute unrounded dominance metrics over each group's positive amounts.

    Returns `holders`, `held`, `gini_index`, `top_share`, `hhi` (the sum of squared shares),
    `entropy_bits`, `control` (the minimum number of holders whose combined share exceeds 51%) and
    `leaders_share` (the combined share of the top `leaders(holders)` amounts).
    """
    amount_counts = (
        holdings.filter(col(amount_col) > 0)
        .groupBy(*by, col(amount_col).alias("each"))
        .agg(F.count("*").alias("tied"))
    )
    cumulative = with_running_aggregates(
        amount_counts.withColumn("tied_units", units("each") * col("tied")),
        by,
        [desc("each")],
        count_through=running_sum("tied"),
        units_through=running_sum("tied_units"),
        count_all=group_sum("tied"),
        units_all=group_sum("tied_units"),
    )
    tie_count = col("tied")
    holder_count = col("count_all")
    total_units = col("units_all")
    count_above = col("count_through") - tie_count
    holder_share = share(units("each"), total_units)
    leader_count = greatest(
        least(leaders(holder_count) - count_above, tie_count), lit(0)
    )
    shortfall = (
        total_units * MAJORITY_PERCENT
        - (col("units_through") - col("tied_units")) * 100
    )
    # Each amount is added once per smaller holder and subtracted once per larger holder.
    pairwise_diffs = col("tied_units") * (
        holder_count - col("count_through") - count_above
    )
    crosses_majority = (shortfall >= 0) & (shortfall < col("tied_units") * 100)
    return cumulative.groupBy(*by).agg(
        coalesce(F.sum(tie_count), lit(0)).alias("holders"),
        total(_multiply_exact("each", "tied")).alias("held"),
        (share(F.sum(pairwise_diffs), F.max(total_units)) / F.sum(tie_count)).alias(
            "gini_index"
        ),
        F.max(holder_share).alias("top_share"),
        share(F.sum(units("each") * leader_count), F.max(total_units)).alias(
            "leaders_share"
        ),
        F.max(
            when(
                crosses_majority,
                count_above + floor_div(shortfall, units("each") * 100) + 1,
            )
        ).alias("control"),
        F.sum(holder_share * holder_share * tie_count).alias("hhi"),
        F.sum(holder_share * log2(1 / holder_share) * tie_count).alias("entropy_bits"),
    )


def find_majority_holders(holdings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return rows with over 51% of their group's `total_rewards`, adding that `share` and the group's `all_blocks`."""
    with_totals = with_group_totals(
        holdings, by, all_rewards=total("total_rewards"), all_blocks=F.sum("blocks")
    )
    majority_holders = with_totals.filter(is_majority("total_rewards", "all_rewards"))
    return majority_holders.withColumn(
        "share", share("total_rewards", "all_rewards")
    ).drop("all_rewards")


def _multiply_exact(amount: str, count: str) -> Column:
    """Multiply an amount by a count exactly. Spark would limit a direct product of these types to six decimal places."""
    return units_to_coins(units(amount) * col(count))
