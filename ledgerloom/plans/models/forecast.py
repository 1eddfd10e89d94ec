"""Forecast each known pool's reward share one hour ahead.

An hour has only about six blocks, so a share is mostly noise around a level that drifts and
sometimes spikes. The prediction is the pool's mean share plus a linear combination of its recent
deviations from that mean, over lookback windows from an hour to a week. All pools share the coefficients.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    rint,
    sequence,
    struct,
    try_element_at,
    when,
)

from ledgerloom.functions.arithmetic import floor_div, share, total
from ledgerloom.functions.calendar import floor_to_hour
from ledgerloom.operators.keyed import skew_join
from ledgerloom.operators.ordered import row_number, with_running_aggregates
from ledgerloom.operators.owners import get_miner_pools
from ledgerloom.plans.models.moments import (
    compute_gram_matrix,
    deterministic_sum,
    weighted_sum,
)
from ledgerloom.scratch import stage

LOOKBACK_HOURS = (1, 2, 4, 8, 24, 168)

# Pseudocount of blocks at the mean share, which shrinks a window's excess towards zero for small samples.
_PRIOR_BLOCKS = 6
_RIDGE_PENALTY = 0.01
# Hours per time bucket, which bounds the size of each pool's window partitions.
_STRETCH_HOURS = 4096


def forecast_shares(blocks: DataFrame, known_addresses: DataFrame) -> DataFrame:
    """Train on the first 80% of the hours with rewards, and predict each later hour from those before it."""
    hours = _aggregate_hourly_rewards(blocks, known_addresses)
    is_training = col("hour_no") <= 4 * hours.count() // 5

    pool_names = get_miner_pools(known_addresses).agg(collect_set("pool")).scalar()
    shares = hours.withColumn("names", pool_names).withColumn("pool", explode("names"))
    actual = coalesce(
        share(try_element_at("pool_rewards", "pool"), "rewards"), lit(0.0)
    )
    shares = shares.select(
        "window_start", "hour_no", "blocks", "pool", actual.alias("actual_share")
    )
    mean_share = deterministic_sum(col("actual_share")) / count("*")
    pool_means = (
        shares.filter(is_training).groupBy("pool").agg(mean_share.alias("level"))
    )
    shares = skew_join(shares, pool_means, ["pool"], "left").fillna({"level": 0.0})
    examples = stage(
        _add_lag_features(
            shares.withColumn("excess", col("actual_share") - col("level"))
        )
    )

    features = [
        col("previous"),
        *(col(f"excess_{lookback}") for lookback in LOOKBACK_HOURS),
    ]
    gram = compute_gram_matrix(examples.filter(is_training), [*features, col("excess")])
    weights = np.linalg.solve(
        gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(features)), gram[:-1, -1]
    )
    predicted = least(
        greatest(col("level") + weighted_sum(weights, features), lit(0.0)), lit(1.0)
    )
    test_examples = examples.filter(~is_training)
    return test_examples.select(
        "window_start", "pool", "actual_share", predicted.alias("predicted_share")
    )


def _aggregate_hourly_rewards(
    blocks: DataFrame, known_addresses: DataFrame
) -> DataFrame:
    """Return the hours with positive total rewards, numbered chronologically, each with a pool-to-rewards map."""
    by_pool = blocks.join(get_miner_pools(known_addresses), "miner", "left").groupBy(
        floor_to_hour(), "pool"
    )
    by_pool = by_pool.agg(total("rewards").alias("rewards"), count("*").alias("blocks"))
    entry = when(col("pool").isNotNull(), struct("pool", "rewards"))
    hours = by_pool.groupBy("window_start").agg(
        total("rewards").alias("rewards"),
        F.sum("blocks").alias("blocks"),
        map_from_entries(collect_list(entry)).alias("pool_rewards"),
    )
    return stage(
        with_running_aggregates(
            hours.filter("rewards > 0"), [], ["window_start"], hour_no=row_number()
        )
    )


def _add_lag_features(shares: DataFrame) -> DataFrame:
    """Add features from earlier hours only. Each time bucket overlaps the previous one by the longest lookback."""
    bucket = floor_div("hour_no", _STRETCH_HOURS)
    overlap_bucket = floor_div(col("hour_no") + max(LOOKBACK_HOURS), _STRETCH_HOURS)
    window = Window.partitionBy("pool", "stretch").orderBy("hour_no")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    # Use integer millionths of a block so that differences of running sums don't depend on bucket boundaries.
    scaled_blocks_won = rint(col("actual_share") * col("blocks") * 1e6).cast("bigint")
    cumulative = shares.withColumn(
        "stretch", explode(sequence(bucket, overlap_bucket))
    ).withColumns(
        {
            "won_before": F.sum(scaled_blocks_won).over(preceding_rows),
            "blocks_before": F.sum("blocks").over(preceding_rows),
        }
    )

    def rolling_sum(cumulative_col: str, lookback: int) -> Column:
        return col(cumulative_col) - lag(cumulative_col, lookback, 0).over(window)

    features = {"previous": lag("excess", default=0.0).over(window)}
    for lookback in LOOKBACK_HOURS:
        block_count = rolling_sum("blocks_before", lookback)
        excess_blocks = (
            rolling_sum("won_before", lookback) / 1e6 - col("level") * block_count
        )
        features[f"excess_{lookback}"] = excess_blocks / (block_count + _PRIOR_BLOCKS)
    return (
        cumulative.fillna(0, ["won_before", "blocks_before"])
        .withColumns(features)
        .filter(col("stretch") == bucket)
    )
