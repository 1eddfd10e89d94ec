"""Double-spend risk and block withholding indicators. Each pool counts as one entity."""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sqrt, struct, try_divide, when

from ledgerloom.functions.arithmetic import floor_to_multiple, share
from ledgerloom.functions.calendar import SECONDS_PER_DAY, utc_day
from ledgerloom.operators.keyed import with_group_totals
from ledgerloom.operators.owners import with_entity
from ledgerloom.scratch import stage


def reversal_chance(
    blocks: DataFrame, known_addresses: DataFrame, confirmations: int = 6
) -> DataFrame:
    """Compute the daily probability that the entity with the most blocks could reverse a confirmed payment.

    The entity's block share q approximates its hash rate share. For q >= 0.5 the probability is 1.
    Otherwise, it is twice the probability of being first to mine `confirmations` blocks (Rosenfeld,
    Analysis of Hashrate-Based Double Spending, 2014).
    """
    block_counts = (
        with_entity(blocks, known_addresses).groupBy(utc_day(), "entity").count()
    )
    daily_stats = block_counts.groupBy("day").agg(
        F.sum("count").alias("blocks"),
        F.min(struct(-col("count"), "entity", "count")).alias("top"),
    )
    daily_stats = daily_stats.selectExpr(
        "day", "blocks", "top.entity as top_entity", "top.count / blocks as share"
    )
    q = col("share")
    win_probability = sum(
        comb(confirmations - 1 + k, k) * q**confirmations * (1 - q) ** k
        for k in range(confirmations)
    )
    return daily_stats.withColumn(
        "reversal_chance", when(q >= 0.5, 1.0).otherwise(2 * win_probability)
    )


def score_consecutive_wins(
    blocks: DataFrame,
    known_addresses: DataFrame,
    period_seconds: int = 7 * SECONDS_PER_DAY,
) -> DataFrame:
    """Compare observed and expected counts of wins at two consecutive heights, per period and entity.

    A miner that withholds blocks releases them in runs. `z_score` is the excess in standard
    deviations, given how often the entity won the first and the second height of the period's
    pairs. Each pair is assigned to the period of its second block. Heights with competing blocks
    have no known winner and are excluded.
    """
    heights = blocks.groupBy("height").agg(
        count("*").alias("rivals"),
        F.min("miner").alias("miner"),
        F.min("time").alias("time"),
    )
    winners = stage(
        with_entity(heights.filter("rivals = 1"), known_addresses).select(
            "height", "time", "entity"
        )
    )
    pairs = winners.join(
        winners.selectExpr("height + 1 as height", "entity as earlier"), "height"
    )
    unpivoted_pairs = pairs.select(
        floor_to_multiple("time", period_seconds).alias("period_start"),
        expr("entity = earlier").alias("is_repeat"),
        expr("stack(2, earlier, true, entity, false) as (entity, is_first)"),
    )
    win_counts = unpivoted_pairs.groupBy("period_start", "entity").agg(
        expr("count_if(is_first)").alias("first_wins"),
        expr("count_if(not is_first)").alias("second_wins"),
        expr("count_if(is_first and is_repeat)").alias("repeats"),
    )
    n = col("pairs")
    first_wins = col("first_wins")
    second_share = share("second_wins", "pairs")
    expected = first_wins * second_share
    variance = try_divide(expected * (1 - second_share) * (n - first_wins), n - 1)
    scaled_excess = expr(
        "cast(repeats as decimal(19,0)) * pairs - cast(first_wins as decimal(19,0)) * second_wins"
    )
    return with_group_totals(
        stage(win_counts), ["period_start"], pairs=F.sum("first_wins")
    ).select(
        "period_start",
        "entity",
        "pairs",
        "repeats",
        expected.alias("expected_repeats"),
        try_divide(share(scaled_excess, n), sqrt(variance)).alias("z_score"),
    )
