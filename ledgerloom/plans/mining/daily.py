"""Daily reports on the distribution of mining rewards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    struct,
    when,
)

from ledgerloom.functions.arithmetic import share, total
from ledgerloom.functions.calendar import utc_day
from ledgerloom.operators.concentration import compute_concentration, compute_dominance
from ledgerloom.operators.ordered import (
    group_sum,
    row_number,
    running_sum,
    with_running_aggregates,
)
from ledgerloom.scratch import stage


def compute_daily_totals(blocks: DataFrame) -> DataFrame:
    """Aggregate `blocks` and `total_rewards` by UTC `day` and `miner`."""
    return blocks.groupBy(utc_day(), "miner").agg(
        count("*").alias("blocks"), total("rewards").alias("total_rewards")
    )


def compute_lorenz_curve(blocks: DataFrame) -> DataFrame:
    """Compute each day's cumulative fractions of miners and rewards, ordering miners by ascending rewards."""
    curve = with_running_aggregates(
        compute_daily_totals(blocks).drop("blocks"),
        ["day"],
        ["total_rewards", "miner"],
        position=row_number(),
        miners=group_sum(lit(1)),
        rewards_so_far=running_sum("total_rewards"),
        day_rewards=group_sum("total_rewards"),
    )
    return curve.select(
        "day",
        "miner",
        "total_rewards",
        "position",
        share("position", "miners").alias("miner_fraction"),
        share("rewards_so_far", "day_rewards").alias("reward_fraction"),
    )


def build_leaderboard(blocks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top miners by rewards, with their share and previous-day rank, even if outside `top_n`."""
    order_by = [desc("total_rewards"), "miner"]
    ranking = with_running_aggregates(
        compute_daily_totals(blocks),
        ["day"],
        order_by,
        place=row_number(),
        day_rewards=group_sum("total_rewards"),
    )
    ranking = stage(ranking)
    previous_day = ranking.selectExpr(
        "date_add(day, 1) as day", "miner", "place as previous_place"
    )
    top_miners = ranking.filter(col("place") <= top_n).join(
        previous_day, ["day", "miner"], "left"
    )
    top_miners = top_miners.withColumn("share", share("total_rewards", "day_rewards"))
    return top_miners.select(
        "day", "place", "miner", "blocks", "total_rewards", "share", "previous_place"
    )


def compute_decentralization_indexes(blocks: DataFrame) -> DataFrame:
    """Compute daily indexes that detect a single-miner monopoly, which the Gini index scores as perfect equality."""
    return compute_dominance(
        compute_daily_totals(blocks), ["day"], "total_rewards", leaders=lambda _: lit(4)
    ).selectExpr(
        "day",
        "holders as miners",
        "control as control_miners",
        "leaders_share as top4_share",
        "hhi",
        "entropy_bits",
    )


def compute_entity_concentration(daily_totals: DataFrame) -> DataFrame:
    """Compute daily concentration across entities from daily miner totals with an `entity` column."""
    entity_totals = daily_totals.groupBy("day", "entity").agg(
        total("total_rewards").alias("total_rewards"), count("*").alias("addresses")
    )
    entity_totals = entity_totals.withColumn(
        "leader", struct(-col("total_rewards"), "entity")
    )
    return compute_concentration(
        entity_totals, ["day"], "total_rewards", {"addresses": F.sum, "leader": F.min}
    ).selectExpr(
        "day",
        "addresses",
        "holders as entities",
        "gini_index",
        "max_hash_rate",
        "leader.entity as top_entity",
    )


def compute_miner_churn(blocks: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and churned miners per day, with the new miners' share of rewards."""
    # A miner has at most one row per day, so the partition size is bounded by days rather than blocks mined.
    miner_window = Window.partitionBy("miner").orderBy("day")
    days_since_active = col("pause")
    daily_stats = (
        compute_daily_totals(blocks)
        .withColumn("pause", datediff("day", lag("day").over(miner_window)))
        .groupBy("day")
        .agg(
            count("*").alias("active"),
            count_if(days_since_active.isNull()).alias("entering"),
            count_if(days_since_active == 1).alias("staying"),
            count_if(days_since_active > 1).alias("resuming"),
            total(when(days_since_active.isNull(), col("total_rewards"))).alias(
                "entering_rewards"
            ),
            total("total_rewards").alias("day_rewards"),
        )
    )
    daily_stats = stage(daily_stats)
    previous_day = daily_stats.selectExpr(
        "date_add(day, 1) as day", "active as active_before"
    )
    return daily_stats.join(previous_day, "day", "left").select(
        "day",
        "active",
        "entering",
        "staying",
        "resuming",
        (coalesce("active_before", lit(0)) - col("staying")).alias("leaving"),
        share("entering_rewards", "day_rewards").alias("entering_share"),
    )
