"""Runs of consecutive hours or block heights dominated by one miner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerloom.functions.arithmetic import total
from ledgerloom.functions.calendar import SECONDS_PER_HOUR
from ledgerloom.operators.concentration import find_majority_holders
from ledgerloom.operators.monitor import miner_totals
from ledgerloom.operators.ordered import mark_consecutive_runs


def find_majority_episodes(blocks: DataFrame) -> DataFrame:
    """Find maximal runs of clock hours in which the same miner earned over 51% of each hour's rewards."""
    majority_miners = find_majority_holders(miner_totals(blocks), ["window_start"])
    majority_hours = majority_miners.select(
        "miner", "window_start", "blocks", "all_blocks", "share"
    )
    episodes = mark_consecutive_runs(
        majority_hours, ["miner"], "window_start", step=SECONDS_PER_HOUR
    ).groupBy("miner", "run")
    return episodes.agg(
        F.min("window_start").alias("episode_start"),
        (F.max("window_start") + SECONDS_PER_HOUR).alias("episode_end"),
        F.sum("blocks").alias("miner_blocks"),
        F.sum("all_blocks").alias("all_blocks"),
        F.max("share").alias("peak_share"),
    ).drop("run")


def find_miner_streaks(blocks: DataFrame, min_length: int = 2) -> DataFrame:
    """Find maximal runs of at least `min_length` consecutive heights at which the same miner has a block."""
    height_totals = blocks.groupBy("miner", "height").agg(
        total("rewards").alias("rewards"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )
    runs = mark_consecutive_runs(height_totals, ["miner"], "height").groupBy(
        "miner", "run"
    )
    summary = runs.agg(
        F.min("height").alias("first_height"),
        F.max("height").alias("last_height"),
        count("*").alias("heights"),
        total("rewards").alias("total_rewards"),
        (F.max("latest") - F.min("earliest")).alias("seconds"),
    )
    return summary.filter(col("heights") >= min_length).drop("run")
