"""Individual monitor steps over the stored blocks. Windows are hourly and clock-aligned unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerloom.functions.arithmetic import floor_div, rounded_ratio, total, units
from ledgerloom.functions.calendar import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    Windows,
    arrival_seconds,
)
from ledgerloom.operators import monitor
from ledgerloom.operators.keyed import with_group_totals
from ledgerloom.operators.messages import RecordFormat, valid_records
from ledgerloom.operators.monitor import WINDOW
from ledgerloom.operators.ordered import (
    row_number,
    running_sum,
    with_running_aggregates,
)
from ledgerloom.schemas import BTC_BLOCK, MONITOR_DATA
from ledgerloom.scratch import allocate_job_folder
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.merging import insert_absent


def miner_records(spark: SparkSession, folder: str) -> DataFrame:
    """Select the three block columns used by the monitor."""
    return Dataset(spark, folder).blocks.select(*monitor.REWARD_FIELDS)


def miner_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total rewards, the sum of block times and the block count per window and miner."""
    return _compute_miner_totals(spark, folder).withColumn(
        "time_sum", col("time_sum").try_cast("bigint")
    )


def nonempty_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the windows with at least one block. Empty windows produce no rows."""
    return _compute_miner_totals(spark, folder).select(*WINDOW).distinct()


def window_block_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the blocks in each window."""
    return (
        _compute_miner_totals(spark, folder)
        .groupBy(*WINDOW)
        .agg(F.sum("blocks").alias("blocks"))
    )


def window_mean_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each window's floored mean block time, used as its timestamp in charts."""
    return (
        _compute_miner_totals(spark, folder)
        .groupBy(*WINDOW)
        .agg(floor_div(F.sum("time_sum"), F.sum("blocks")).alias("time"))
    )


def miner_mean_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the floored mean block time per window and miner."""
    return _compute_miner_totals(spark, folder).select(
        *WINDOW, "miner", floor_div("time_sum", col("blocks")).alias("time")
    )


def miner_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each miner's share of rewards per window, rounded half-even to two decimal places."""
    totals = with_group_totals(
        _compute_miner_totals(spark, folder), WINDOW, all_rewards=total("total_rewards")
    )
    return totals.select(
        *WINDOW,
        "miner",
        rounded_ratio(units("total_rewards"), units("all_rewards")).alias("share"),
    )


def miner_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank miners within each window by ascending total rewards, breaking ties by miner."""
    totals = _compute_miner_totals(spark, folder).select(
        *WINDOW, "miner", "total_rewards"
    )
    return with_running_aggregates(
        totals, WINDOW, ["total_rewards", "miner"], position=row_number()
    )


def sorted_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per window and distinct reward total, with its first and last position in ascending order."""
    miner_counts = (
        _compute_miner_totals(spark, folder)
        .groupBy(*WINDOW, "total_rewards")
        .agg(count("*").alias("miners"))
    )
    ranked_totals = with_running_aggregates(
        miner_counts, WINDOW, ["total_rewards"], last_position=running_sum("miners")
    )
    return ranked_totals.selectExpr(
        *WINDOW,
        "total_rewards",
        "last_position - miners + 1 as first_position",
        "last_position",
    )


def top_reward(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest miner reward total in each window."""
    return (
        _compute_miner_totals(spark, folder)
        .groupBy(*WINDOW)
        .agg(F.max("total_rewards").alias("top_reward"))
    )


def max_hash_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top miner's share of rewards per window. Unlike the Gini index, this needs no ranking."""
    top_share = rounded_ratio(
        units(F.max("total_rewards")), units(total("total_rewards"))
    )
    return (
        _compute_miner_totals(spark, folder)
        .groupBy(*WINDOW)
        .agg(top_share.alias("max_hash_rate"))
    )


def gini_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Gini index of miner reward totals per window."""
    return monitor.monitor(Dataset(spark, folder).blocks).select(
        *WINDOW, "miners", "gini_index"
    )


def tumbling_window(
    spark: SparkSession, folder: str, seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Compute monitor metrics over tumbling windows, one day long by default."""
    return monitor.monitor(Dataset(spark, folder).blocks, Windows(seconds))


def sliding_window(
    spark: SparkSession, folder: str, seconds: int = SECONDS_PER_HOUR, slide: int = 1200
) -> DataFrame:
    """Compute monitor metrics over sliding windows, by default one hour long with a 20-minute slide."""
    return monitor.monitor(Dataset(spark, folder).blocks, Windows(seconds, slide))


def arrival_time_window(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monitor metrics by arrival hour in one batch over the retained block messages."""
    blocks = valid_records(
        Dataset(spark, folder).messages,
        [RecordFormat(BTC_BLOCK, monitor.REWARD_FIELDS)],
    )
    return monitor.monitor(blocks, clock=arrival_seconds())


def monitor_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write arrival-hour metrics for the retained block messages to a new monitor_data table and return its rows."""
    monitor_data = KeyedTable(
        spark, allocate_job_folder(spark, "monitor"), MONITOR_DATA
    )
    insert_absent(monitor_data, arrival_time_window(spark, folder), "arrivals")
    return monitor_data.read()


def _compute_miner_totals(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.miner_totals(Dataset(spark, folder).blocks)
