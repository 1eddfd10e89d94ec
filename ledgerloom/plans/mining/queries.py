"""Mining reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.calendar import SECONDS_PER_HOUR, Windows
from ledgerloom.operators import monitor as monitoring
from ledgerloom.operators.owners import with_entity
from ledgerloom.plans.mining import attacks, coinbases, daily, rolling, runs, series
from ledgerloom.schemas import MONITOR_DATA, MONITOR_SERIES_COLUMNS
from ledgerloom.scratch import allocate_job_folder
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.keyed_table import KeyedTable


def monitor(
    spark: SparkSession,
    folder: str,
    seconds: int = SECONDS_PER_HOUR,
    slide: int | None = None,
) -> DataFrame:
    """Return the Gini index of miner rewards and the top miner's share for each window of stored blocks."""
    return monitoring.monitor(
        Dataset(spark, folder).blocks, Windows(seconds, slide)
    ).select(*MONITOR_SERIES_COLUMNS)


def monitor_backfill(
    spark: SparkSession,
    folder: str,
    seconds: int = SECONDS_PER_HOUR,
    slide: int | None = None,
) -> DataFrame:
    """Write the monitor series for all stored blocks to a new monitor_data table, and return it."""
    monitor_data = KeyedTable(
        spark, allocate_job_folder(spark, "monitor"), MONITOR_DATA
    )
    series.backfill_monitor(
        Dataset(spark, folder).blocks, monitor_data, Windows(seconds, slide)
    )
    return monitor_data.read()


def monitor_multi_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monitor series at each history chart resolution, from one hour to thirty days."""
    return series.compute_multi_resolution_series(Dataset(spark, folder).blocks)


def seen_miner_gini(
    spark: SparkSession, folder: str, seconds: int = SECONDS_PER_HOUR, slide: int = 600
) -> DataFrame:
    """Return the sliding-window Gini index over active miners and over all miners seen so far."""
    return series.compute_gini_with_idle_miners(
        Dataset(spark, folder).blocks, Windows(seconds, slide)
    )


def rolling_block_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return concentration over the trailing 144 heights at each height, independent of block timestamps."""
    return rolling.compute_rolling_concentration(Dataset(spark, folder).blocks)


def miner_lorenz_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily Lorenz curve of rewards, from which the Gini index is derived."""
    return daily.compute_lorenz_curve(Dataset(spark, folder).blocks)


def miner_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten miners by rewards, with their share and previous-day rank."""
    return daily.build_leaderboard(Dataset(spark, folder).blocks)


def decentralization_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily Nakamoto coefficient (51% threshold), top-four share, HHI and entropy."""
    return daily.compute_decentralization_indexes(Dataset(spark, folder).blocks)


def pool_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily concentration with each known pool's addresses counted as one miner."""
    dataset = Dataset(spark, folder)
    return daily.compute_entity_concentration(
        with_entity(daily.compute_daily_totals(dataset.blocks), dataset.known_addresses)
    )


def miner_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of new, retained, reactivated and churned miners."""
    return daily.compute_miner_churn(Dataset(spark, folder).blocks)


def majority_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return runs of consecutive hours in which one miner earned over 51% of each hour's rewards."""
    return runs.find_majority_episodes(Dataset(spark, folder).blocks)


def miner_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return runs of two or more consecutive heights mined by the same miner."""
    return runs.find_miner_streaks(Dataset(spark, folder).blocks)


def full_reward_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily concentration over all coinbase outputs, and the amount recorded in the ledger."""
    dataset = Dataset(spark, folder)
    return coinbases.compute_full_payout_concentration(
        dataset.raw_transactions, dataset.block_index
    )


def miner_hash_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each miner's daily hash rate, in hashes per second, and share of total work."""
    dataset = Dataset(spark, folder)
    return coinbases.estimate_hash_rates(
        dataset.block_index, dataset.raw_blocks, dataset.raw_transactions
    )


def reversal_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily probability that the top pool or address could reverse a payment with six confirmations."""
    dataset = Dataset(spark, folder)
    return attacks.reversal_chance(dataset.blocks, dataset.known_addresses)


def withholding_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly z-scores comparing each pool's or address's consecutive wins with what its share predicts."""
    dataset = Dataset(spark, folder)
    return attacks.score_consecutive_wins(dataset.blocks, dataset.known_addresses)


def stale_rate_by_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stale block rate for each pool or address, and the entities it lost to."""
    dataset = Dataset(spark, folder)
    return coinbases.compute_stale_rates(
        dataset.block_index,
        dataset.raw_blocks,
        dataset.raw_transactions,
        dataset.known_addresses,
    )
