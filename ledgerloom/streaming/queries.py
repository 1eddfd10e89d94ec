"""Entry points that run the streaming jobs against a folder of tables.

Each function runs its job in a new folder under spark.checkpoint.dir until all available input is
processed, then returns the stored output. To run a job continuously, call its `start` method instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.calendar import SECONDS_PER_HOUR, Windows
from ledgerloom.schemas import (
    BTC_BLOCK,
    INDEX_CHANGES,
    MONITOR_SERIES_COLUMNS,
    TOPIC_MESSAGES,
)
from ledgerloom.scratch import allocate_job_folder
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.topics import FolderTopics
from ledgerloom.streaming import alerts, monitor, totals
from ledgerloom.streaming.end_to_end import ingest_and_monitor_export
from ledgerloom.streaming.follower import ChainFollower, arrivals
from ledgerloom.streaming.ledger import LedgerWriter, LiveFeed
from ledgerloom.streaming.reorgs import ReorgRollbackJob


def follow_chain(
    spark: SparkSession, folder: str, after: int | None = None, limit: int | None = None
) -> DataFrame:
    """Stream main-chain blocks to four new ledger tables and their topics. Return one row per committed block."""
    ledger = Ledger(spark, allocate_job_folder(spark, "ledger"))
    topics = FolderTopics(spark, allocate_job_folder(spark, "topics"))
    return ChainFollower(ledger, topics, after, limit).catch_up(
        arrivals(Dataset(spark, folder))
    )


def stream_ledger_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new ledger from the export's three streams. Return the status and missing txids per block hash."""
    follower = ChainFollower(
        Ledger(spark, allocate_job_folder(spark, "ledger")), topics=None
    )
    follower.catch_up(arrivals(Dataset(spark, folder)))
    return follower.progress()


def stream_reorg_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back stale blocks in a copy of the stored ledger as the index changes. Return one row per affected hour."""
    dataset = Dataset(spark, folder)
    return ReorgRollbackJob(dataset, allocate_job_folder(spark, "ledger")).catch_up(
        dataset.stream(INDEX_CHANGES)
    )


def topics_to_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Write records from the four topics to a copy of the stored ledger. Return the appended records."""
    ledger = Ledger.copy_of(
        Dataset(spark, folder), allocate_job_folder(spark, "ledger")
    )
    return LedgerWriter(ledger).catch_up(_read_message_stream(spark, folder))


def live_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return every valid message, including replays, as a typed record for a live display."""
    return LiveFeed(spark, allocate_job_folder(spark, "feed")).catch_up(
        _read_message_stream(spark, folder)
    )


def stream_monitor(
    spark: SparkSession,
    folder: str,
    topic: str = "btc_block",
    seconds: int = SECONDS_PER_HOUR,
    slide: int | None = None,
) -> DataFrame:
    """Run the monitor over block-time windows, counting each block once regardless of lateness."""
    job = monitor.Monitor(
        spark, allocate_job_folder(spark, "monitor"), Windows(seconds, slide), topic
    )
    return job.catch_up(_read_message_stream(spark, folder)).select(
        *MONITOR_SERIES_COLUMNS
    )


def stream_monitor_sliding(
    spark: SparkSession, folder: str, seconds: int = SECONDS_PER_HOUR, slide: int = 1200
) -> DataFrame:
    """Run the monitor over sliding windows. Defaults to a one-hour window with a 20-minute slide."""
    return stream_monitor(spark, folder, seconds=seconds, slide=slide)


def stream_monitor_arrival(
    spark: SparkSession,
    folder: str,
    topic: str = "btc_block",
    seconds: int = SECONDS_PER_HOUR,
    slide: int | None = None,
) -> DataFrame:
    """Run the monitor with blocks windowed by arrival time instead of block time."""
    job = monitor.ArrivalMonitor(
        spark, allocate_job_folder(spark, "monitor"), Windows(seconds, slide), topic
    )
    return job.catch_up(_read_message_stream(spark, folder)).select(
        *MONITOR_SERIES_COLUMNS
    )


def stream_monitor_closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly windows finalized after a two-hour grace period for late blocks."""
    job = monitor.ClosingMonitor(spark, allocate_job_folder(spark, "monitor"))
    return job.replay_in_order(_read_block_messages(spark, folder)).select(
        *MONITOR_SERIES_COLUMNS
    )


def stream_monitor_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly arrival-time monitor with state bounded by a ten-minute watermark."""
    job = monitor.WatermarkMonitor(spark, allocate_job_folder(spark, "monitor"))
    return job.replay_in_order(_read_block_messages(spark, folder)).select(
        *MONITOR_SERIES_COLUMNS
    )


def monitor_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the stored blocks' monitor series from the topic. Return one row per inserted or updated hour."""
    ledger = Ledger.copy_of(
        Dataset(spark, folder), allocate_job_folder(spark, "ledger"), (BTC_BLOCK,)
    )
    refreshed = monitor.LedgerMonitor(ledger).catch_up(
        _read_message_stream(spark, folder)
    )
    return refreshed.select(*MONITOR_SERIES_COLUMNS, "new_blocks", "action")


def chain_to_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an export's hourly series via a new btc_block table, the block topic and the streaming monitor."""
    ledger = Ledger(spark, allocate_job_folder(spark, "ledger"))
    topics = FolderTopics(spark, allocate_job_folder(spark, "topics"))
    return ingest_and_monitor_export(Dataset(spark, folder), ledger, topics).select(
        *MONITOR_SERIES_COLUMNS
    )


def stream_miner_totals(
    spark: SparkSession, folder: str, seconds: int = SECONDS_PER_HOUR, slide: int = 1200
) -> DataFrame:
    """Return rewards and block counts per miner and sliding window, as a breakdown of the monitor's metrics."""
    job = monitor.MinerTotals(
        spark, allocate_job_folder(spark, "totals"), Windows(seconds, slide)
    )
    return job.catch_up(_read_message_stream(spark, folder))


def stream_majority_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hours in which a single pool or address has over 51% of the rewards."""
    job = alerts.MajorityAlerts(
        spark,
        allocate_job_folder(spark, "alerts"),
        Dataset(spark, folder).known_addresses,
    )
    return job.catch_up(_read_message_stream(spark, folder))


def stream_fork_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heights at which competing blocks have arrived."""
    return alerts.ForkAlerts(spark, allocate_job_folder(spark, "alerts")).catch_up(
        _read_message_stream(spark, folder)
    )


def stream_double_spend_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return outputs referenced by a streamed input and spent by two or more transactions, streamed or stored."""
    job = alerts.DoubleSpendAlerts(
        spark, allocate_job_folder(spark, "alerts"), Dataset(spark, folder).inputs
    )
    return job.catch_up(_read_message_stream(spark, folder))


def stream_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return streamed payments to addresses flagged for theft, with the transactions that spend them."""
    job = alerts.Watchlist(
        spark,
        allocate_job_folder(spark, "alerts"),
        Dataset(spark, folder).known_addresses,
    )
    return job.catch_up(_read_message_stream(spark, folder))


def stream_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the value transferred per hour by joining the output and transaction topics."""
    return totals.HourlyVolume(spark, allocate_job_folder(spark, "totals")).catch_up(
        _read_message_stream(spark, folder)
    )


def stream_block_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether all of each block's expected transactions have arrived on the topics."""
    return totals.BlockCompleteness(
        spark, allocate_job_folder(spark, "totals")
    ).catch_up(_read_message_stream(spark, folder))


def stream_address_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total received per address across stored history and the output topic."""
    job = totals.AddressTotals(
        spark, allocate_job_folder(spark, "totals"), Dataset(spark, folder).outputs
    )
    return job.catch_up(_read_message_stream(spark, folder))


def approx_heavy_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequently paid addresses (heavy hitters) on the output topic without counting every address."""
    return totals.HeavyAddresses(spark, allocate_job_folder(spark, "totals")).catch_up(
        _read_message_stream(spark, folder)
    )


def _read_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).stream(TOPIC_MESSAGES)


def _read_block_messages(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).messages.filter(f"topic = '{BTC_BLOCK.name}'")
