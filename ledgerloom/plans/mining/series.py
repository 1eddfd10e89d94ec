"""Historical time series of monitor metrics, computed from stored blocks."""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit

from ledgerloom.functions.arithmetic import floor_to_multiple, units
from ledgerloom.functions.calendar import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    HOURLY_WINDOWS,
    Windows,
)
from ledgerloom.operators.concentration import compute_concentration, rounded_gini
from ledgerloom.operators.monitor import (
    TIME_OUT_OF_RANGE,
    WINDOW,
    sum_miner_totals,
    miner_totals,
    score_windows,
)
from ledgerloom.operators.ordered import running_sum, with_running_aggregates
from ledgerloom.operators.records import as_rejected
from ledgerloom.schemas import BTC_BLOCK, REJECTED_ROWS
from ledgerloom.sources.keyed_table import KeyedTable, generate_commit_label
from ledgerloom.sources.merging import upsert

RESOLUTIONS_SECONDS = (
    SECONDS_PER_HOUR,
    6 * SECONDS_PER_HOUR,
    SECONDS_PER_DAY,
    7 * SECONDS_PER_DAY,
    30 * SECONDS_PER_DAY,
)


def backfill_monitor(
    blocks: DataFrame, monitor_data: KeyedTable, windows: Windows = HOURLY_WINDOWS
) -> None:
    """Compute and store metrics for windows missing from monitor_data. Existing windows are not recomputed.

    Blocks with out-of-range timestamps are written to `rejected_rows` in the same folder.
    """
    out_of_range_blocks = blocks.filter(~windows.can_hold("time")).withColumn(
        "reason", lit(TIME_OUT_OF_RANGE)
    )
    rejects_table = KeyedTable(monitor_data.spark, monitor_data.folder, REJECTED_ROWS)
    upsert(
        rejects_table,
        as_rejected(out_of_range_blocks, BTC_BLOCK),
        generate_commit_label("backfill"),
    )
    totals = miner_totals(blocks, windows).join(
        monitor_data.read(), WINDOW, "left_anti"
    )
    monitor_data.commit(generate_commit_label("backfill"), added=score_windows(totals))


def compute_multi_resolution_series(
    blocks: DataFrame, window_lengths: Sequence[int] = RESOLUTIONS_SECONDS
) -> DataFrame:
    """Compute the monitor series for several window lengths in a single pass over the blocks."""
    base_totals = miner_totals(blocks, Windows(gcd(*window_lengths)))
    totals_by_resolution = base_totals.withColumn(
        "window_seconds",
        explode(lit(sorted(set(window_lengths))).cast("array<bigint>")),
    )
    totals_by_resolution = totals_by_resolution.withColumn(
        "window_start", floor_to_multiple("window_start", col("window_seconds"))
    )
    window_keys = ["window_seconds", "window_start"]
    return score_windows(
        sum_miner_totals(totals_by_resolution, window_keys), window_keys
    ).drop("total_rewards")


def compute_gini_with_idle_miners(blocks: DataFrame, windows: Windows) -> DataFrame:
    """Compute each window's Gini index over active miners and over all miners seen so far.

    In the latter, idle miners count as having zero rewards.
    """
    totals = miner_totals(blocks, windows).withColumn(
        "positive", greatest("total_rewards", lit(0))
    )
    metrics = compute_concentration(
        totals, WINDOW, "total_rewards", {"positive": F.sum}
    )
    first_seen = blocks.groupBy("miner").agg(
        windows.first_start(F.min("time")).alias("window_start")
    )
    new_miner_counts = first_seen.groupBy("window_start").agg(
        count("*").alias("newcomers")
    )
    timeline = metrics.join(new_miner_counts, "window_start", "full")
    timeline = with_running_aggregates(
        timeline, [], ["window_start"], seen_miners=running_sum("newcomers")
    )
    # Every idle miner moves each positive total up by one rank.
    rank_weighted_sum = (
        col("ranked") + units("positive") * (col("seen_miners") - col("holders")) * 2
    )
    return timeline.filter("holders is not null").select(
        *WINDOW,
        col("holders").alias("active_miners"),
        "seen_miners",
        col("gini_index").alias("active_gini"),
        rounded_gini(rank_weighted_sum, col("seen_miners"), col("held")).alias(
            "seen_gini"
        ),
    )
