"""Mining concentration monitor: aggregate rewards per window and miner, then score each window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from ledgerloom.functions.arithmetic import floor_div, total
from ledgerloom.functions.calendar import HOURLY_WINDOWS, Windows
from ledgerloom.operators.concentration import compute_concentration
from ledgerloom.schemas import MONITOR_DATA, WIDE_INTEGER_TYPE

WINDOW = MONITOR_DATA.key

# The only block fields the monitor reads.
REWARD_FIELDS = ["miner", "rewards", "time"]

# Rejection reason for blocks whose window bounds would overflow a bigint.
TIME_OUT_OF_RANGE = "time_out_of_range"


def miner_totals(
    blocks: DataFrame,
    windows: Windows = HOURLY_WINDOWS,
    clock: Column | str = "time",
    sign: Column | None = None,
) -> DataFrame:
    """Aggregate `total_rewards`, `time_sum` and `blocks` per window and miner.

    `clock` is the time, in Unix seconds, used to assign a block to windows. Blocks with a `sign` of -1
    are subtracted. Sliding windows are built from pre-aggregated panes, so only pane totals are
    replicated across windows, not individual blocks. Blocks with out-of-range times are excluded;
    jobs that persist a series record them as rejects.
    """
    sign = lit(1) if sign is None else sign
    totals = blocks.filter(windows.can_hold(clock)).select(
        windows.pane(clock).alias("window_start"),
        "miner",
        (col("rewards") * sign).alias("total_rewards"),
        (col("time").cast(WIDE_INTEGER_TYPE) * sign).alias("time_sum"),
        sign.alias("blocks"),
    )
    totals = sum_miner_totals(totals, ["window_start"])
    if not windows.tumbling:
        exploded = totals.withColumn(
            "window_start", explode(windows.starts("window_start"))
        )
        totals = sum_miner_totals(exploded, ["window_start"])
    window_end = (col("window_start") + windows.seconds).alias("window_end")
    return totals.select(
        "window_start", window_end, "miner", "total_rewards", "time_sum", "blocks"
    )


def sum_miner_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum miner totals, grouped by the given columns and miner."""
    return totals.groupBy(*by, "miner").agg(
        total("total_rewards").alias("total_rewards"),
        F.sum("time_sum").alias("time_sum"),
        F.sum("blocks").alias("blocks"),
    )


def score_windows(totals: DataFrame, by: Sequence[str] = WINDOW) -> DataFrame:
    """Compute one row of concentration metrics per window from miner totals.

    `time` is the mean block timestamp, rounded down. `max_hash_rate` is the top miner's share
    of the rewards, used as a proxy for its share of the hash rate.
    """
    return compute_concentration(
        totals, by, "total_rewards", {"time_sum": F.sum, "blocks": F.sum}
    ).select(
        *by,
        floor_div("time_sum", col("blocks")).alias("time"),
        "gini_index",
        "max_hash_rate",
        "blocks",
        col("holders").alias("miners"),
        col("held").alias("total_rewards"),
    )


def monitor(
    blocks: DataFrame, windows: Windows = HOURLY_WINDOWS, clock: Column | str = "time"
) -> DataFrame:
    """Compute monitor_data rows for the given blocks. Empty windows are omitted."""
    return score_windows(miner_totals(blocks, windows, clock))
