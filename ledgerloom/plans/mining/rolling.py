"""Concentration over a sliding window of block heights, with a step of one height.

Exploding each block into all 144 of its windows before a shuffle would inflate the data 144 times.
Instead, heights are grouped into window-sized buckets, and each block is replicated to the (at most
two) buckets whose windows include it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    greatest,
    least,
    sequence,
)

from ledgerloom.functions.arithmetic import floor_to_multiple
from ledgerloom.operators.concentration import compute_concentration

BLOCKS_PER_DAY = 144


def compute_rolling_concentration(
    blocks: DataFrame, length: int = BLOCKS_PER_DAY
) -> DataFrame:
    """Compute the monitor's concentration metrics at each stored height, over the trailing `length` heights.

    The shuffle key is the bucket (`stretch`) and miner, so a height with many competing blocks is
    spread across the cluster.
    """
    height = col("height")
    bucket_starts = array_distinct(
        array(
            floor_to_multiple(height, length),
            floor_to_multiple(height + (length - 1), length),
        )
    )
    bucketed_blocks = blocks.select(
        explode(bucket_starts).alias("stretch"), "height", "miner", "rewards"
    )
    height_totals = bucketed_blocks.groupBy("stretch", "height", "miner")
    height_totals = height_totals.agg(
        F.sum("rewards").alias("rewards"), count("*").alias("blocks")
    )
    # Rows are exploded after this shuffle, so set the partition count to stop AQE coalescing small partitions.
    height_totals = height_totals.repartition(
        int(bucketed_blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "stretch",
        "miner",
    )
    window_ends = sequence(
        greatest("height", "stretch"), least("height", "stretch") + (length - 1)
    )
    window_totals = (
        height_totals.withColumn("last_height", explode(window_ends))
        .groupBy("stretch", "last_height", "miner")
        .agg(
            F.sum("rewards").alias("rewards"),
            F.sum("blocks").alias("blocks"),
            F.max("height").alias("height"),
        )
    )
    metrics = compute_concentration(
        window_totals, ["last_height"], "rewards", {"blocks": F.sum, "height": F.max}
    )
    stored_height_metrics = metrics.filter("height = last_height")
    return stored_height_metrics.selectExpr(
        "height", "blocks", "holders as miners", "gini_index", "max_hash_rate"
    )
