"""Partition sizing for graphs with integer node IDs.

Spark sizes tasks and broadcasts by compressed bytes. A row of integers takes five to ten bytes compressed
but ten times that in a sort or hash table, so typical settings load millions of rows into one task's memory.
"""

from __future__ import annotations

import re
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from ledgerloom.session import configured

ROWS_PER_TASK = 250_000

_MAX_BYTES_BY_SETTING = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 * 2**20,
    "spark.sql.autoBroadcastJoinThreshold": 2**20,
}


def task_count(row_count: int) -> int:
    """Return the number of tasks to use for `row_count` rows."""
    return row_count // ROWS_PER_TASK + 1


def scale_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily scale the partition count with `row_count` to bound task size, keeping stricter session settings."""
    settings = {
        name: str(max_bytes)
        for name, max_bytes in _MAX_BYTES_BY_SETTING.items()
        if _parse_byte_size(spark.conf.get(name)) > max_bytes
    }
    if task_count(row_count) > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings["spark.sql.shuffle.partitions"] = str(task_count(row_count))
    # With union output partitioning enabled, one task would process the same partition of every union branch.
    return configured(spark, {**settings, "spark.sql.unionOutputPartitioning": "false"})


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)
