"""Tests for running aggregates over groups that span multiple partitions."""

from __future__ import annotations

import random
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc_nulls_last,
    lit,
    spark_partition_id,
)

from ledgerloom.operators.ordered import (
    preceding_max,
    group_sum,
    mark_median_values,
    row_number,
    running_max,
    running_sum,
    with_running_aggregates,
)
from tests.support import assert_rows_equal, create_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize("by", [["group"], []])
def test_running_aggregates_match_window_functions(spark, by):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot"] * 9 + ["a", "b", None]), n, rng.choice([None, -4, 0, n]))
        for n in range(600)
    ]
    df = create_df(
        spark, "group string, n int, value int", [*rows, ("only nulls", -1, None)]
    )
    order_by = [desc_nulls_last("value"), "n"]
    aggregates = {
        "number": row_number(),
        "sum": running_sum("value"),
        "max": running_max("n"),
        "before": preceding_max("n"),
        "whole": group_sum("value"),
    }
    window = Window.partitionBy(*by).orderBy(*order_by)
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.sum("value").over(window),
        F.max("n").over(window),
        F.max("n").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.sum("value").over(Window.partitionBy(*by)),
    )
    assert_rows_equal(
        with_running_aggregates(df, by, order_by, **aggregates), expected_df
    )


def test_running_aggregates_split_single_group_across_partitions(spark):
    numbered_df = with_running_aggregates(
        spark.range(80_000).withColumn("group", lit("hot")),
        ["group"],
        ["id"],
        number=row_number(),
    )
    partition_counts = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count_if(col("number") == col("id") + 1))
        .collect()
    )
    assert sum(row_count for _, row_count in partition_counts) == 80_000
    assert max(row_count for _, row_count in partition_counts) < 40_000


def test_medians_are_exact(spark):
    rng = random.Random(5)
    groups = {
        size: [rng.randrange(-3, size) for _ in range(size)] for size in range(1, 40)
    }
    value_counts = [
        (size, value, count)
        for size, values in groups.items()
        for value, count in Counter(values).items()
    ]
    marked_df = mark_median_values(
        create_df(spark, "size int, value int, count bigint", value_counts),
        ["size"],
        "value",
        "count",
    )
    expected = [(size, float(median(values))) for size, values in groups.items()]
    assert_rows_equal(marked_df.groupBy("size").avg("middle"), expected)
