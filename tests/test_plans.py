"""Tests for the physical plan properties that let jobs scale to large or skewed data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from ledgerloom.catalog import JOBS
from ledgerloom.operators.keyed import (
    build_key_filter,
    present_in,
    sieve,
    with_group_totals,
)
from ledgerloom.session import configured
from ledgerloom.sources.dataset import Dataset
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, samples, as_on_a_cluster):
    return lambda name: get_physical_plan(JOBS[name](spark, str(samples / "sf0.001")))


def test_history_filters_are_pushed_down_to_both_scans(plan):
    plan_text = plan("history_query")
    assert "GreaterThanOrEqual(val,1.00000000)" in plan_text
    assert "GreaterThanOrEqual(time,1546473600)" in plan_text
    assert "blockhash" not in plan_text


def test_monitor_reads_three_columns_in_single_scan(plan):
    plan_text = plan("monitor")
    assert plan_text.count("ReadSchema") == 1
    assert (
        "ReadSchema: struct<time:bigint,miner:string,rewards:decimal(16,8)>"
        in plan_text
    )


def test_daily_top_n_applies_partial_limit_before_shuffle(plan):
    assert "row_number(), 10, Partial" in plan("largest_transactions")


@pytest.mark.parametrize(
    "name",
    ["monitor", "seen_miner_gini", "address_statement", "height_gaps", "chart_series"],
)
def test_plan_avoids_single_task_bottlenecks_and_python_operators(plan, name):
    plan_text = plan(name)
    for operator in (
        "SinglePartition",
        "collect_list",
        "CartesianProduct",
        "Broadcast",
        "Python",
    ):
        assert operator not in plan_text


@pytest.mark.parametrize("keys", [2, 5000])
def test_key_range_is_pushed_down_for_any_key_count(spark, samples, keys):
    key_filter = build_key_filter(spark.range(keys).toDF("height"), ["height"])
    assert f"LessThanOrEqual(height,{keys - 1})" in get_physical_plan(
        key_filter(Dataset(spark, str(samples / "sf0.001")).blocks)
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, as_on_a_cluster):
    candidate_ids = {
        row.id
        for row in sieve(
            spark.range(100_000), spark.range(0, 100_000, 50), "id"
        ).collect()
    }
    assert set(range(0, 100_000, 50)) <= candidate_ids and len(candidate_ids) < 2020


@pytest.mark.parametrize(
    "join",
    [
        lambda df: with_group_totals(df, ["key"], size=count("*")),
        lambda df: present_in(df, df, ["key"]),
    ],
    ids=["with_group_totals", "present_in"],
)
def test_skewed_join_key_is_split_across_partitions(spark, as_on_a_cluster, join):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 5 = 0, id, -1) as key", "xxhash64(id) as payload"
    )
    with configured(spark, skew_conf):
        partition_counts = (
            join(skewed_df)
            .groupBy(spark_partition_id())
            .agg(count("*").alias("rows"), F.max("payload"))
            .collect()
        )
    assert sum(partition.rows for partition in partition_counts) == 200_000
    assert max(partition.rows for partition in partition_counts) < 50_000
