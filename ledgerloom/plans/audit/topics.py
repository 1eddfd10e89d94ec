"""Topic-to-ledger reconciliation and message latency metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_subtract,
    when,
)

from ledgerloom.functions.arithmetic import floor_to_multiple
from ledgerloom.functions.calendar import SECONDS_PER_HOUR, arrival_seconds
from ledgerloom.operators.keyed import union_by_name
from ledgerloom.operators.messages import RecordFormat, valid_records
from ledgerloom.operators.ordered import (
    mark_median_values,
    running_max,
    with_running_aggregates,
)
from ledgerloom.operators.records import union_ledger_tables
from ledgerloom.schemas import BTC_BLOCK, LEDGER_TABLES, LEDGER_TYPES, TableSpec
from ledgerloom.scratch import stage


def reconcile(messages: DataFrame, tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Count each table's keys by reconciliation status: 'table_only', 'topic_only', 'matching' or 'differing'."""
    key_cols = [
        column
        for column in LEDGER_TYPES
        if any(column in spec.key for spec in LEDGER_TABLES)
    ]
    payload = struct(*[column for column in LEDGER_TYPES if column not in key_cols])
    topic_records = valid_records(messages).selectExpr(
        "topic as table_name", *LEDGER_TYPES, "true as is_message"
    )
    table_records = union_ledger_tables(tables).withColumn("is_message", lit(False))
    status = (
        when(~bool_or("is_message"), "table_only")
        .when(bool_and("is_message"), "topic_only")
        .when(F.min(payload) == F.max(payload), "matching")
        .otherwise("differing")
    )
    records = union_by_name([topic_records, table_records]).groupBy(
        "table_name", *key_cols
    )
    records = records.agg(
        status.alias("status"), count_if("is_message").alias("messages")
    )
    return records.groupBy("table_name", "status").agg(
        count("*").alias("records"),
        F.sum("messages").alias("messages"),
        count_if(col("messages") > 1).alias("replayed"),
    )


def compute_block_latency(
    messages: DataFrame, grace_seconds: int = 2 * SECONDS_PER_HOUR
) -> DataFrame:
    """Compute lag statistics and counts of new, replayed, out-of-order and late block messages per arrival hour."""
    arrival_time = arrival_seconds()
    blocks = valid_records(messages, [RecordFormat(BTC_BLOCK, ["hash", "time"])])
    message = struct("timestamp", "message_id", "time", "hour_start")
    hourly_arrivals = blocks.withColumn(
        "hour_start", floor_to_multiple(arrival_time, SECONDS_PER_HOUR)
    ).groupBy("hash", "hour_start")
    hourly_arrivals = stage(
        hourly_arrivals.agg(F.min(message).alias("first"), count("*").alias("messages"))
    )

    first_arrivals = (
        hourly_arrivals.groupBy("hash")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    first_arrivals = with_running_aggregates(
        first_arrivals, [], ["timestamp", "message_id"], newest=running_max("time")
    )
    lag_counts = first_arrivals.groupBy(
        "hour_start", try_subtract(arrival_time, "time").alias("lag")
    ).agg(
        count("*").alias("firsts"),
        count_if(col("newest") > col("time")).alias("out_of_order"),
    )
    lag_counts = mark_median_values(lag_counts, ["hour_start"], "lag", "firsts")

    def sum_or_zero(value: Column | str) -> Column:
        return coalesce(F.sum(value), lit(0))

    return (
        union_by_name([lag_counts, hourly_arrivals.select("hour_start", "messages")])
        .groupBy("hour_start")
        .agg(
            sum_or_zero("firsts").alias("firsts"),
            (sum_or_zero("messages") - sum_or_zero("firsts")).alias("replays"),
            sum_or_zero("out_of_order").alias("out_of_order"),
            sum_or_zero(when(col("lag") > grace_seconds, col("firsts"))).alias("late"),
            F.min("lag").alias("min_lag"),
            avg("middle").alias("median_lag"),
            F.max("lag").alias("max_lag"),
        )
    )
