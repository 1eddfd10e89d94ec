"""Ranks, running totals, medians and consecutive runs within groups of any size.

A window function sorts each group in one task, which fails when one address, day or miner holds
a third of the rows. `with_running_aggregates` computes the same results while distributing
skewed groups across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    expr,
    first,
    lit,
    spark_partition_id,
    when,
)

from ledgerloom.functions.arithmetic import column
from ledgerloom.scratch import stage


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate whose window frame spans from the group's first row to `reach` rows past the current one."""

    fold: Callable[[str], Column]
    value: Column
    reach: int = Window.currentRow

    @property
    def whole_group(self) -> bool:
        return self.reach == Window.unboundedFollowing


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a cumulative sum that includes the current row."""
    return RunningAggregate(F.sum, column(value))


def row_number() -> RunningAggregate:
    """Define a 1-based row number within each group."""
    return running_sum(lit(1))


def running_max(value: Column | str) -> RunningAggregate:
    """Define a cumulative maximum that includes the current row."""
    return RunningAggregate(F.max, column(value))


def preceding_max(value: Column | str) -> RunningAggregate:
    """Define a maximum over the preceding rows, which is null for the first row."""
    return RunningAggregate(F.max, column(value), -1)


def group_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over the entire group."""
    return RunningAggregate(F.sum, column(value), Window.unboundedFollowing)


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group, ordered by `order`, which must have no ties.

    Rows are range-partitioned by group and order into partitions of similar size. Each group's
    per-partition subtotals produce a carry-in row holding the aggregate of earlier partitions.
    A regular window function within each partition then computes the final values.
    """
    by = list(by) or ["_everything"]
    inputs = {name: aggregate.value for name, aggregate in aggregates.items()}
    partitioned = df.withColumn("_everything", lit(True)).repartitionByRange(
        *by, *order
    )
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    staged = stage(partitioned.withColumns({**inputs, "_slice": spark_partition_id()}))

    subtotals = staged.groupBy(*by, "_slice").agg(
        *[agg.fold(name).alias(name) for name, agg in aggregates.items()]
    )
    subtotal_window = Window.partitionBy(*by).orderBy("_slice")

    def compute_carry_in(name: str, aggregate: RunningAggregate) -> Column:
        if aggregate.whole_group:
            return aggregate.fold(name).over(
                subtotal_window.rowsBetween(Window.unboundedPreceding, aggregate.reach)
            )
        preceding = aggregate.fold(name).over(
            subtotal_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return when(F.row_number().over(subtotal_window) > 1, preceding)

    carry_in_rows = subtotals.withColumns(
        {
            name: compute_carry_in(name, aggregate)
            for name, aggregate in aggregates.items()
        }
    )
    carry_in_rows = carry_in_rows.dropna(how="all", subset=list(aggregates))

    combined = staged.withColumn("_real", lit(True)).unionByName(
        carry_in_rows, allowMissingColumns=True
    )
    partition_window = Window.partitionBy(*by, "_slice").orderBy(
        asc_nulls_first("_real"), *order
    )

    def compute_result(name: str, aggregate: RunningAggregate) -> Column:
        if aggregate.whole_group:
            return first(name).over(
                partition_window.rowsBetween(
                    Window.unboundedPreceding, Window.currentRow
                )
            )
        return aggregate.fold(name).over(
            partition_window.rowsBetween(Window.unboundedPreceding, aggregate.reach)
        )

    result = combined.withColumns(
        {
            name: compute_result(name, aggregate)
            for name, aggregate in aggregates.items()
        }
    )
    return result.filter("_real").select(*df.columns, *aggregates)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per group, ranked in `place`. Spark applies the group limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_rows = df.withColumn("place", rank).filter(col("place") <= n)
    return top_rows.withColumn("place", col("place").cast("bigint"))


def mark_median_values(
    value_counts: DataFrame, by: Sequence[str], value: str, count: str
) -> DataFrame:
    """Add `middle`, holding each group's middle values and null elsewhere; its mean is the exact median.

    `value_counts` must have one row per group and distinct value, with its frequency in the `count` column.
    """
    cumulative = with_running_aggregates(
        value_counts, by, [value], _through=running_sum(count), _all=group_sum(count)
    )
    is_middle = expr(f"2 * _through >= _all and 2 * (_through - `{count}`) <= _all")
    return cumulative.select(
        *value_counts.columns, when(is_middle, col(value)).alias("middle")
    )


def mark_consecutive_runs(
    df: DataFrame, by: Sequence[str], position: str, step: int = 1
) -> DataFrame:
    """Add a per-group `run` ID shared by rows whose distinct positions increase by `step` (gaps and islands)."""
    numbered = with_running_aggregates(df, by, [position], _number=row_number())
    return numbered.select(
        *df.columns, (col(position) - col("_number") * step).alias("run")
    )
