"""Helpers for handling records from the four ledger tables in a common schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, to_json, when

from ledgerloom.operators.keyed import union_by_name
from ledgerloom.schemas import LEDGER_TYPES, TableSpec


def record_key(spec: TableSpec) -> Column:
    """Concatenate the table's key columns into a colon-separated string."""
    return concat_ws(":", *[col(column).cast("string") for column in spec.key]).alias(
        "record_key"
    )


def union_ledger_tables(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Union ledger tables, tagging rows with `table_name` and filling missing columns with null."""

    def align_schema(spec: TableSpec, df: DataFrame) -> DataFrame:
        columns = [
            column if column in spec.types else f"cast(null as {sql_type}) as {column}"
            for column, sql_type in LEDGER_TYPES.items()
        ]
        return df.selectExpr(f"'{spec.name}' as table_name", *columns)

    return union_by_name(align_schema(spec, df) for spec, df in tables.items())


def completeness_status(tx_count_col: str) -> Column:
    """Compare a transaction count with the block's `ntx` and return 'complete', 'short' or 'over'."""
    actual = col(tx_count_col)
    expected = col("ntx")
    return (
        when(actual == expected, "complete")
        .when(actual < expected, "short")
        .otherwise("over")
    )


def as_rejected(df: DataFrame, spec: TableSpec, *passthrough_cols: str) -> DataFrame:
    """Convert rows with a `reason` column to the rejected_rows schema, keeping `passthrough_cols`."""
    record = to_json(struct(*spec.columns), {"ignoreNullFields": "false"})
    return df.select(
        lit(spec.name).alias("table_name"),
        record.alias("record"),
        "reason",
        *passthrough_cols,
    )
