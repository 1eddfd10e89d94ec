"""Assign integer node IDs so that iterative algorithms shuffle eight bytes per node instead of a hash or address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    monotonically_increasing_id,
    unhex,
    when,
)

from ledgerloom.scratch import stage


def assign_node_ids(df: DataFrame, column: str, in_order: bool = False) -> DataFrame:
    """Assign a unique, non-negative `node` ID to each distinct value of a column. Staging keeps the IDs stable.

    With `in_order`, the IDs preserve the order of the values, which requires a sort.
    """
    values = df.select(column).distinct()
    return stage(
        (values.orderBy(column) if in_order else values).withColumn(
            "node", monotonically_increasing_id()
        )
    )


def to_compact_bytes(column: str) -> Column:
    """Encode a string column as binary without collisions. Lowercase hex, such as a hash, takes half the space."""
    hex_bytes = unhex(column)
    raw_bytes = col(column).cast("binary")
    is_hex = lower(F.hex(hex_bytes)) == col(column)
    return (
        when(is_hex, concat(hex_bytes, lit(b"\x00")))
        .otherwise(concat(raw_bytes, lit(b"\x01")))
        .alias(column)
    )
