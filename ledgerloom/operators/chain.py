"""Operators for finding pending block heights and filtering documents to the main chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerloom.operators.keyed import deduplicate_matching, present_in

# The default maximum height to ingest, and the number of heights in each fetch batch.
DEFAULT_HEIGHT_LIMIT = 1_000_000
HEIGHTS_PER_FETCH = 10_000


def height_between(after: int | None, limit: int | None) -> Column:
    """Return a predicate for `after < height <= limit`. None leaves that side unbounded."""
    is_after = lit(True) if after is None else col("height") > after
    return is_after if limit is None else is_after & (col("height") <= limit)


def get_max_height(df: DataFrame, if_empty: int = -1) -> int:
    """Return the maximum `height`, or `if_empty` if there is none."""
    max_height = df.agg(F.max("height")).first()[0]
    return if_empty if max_height is None else max_height


def pending_heights(
    block_index: DataFrame, last_height: int, limit: int | None = DEFAULT_HEIGHT_LIMIT
) -> DataFrame:
    """Return each height after `last_height` up to the chain tip or inclusive limit, with its indexed hash, if any.

    `round_no` is the one-based number of the fetch batch, with 10,000 heights per batch.
    """
    tip_height = get_max_height(block_index, if_empty=last_height)
    end_height = tip_height if limit is None else min(tip_height, limit)
    heights = block_index.sparkSession.range(
        last_height + 1, max(end_height, last_height) + 1
    ).selectExpr(
        "id as height",
        f"(id - ({last_height + 1})) div {HEIGHTS_PER_FETCH} + 1 as round_no",
    )
    return heights.join(
        block_index.filter(height_between(last_height, end_height)), "height", "left"
    )


def get_main_chain_blocks(raw_blocks: DataFrame, block_index: DataFrame) -> DataFrame:
    """Return the block documents whose hash is in the index, deduplicated by hash."""
    return deduplicate_matching(raw_blocks, block_index, "hash")


def stale_blocks(blocks: DataFrame, block_index: DataFrame) -> DataFrame:
    """Return blocks superseded by a competing block: their height is in the index, but their hash is not."""
    return blocks.join(block_index, "hash", "left_anti").join(
        block_index, "height", "left_semi"
    )


def filter_confirmed(transactions: DataFrame, block_index: DataFrame) -> DataFrame:
    """Return the transaction documents whose block is on the main chain. Duplicates are kept."""
    return present_in(
        transactions, block_index.select(col("hash").alias("blockhash")), ["blockhash"]
    )
