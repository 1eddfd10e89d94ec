"""Skew-tolerant joins and aggregations by key."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    greatest,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# Bloom filter size in 64-bit words, independent of the number of keys.
_BLOOM_FILTER_WORDS = 2**21
# Number of bits set per key, all within a single word.
_BLOOM_BITS_PER_KEY = 3


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, sorted by `order` and then by the remaining columns.

    Partial aggregation removes duplicates before the shuffle.
    """
    sort_cols = [
        *order,
        *(column for column in df.columns if column not in (*key_cols, *order)),
    ]
    if not sort_cols:
        return df.distinct()
    min_rows = df.groupBy(*key_cols).agg(F.min(struct(*sort_cols)).alias("_least"))
    return min_rows.select(
        *[column if column in key_cols else f"_least.{column}" for column in df.columns]
    )


def skew_join(
    df: DataFrame, aggregated_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to one that was just aggregated by the join key.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a
    shuffle, but a plain join would reuse the aggregation's partitioning. Replacing the aggregated
    side's key with an equivalent expression forces a separate shuffle.
    """
    return df.join(
        aggregated_df.withColumns({column: greatest(column, column) for column in on}),
        list(on),
        how,
    )


def present_in(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in `other`, using a semi join that tolerates skew on either side."""
    return skew_join(df, other.select(*on).distinct(), on, "left_semi")


def deduplicate_matching(
    documents: DataFrame, keys_df: DataFrame, key_col: str
) -> DataFrame:
    """Return one document per key that is also in `keys_df`, filtering before deduplication."""
    return present_in(documents, keys_df, [key_col]).dropDuplicates([key_col])


def sieve(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Prefilter `df` without shuffling it, using a fixed-size blocked Bloom filter built from `keys_df`.

    All matching rows are kept. The false positive rate is about 1 in 100 at 10 million keys and 1 in 8 at 30 million.
    """
    key_hash = xxhash64(key_col)
    word_index = pmod(
        shiftright(key_hash, 6 * _BLOOM_BITS_PER_KEY), lit(_BLOOM_FILTER_WORDS)
    )
    bit_offsets = [
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BLOOM_BITS_PER_KEY)
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    ]
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(reduce(lambda a, b: a.bitwiseOR(b), masks)).alias("_bits")
    )
    all_bits_set = reduce(
        operator.and_, [col("_bits").bitwiseAND(mask) != 0 for mask in masks]
    )
    return df.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & all_bits_set,
        "left_semi",
    )


def with_group_totals(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window function, this does not require a group to fit in one task."""
    totals = df.groupBy(*by).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return skew_join(df, totals, by)


def build_key_filter(
    keys_df: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large stored table to the distinct keys in `keys_df`.

    `keys_df` should be cheap to read, such as a staged table. Spark broadcasts it when it is small
    enough, which avoids shuffling the stored table; otherwise both sides are shuffled. A range predicate
    on the first key column is pushed down to the scan, skipping most files when it is a height or time.
    """
    keys_df, leading_col = keys_df.select(*on), col(on[0])
    in_range = leading_col.between(
        *keys_df.agg(F.min(leading_col), F.max(leading_col)).first()
    )
    return lambda df: df.filter(in_range).join(keys_df, list(on), "left_semi")
