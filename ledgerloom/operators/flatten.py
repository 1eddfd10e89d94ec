"""Flatten nested block and transaction documents into rows for the four ledger tables.

Input documents must be distinct. Each row builder returns its table's columns plus `reason`: null
for a valid row, 'missing_field' for a row containing a null, and 'duplicate_key' when another row
with the same key sorts first. Input and output keys can only conflict within one document, so they
are deduplicated per document, without a shuffle.

`batch_cols` names the columns that identify a batch. They are preserved, and duplicates are detected per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    expr,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ledgerloom.functions.documents import (
    address_or_nonstandard,
    is_coinbase,
    miner,
    rewards,
)
from ledgerloom.operators.keyed import with_group_totals
from ledgerloom.schemas import BTC_BLOCK, BTC_TX_META, BTC_VIN, BTC_VOUT, TableSpec
from ledgerloom.scratch import stage

MISSING_FIELD = "missing_field"
DUPLICATE_KEY = "duplicate_key"


def explode_block_txids(blocks: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each block's distinct `tx` entries into rows with the block's fields, `position` and `txid`."""
    entries = posexplode(array_distinct("tx")).alias("position", "txid")
    return blocks.select("hash", "height", "time", "ntx", *extra_cols, entries)


def block_rows(
    blocks: DataFrame, transactions: DataFrame, *batch_cols: str
) -> DataFrame:
    """Build btc_block rows: one per coinbase that is listed in a block and whose first output has an address."""
    coinbases = transactions.filter(is_coinbase())
    coinbases = coinbases.select(
        "txid", *batch_cols, col("blockhash").alias("hash"), miner(), rewards()
    )
    joined = (
        explode_block_txids(blocks, *batch_cols)
        .drop("hash")
        .join(coinbases.filter("miner is not null"), ["txid", *batch_cols])
    )
    validated = stage(
        _validate_rows(
            joined.select(*BTC_BLOCK.columns, *batch_cols).distinct(),
            BTC_BLOCK,
            batch_cols,
        )
    )
    row = struct(*BTC_BLOCK.columns)
    complete = with_group_totals(
        filter_valid_rows(validated), [*BTC_BLOCK.key, *batch_cols], least=F.min(row)
    )
    return _validate_rows(
        complete, BTC_BLOCK, batch_cols, row != col("least")
    ).unionByName(validated.filter("reason is not null"))


def build_transaction_rows(transactions: DataFrame, *batch_cols: str) -> DataFrame:
    """Build btc_tx_meta rows: one per transaction, including coinbases."""
    return _validate_rows(transactions, BTC_TX_META, batch_cols)


def build_input_rows(transactions: DataFrame, *batch_cols: str) -> DataFrame:
    """Build btc_vin rows: one per input of a non-coinbase transaction. `vin_n` is the index of the spent output."""
    inputs = transform(
        "vin",
        lambda item: struct(
            item["txid"].alias("vin_txid"), item["vout"].alias("vin_n")
        ),
    )
    exploded = _explode_entries(transactions, inputs, ["vin_txid", "vin_n"], batch_cols)
    return _validate_rows(exploded, BTC_VIN, batch_cols, col("repeated"))


def build_output_rows(transactions: DataFrame, *batch_cols: str) -> DataFrame:
    """Build btc_vout rows: one per output of a non-coinbase transaction."""

    def build_entry(item: Column) -> Column:
        return struct(
            item["n"].alias("vout_n"),
            item["value"].isNull().alias("sorts_last"),
            item["value"].alias("val"),
            address_or_nonstandard(item).alias("addr"),
        )

    exploded = _explode_entries(
        transactions, transform("vout", build_entry), ["vout_n"], batch_cols
    )
    return _validate_rows(exploded, BTC_VOUT, batch_cols, col("repeated"))


def build_ledger_rows(
    blocks: DataFrame, transactions: DataFrame, *batch_cols: str
) -> dict[TableSpec, DataFrame]:
    """Build the candidate rows for each ledger table from blocks and their transactions."""
    return {
        BTC_BLOCK: block_rows(blocks, transactions, *batch_cols),
        BTC_TX_META: build_transaction_rows(transactions, *batch_cols),
        BTC_VIN: build_input_rows(transactions, *batch_cols),
        BTC_VOUT: build_output_rows(transactions, *batch_cols),
    }


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that passed validation: no missing fields and one row per key."""
    return df.filter("reason is null").drop("reason")


def find_invalid_transactions(transactions: DataFrame) -> DataFrame:
    """Find documents that would produce a rejected btc_tx_meta, btc_vin or btc_vout row, without flattening them."""

    def has_null_or_duplicate_key(
        array_col: str, key_func: Callable[[Column], Column]
    ) -> Column:
        return size(
            array_distinct(array_compact(transform(array_col, key_func)))
        ) < size(array_col)

    invalid_header = expr(
        " or ".join(f"{column} is null" for column in BTC_TX_META.columns)
    )
    # Use a string key because Spark deduplicates strings by hashing but compares structs pairwise.
    invalid_input = has_null_or_duplicate_key(
        "vin", lambda item: concat(item["txid"], lit(":"), item["vout"])
    )
    invalid_output = has_null_or_duplicate_key(
        "vout", lambda item: when(item["value"].isNotNull(), item["n"])
    )
    return transactions.filter(
        invalid_header | (~is_coinbase() & (invalid_input | invalid_output))
    )


def _explode_entries(
    transactions: DataFrame,
    entries: Column,
    key_fields: list[str],
    batch_cols: Sequence[str],
) -> DataFrame:
    """Explode the entries of non-coinbase transactions. `repeated` flags all but the smallest entry for each key."""

    def flag_duplicate(entry: Column, index: Column) -> Column:
        previous = get("entries", index - 1)
        same_key = struct(*[entry[field] for field in key_fields]) == struct(
            *[previous[field] for field in key_fields]
        )
        return entry.withField("repeated", same_key)

    sorted_entries = transactions.filter(~is_coinbase()).select(
        "txid", *batch_cols, sort_array(entries).alias("entries")
    )
    return sorted_entries.select(
        "txid", *batch_cols, inline(transform("entries", flag_duplicate))
    )


def _validate_rows(
    df: DataFrame,
    spec: TableSpec,
    batch_cols: Sequence[str],
    is_duplicate: Column | None = None,
) -> DataFrame:
    reason = when(
        expr(" or ".join(f"{column} is null" for column in spec.columns)), MISSING_FIELD
    )
    if is_duplicate is not None:
        reason = reason.when(is_duplicate, DUPLICATE_KEY)
    return df.select(*spec.columns, *batch_cols, reason.alias("reason"))
