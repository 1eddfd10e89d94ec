"""Parse the node's block and transaction JSON documents into typed columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    expr,
    from_json,
    get,
    regexp_replace,
    struct,
    transform,
    try_variant_get,
    when,
)

from ledgerloom.functions.strict_json import (
    decimal,
    is_missing,
    as_struct_array,
    once,
    parse_object,
    as_string_array,
    as_scalar,
    was_rounded,
)
from ledgerloom.schemas import (
    AMOUNT_TYPE,
    RAW_BLOCKS,
    RAW_TRANSACTIONS,
    TableSpec,
    json_name,
)

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Parsing a decimal with a huge exponent would take minutes, even from a string. Replacing each match with its
# capture groups preserves field names, empties all other strings and removes such exponents.
_NON_AMOUNT_PATTERN = rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")|[eE][+-]?0*+[0-9]{{5,}}+'


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Predicate pushdown copies a projected expression into every filter pushed past it, but Spark
    can't push a filter past the generator used here.
    """
    return df.withColumn(name, explode(array(value)))


def with_parsed_json(df: DataFrame, text: Column, fields: Iterable[str]) -> DataFrame:
    """Add a `json` column with the given fields as variants, or null if `text` is not a single JSON object."""
    return with_column_once(df, "json", parse_object(text, fields))


def decode_blocks(df: DataFrame, text: Column) -> DataFrame:
    """Add the raw_blocks columns and a `readable` flag that is true if `text` is a JSON object.

    Fields and array elements that are missing or have the wrong type become null.
    """
    return _decode(df, text, RAW_BLOCKS, tx=as_string_array(col("json.tx")))


def decode_transactions(df: DataFrame, text: Column) -> DataFrame:
    """Add the raw_transactions columns and a `readable` flag, following the same rules as `decode_blocks`."""
    vin = transform(
        as_struct_array(col("json.vin"), ["coinbase", "txid", "vout"]), _decode_input
    )
    raw_outputs = as_struct_array(
        col("json.vout"), ["value", "n", json_name("scriptpubkey")]
    )
    vout = once(raw_outputs, lambda outputs: _decode_outputs(outputs, text))
    return _decode(df, text, RAW_TRANSACTIONS, vin=vin, vout=vout)


def exported_blocks(lines: DataFrame) -> DataFrame:
    """Parse each line as a block document. Invalid lines get a `reason` and keep their raw text in `record`."""
    return _validate_records(
        decode_blocks(lines, col("value")), RAW_BLOCKS, ["hash", "height", "time"]
    )


def exported_transactions(lines: DataFrame) -> DataFrame:
    """Parse each line as a transaction document. Invalid lines get a `reason` and keep their raw text in `record`."""
    return _validate_records(
        decode_transactions(lines, col("value")),
        RAW_TRANSACTIONS,
        ["txid", "vin", "vout"],
    )


def _validate_records(
    decoded: DataFrame, spec: TableSpec, required_cols: list[str]
) -> DataFrame:
    documents = with_column_once(decoded, "document", struct(*spec.columns)).select(
        "document.*", "readable", "value"
    )
    is_incomplete = expr(" or ".join(f"{column} is null" for column in required_cols))
    reason = when(~col("readable"), "unreadable").when(is_incomplete, "missing_field")
    rejected_record = when(reason.isNotNull(), col("value"))
    return documents.select(
        *spec.columns, rejected_record.alias("record"), reason.alias("reason")
    )


def _decode(
    df: DataFrame, text: Column, spec: TableSpec, **array_cols: Column
) -> DataFrame:
    scalar_cols = {
        column: as_scalar(col("json")[json_name(column)], sql_type)
        for column, sql_type in spec.types.items()
        if column not in array_cols
    }
    parsed = with_parsed_json(df, text, map(json_name, spec.columns))
    return parsed.withColumns(
        {**scalar_cols, **array_cols, "readable": col("json").isNotNull()}
    ).drop("json")


def _decode_input(item: Column) -> Column:
    fields = struct(
        # Any value marks a coinbase, so cast this field to a string regardless of its type.
        try_variant_get(item["coinbase"], "$", "string").alias("coinbase"),
        as_scalar(item["txid"], "string").alias("txid"),
        as_scalar(item["vout"], "int").alias("vout"),
    )
    return when(item.isNotNull(), fields)


def _decode_outputs(items: Column, text: Column) -> Column:
    cleaned = regexp_replace(text, _NON_AMOUNT_PATTERN, "$1$2$3")
    reparsed = when(
        exists(items["value"], was_rounded),
        from_json(cleaned, f"vout array<struct<value: {AMOUNT_TYPE}>>"),
    )
    exact_amounts = reparsed["vout"]["value"]
    return once(
        exact_amounts,
        lambda amounts: transform(
            items, lambda item, i: _decode_output(item, get(amounts, i))
        ),
    )


def _decode_output(item: Column, exact_amount: Column) -> Column:
    script = item[json_name("scriptpubkey")]
    addresses = as_string_array(try_variant_get(script, "$.addresses", "variant"))
    fields = struct(
        decimal(item["value"], AMOUNT_TYPE, exact_amount).alias("value"),
        as_scalar(item["n"], "int").alias("n"),
        when(~is_missing(script), struct(addresses.alias("addresses"))).alias(
            "scriptpubkey"
        ),
    )
    return when(item.isNotNull(), fields)
