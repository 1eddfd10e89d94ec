"""Strict JSON decoding.

`from_json` alone is lenient: it coerces 5 to a string and "5" to an amount, and ignores trailing
content after the first value. Ledger data must not be coerced, so fields are parsed as variants
and accepted only if their JSON type matches the declared type.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    sha2,
    size,
    struct,
    substring_index,
    transform,
    try_validate_utf8,
    try_variant_get,
    when,
)

_END_SENTINEL = "__end_of_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse top-level `fields` into a struct of variants. Return null unless the text is exactly one JSON object.

    The text is parsed as the first element of an array that ends with a sentinel. Truncated input or trailing
    content either corrupts the array or displaces the sentinel. The input can't forge the sentinel, which
    contains the input's own hash.
    """
    fields_ddl = ", ".join(f"`{field}`: variant" for field in (*fields, _END_SENTINEL))

    def parse(text_with_digest: Column) -> Column:
        sentinel = concat(
            lit(f',{{"{_END_SENTINEL}":"'), text_with_digest["digest"], lit('"}]}')
        )
        wrapped_json = concat(lit('{"items":['), text_with_digest["text"], sentinel)
        parsed = from_json(
            wrapped_json,
            f"items array<struct<{fields_ddl}>>, broken string",
            _STRICT_JSON_OPTIONS,
        )
        return once(
            parsed,
            lambda result: extract_single_item(result, text_with_digest["digest"]),
        )

    def extract_single_item(result: Column, digest: Column) -> Column:
        items = result["items"]
        is_valid = (
            result["broken"].isNull()
            & (size(items) == 2)
            & (get(items, 1)[_END_SENTINEL].try_cast("string") == digest)
        )
        return when(is_valid, get(items, 0))

    return once(
        text,
        lambda raw: once(
            struct(raw.alias("text"), sha2(raw, 256).alias("digest")), parse
        ),
    )


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind an expensive expression to a lambda variable, so it is evaluated once however often `func` uses it."""
    return transform(array(value), func)[0]


def is_missing(value: Column) -> Column:
    """Return whether a field is absent or JSON null."""
    return value.isNull() | is_variant_null(value)


def as_scalar(value: Column, sql_type: str) -> Column:
    """Cast a JSON scalar to a string, integer or other numeric type. Return null on type mismatch or overflow."""
    variant_type = schema_of_variant(value)
    if sql_type == "string":
        type_matches = variant_type == "STRING"
    elif sql_type in ("int", "bigint"):
        type_matches = variant_type == "BIGINT"
    else:
        type_matches = substring_index(variant_type, "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
    return when(type_matches, try_variant_get(value, "$", sql_type))


def was_rounded(value: Column) -> Column:
    """Return whether a variant holds a double with a magnitude between 1e-30 and 1e30.

    Variants store any number written in scientific notation as a double, which may lose precision.
    """
    return (schema_of_variant(value) == "DOUBLE") & F.abs(
        value.try_cast("double")
    ).between(1e-30, 1e30)


def decimal(value: Column, sql_type: str, reparsed: Column) -> Column:
    """Like `as_scalar`, but exact in any notation. `reparsed` parses the number as a decimal, only when needed."""
    return coalesce(when(was_rounded(value), reparsed), as_scalar(value, sql_type))


def as_string_array(value: Column) -> Column:
    """Cast a JSON array to strings, with null for non-string elements. Return null if it is not an array."""
    return transform(
        try_variant_get(value, "$", "array<variant>"),
        lambda item: as_scalar(item, "string"),
    )


def as_struct_array(value: Column, fields: Iterable[str]) -> Column:
    """Cast a JSON array to structs of variants, with null for non-objects. Return null if it is not an array."""
    fields_ddl = ", ".join(f"`{field}`: variant" for field in fields)
    return try_variant_get(value, "$", f"array<struct<{fields_ddl}>>")
