"""Serialization of ledger records to and from topic messages, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
)

from ledgerloom.functions.strict_json import decimal, is_missing, as_scalar, decode_utf8
from ledgerloom.operators.documents import with_column_once, with_parsed_json
from ledgerloom.schemas import (
    AMOUNT_TYPE,
    LEDGER_TABLES,
    TableSpec,
    json_name,
    get_ledger_table,
)


class RecordFormat:
    """The ledger table schema and `required` columns that a consumer expects on a topic.

    By default all columns are required and the topic is named after the table.
    """

    def __init__(
        self,
        spec: TableSpec,
        required: Sequence[str] | None = None,
        topic: str | None = None,
    ) -> None:
        self.spec = spec
        self.required = [
            column for column in spec.columns if required is None or column in required
        ]
        self.topic = topic or spec.name


LEDGER_FORMATS = tuple(RecordFormat(spec) for spec in LEDGER_TABLES)


def encode(df: DataFrame, table_name: str) -> DataFrame:
    """Add message columns to each ledger row: `topic`, a null `key` and a UTF-8 JSON `value`."""
    record = struct(
        *[
            col(column).alias(json_name(column))
            for column in get_ledger_table(table_name).columns
        ]
    )
    return df.withColumns(
        {
            "topic": lit(table_name),
            "key": lit(None).cast("binary"),
            "value": to_json(record).cast("binary"),
        }
    )


def decode(
    messages: DataFrame, formats: Sequence[RecordFormat] = LEDGER_FORMATS
) -> DataFrame:
    """Add the typed columns of each message's ledger table, setting `reason` and `field` for invalid messages.

    `reason` is the first applicable error: 'unknown_topic', 'unreadable' (not a single UTF-8 JSON
    object), 'missing_field' or 'wrong_type'. For the last two, `field` names the first offending field.
    """
    types = {
        column: sql_type
        for fmt in formats
        for column, sql_type in fmt.spec.types.items()
    }
    fields = {column: col(f"json.{json_name(column)}") for column in types}
    topic = col("topic")

    def parse_column(column: str) -> Column:
        column_topics = [fmt.topic for fmt in formats if column in fmt.spec.types]
        if types[column] != AMOUNT_TYPE:
            return when(
                topic.isin(column_topics), as_scalar(fields[column], types[column])
            )
        reparsed = from_json(col("value").cast("string"), f"{column} {AMOUNT_TYPE}")[
            column
        ]
        return when(
            topic.isin(column_topics), decimal(fields[column], AMOUNT_TYPE, reparsed)
        )

    def dispatch_by_topic(build_expr: Callable[[RecordFormat], Column]) -> Column:
        return coalesce(*[when(topic == fmt.topic, build_expr(fmt)) for fmt in formats])

    def find_first_invalid_field(is_invalid: Callable[[str], Column]) -> Column:
        invalid_fields = array(
            *[when(is_invalid(column), json_name(column)) for column in types]
        )
        return get(
            F.filter("required", lambda name: array_contains(invalid_fields, name)), 0
        )

    required = dispatch_by_topic(
        lambda fmt: lit([json_name(column) for column in fmt.required])
    )
    is_complete = dispatch_by_topic(
        lambda fmt: expr(
            " and ".join(f"`{column}` is not null" for column in fmt.required)
        )
    )
    missing_field = find_first_invalid_field(lambda column: is_missing(fields[column]))
    error = (
        when(is_complete, None)
        .when(col("required").isNull(), _make_error("unknown_topic"))
        .when(col("json").isNull(), _make_error("unreadable"))
        .when(missing_field.isNotNull(), _make_error("missing_field", missing_field))
        .otherwise(
            _make_error(
                "wrong_type",
                find_first_invalid_field(lambda column: col(column).isNull()),
            )
        )
    )
    parsed = with_parsed_json(
        messages, decode_utf8(col("value")), map(json_name, types)
    )
    decoded = parsed.withColumns(
        {"required": required, **{column: parse_column(column) for column in types}}
    )
    return with_column_once(decoded, "fault", error).select(
        *messages.columns, *types, "fault.reason", "fault.field"
    )


def valid_records(
    messages: DataFrame, formats: Sequence[RecordFormat] = LEDGER_FORMATS
) -> DataFrame:
    """Decode messages from the given formats' topics and keep those with all required columns."""
    return (
        decode(filter_by_topic(messages, formats), formats)
        .filter("reason is null")
        .drop("reason", "field")
    )


def filter_by_topic(messages: DataFrame, formats: Sequence[RecordFormat]) -> DataFrame:
    """Return messages whose topic matches one of the given formats."""
    return messages.filter(col("topic").isin([fmt.topic for fmt in formats]))


def _make_error(reason: str, field: Column | None = None) -> Column:
    return struct(lit(reason).alias("reason"), lit(field).cast("string").alias("field"))
