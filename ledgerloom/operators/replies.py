"""Parse the node's RPC replies, as logged by the fetcher, into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, coalesce, col, lit, when

from ledgerloom.functions.strict_json import as_scalar
from ledgerloom.operators.documents import (
    decode_blocks,
    decode_transactions,
    with_parsed_json,
)

# The node's RPC methods.
GET_CHAIN_INFO = "getblockchaininfo"
GET_BLOCK_HASH = "getblockhash"
GET_BLOCK = "getblock"
GET_TRANSACTION = "getrawtransaction"


def is_error_reply() -> Column:
    """Return whether the node reported an error."""
    return coalesce(col("stderr") != "", lit(False))


def reply_text() -> Column:
    """Return the reply text, or null if the call failed."""
    return when(~is_error_reply(), col("stdout"))


def requested_height() -> Column:
    """Return the height passed to `getblockhash`, or null for other methods and arguments that aren't all digits."""
    is_valid_request = (col("method") == GET_BLOCK_HASH) & col("argument").rlike(
        r"\A[0-9]+\z"
    )
    return when(is_valid_request, col("argument").try_cast("bigint"))


def tip_replies(replies: DataFrame) -> DataFrame:
    """Return `getblockchaininfo` replies with the reported `tip` height, if any."""
    parsed = with_parsed_json(
        _filter_by_method(replies, GET_CHAIN_INFO), reply_text(), ["blocks"]
    )
    return parsed.withColumn("tip", as_scalar(col("json.blocks"), "bigint")).drop(
        "json"
    )


def hash_replies(replies: DataFrame) -> DataFrame:
    """Return `getblockhash` replies with the requested `height` and the `hash` (null unless it is 64 hex digits)."""
    trimmed = btrim(reply_text(), lit(" \t\r\n"))
    block_hash = when(trimmed.rlike(r"\A[0-9a-fA-F]{64}\z"), trimmed)
    return _filter_by_method(replies, GET_BLOCK_HASH).withColumns(
        {
            "height": requested_height(),
            "hash": block_hash,
            "readable": block_hash.isNotNull(),
        }
    )


def block_replies(replies: DataFrame) -> DataFrame:
    """Parse `getblock` replies into raw_blocks columns, keyed by the requested hash."""
    return decode_blocks(
        _filter_by_method(replies, GET_BLOCK), reply_text()
    ).withColumn("hash", col("argument"))


def transaction_replies(replies: DataFrame) -> DataFrame:
    """Parse `getrawtransaction` replies into raw_transactions columns, keyed by the requested txid."""
    return decode_transactions(
        _filter_by_method(replies, GET_TRANSACTION), reply_text()
    ).withColumn("txid", col("argument"))


def reply_status(is_valid: Column) -> Column:
    """Classify a decoded reply as 'error', 'unreadable', 'invalid' or 'ok', given a validity predicate."""
    return (
        when(is_error_reply(), "error")
        .when(~col("readable"), "unreadable")
        .when(is_valid, "ok")
        .otherwise("invalid")
    )


def _filter_by_method(replies: DataFrame, method: str) -> DataFrame:
    return replies.filter(col("method") == method)
