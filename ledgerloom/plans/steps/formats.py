"""Single-step jobs for serializing and parsing topic messages, node replies and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists

from ledgerloom.functions.documents import first_address
from ledgerloom.functions.strict_json import decode_utf8
from ledgerloom.operators.keyed import union_by_name
from ledgerloom.operators.messages import decode, encode, valid_records
from ledgerloom.operators.records import record_key
from ledgerloom.operators.replies import hash_replies, tip_replies
from ledgerloom.schemas import (
    LEDGER_TABLES,
    LEDGER_TYPES,
    TOPIC_MESSAGES,
    get_ledger_table,
)
from ledgerloom.scratch import allocate_job_folder
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.topics import FolderTopics
from ledgerloom.streaming.runner import create_stream_writer


def topic_source(
    spark: SparkSession, folder: str, topic: str = "btc_block"
) -> DataFrame:
    """Consume a topic and return each message value as a string, or null if it is not valid UTF-8."""
    messages = (
        Dataset(spark, folder).stream(TOPIC_MESSAGES).filter(col("topic") == topic)
    )
    decoded = messages.select("message_id", decode_utf8(col("value")).alias("value"))
    output_folder = allocate_job_folder(spark, "capture")
    create_stream_writer(decoded, f"{output_folder}/checkpoint", live=False).start(
        f"{output_folder}/texts", format="parquet"
    ).awaitTermination()
    return spark.read.schema(decoded.schema).parquet(f"{output_folder}/texts")


def topic_sink(spark: SparkSession, folder: str, table: str = "btc_block") -> DataFrame:
    """Publish a stored table to a new topic, then read back and return the decoded records."""
    spec = get_ledger_table(table)
    topics = FolderTopics(spark, allocate_job_folder(spark, "topics"))
    topics.publish(table, encode(Dataset(spark, folder).read(spec), table), "stored")
    return valid_records(topics.read(table)).select(*spec.columns)


def encoded_records(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each stored row to its JSON message payload."""
    dataset = Dataset(spark, folder)
    return union_by_name(
        encode(dataset.read(spec), spec.name).select(
            "topic", record_key(spec), col("value").cast("string")
        )
        for spec in LEDGER_TABLES
    )


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all messages, keeping invalid ones with their parseable fields and rejection reason."""
    return decode(Dataset(spark, folder).messages).select(
        "message_id", "topic", *LEDGER_TYPES, "reason"
    )


def polled_tips(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the tip height from each poll's JSON reply, returning null if it is missing or invalid."""
    return tip_replies(Dataset(spark, folder).node_replies).select("call_id", "tip")


def looked_up_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the requested height and trimmed hash from each hash lookup. Missing or invalid values become null."""
    return hash_replies(Dataset(spark, folder).node_replies).select(
        "call_id", "height", "hash"
    )


def present_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Flag which of the optional fields that control ingestion are present in each exported transaction."""
    return (
        Dataset(spark, folder)
        .raw_transactions.select(
            "txid",
            col("blockhash").isNotNull().alias("has_blockhash"),
            col("time").isNotNull().alias("has_time"),
            exists("vin", lambda tx_input: tx_input["coinbase"].isNotNull()).alias(
                "has_coinbase"
            ),
            exists(
                "vout", lambda tx_output: first_address(tx_output).isNotNull()
            ).alias("has_address"),
        )
        .distinct()
    )


def listed_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and the first and last txid of each exported block's transaction list."""
    return (
        Dataset(spark, folder)
        .raw_blocks.selectExpr(
            "hash",
            "array_size(tx) as listed",
            "get(tx, 0) as first_txid",
            "try_element_at(tx, -1) as last_txid",
        )
        .distinct()
    )
