"""Jobs that decode the fetcher's node RPC log, load it into the ledger and track progress."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    min_by,
    try_divide,
    unix_micros,
    when,
)

from ledgerloom.functions.documents import is_coinbase
from ledgerloom.functions.strict_json import parse_object
from ledgerloom.operators.keyed import deduplicate_by_key, union_by_name
from ledgerloom.operators.ordered import running_max, with_running_aggregates
from ledgerloom.operators.replies import (
    GET_TRANSACTION,
    reply_text,
    requested_height,
    block_replies,
    is_error_reply,
    hash_replies,
    reply_status,
    tip_replies,
    transaction_replies,
)
from ledgerloom.plans.ingest.load import (
    build_load_batch,
    summarize_loaded_blocks,
    store,
)
from ledgerloom.schemas import (
    AMOUNT_TYPE,
    NODE_REPLIES,
    RAW_BLOCKS,
    RAW_TRANSACTIONS,
    TableSpec,
    table,
)
from ledgerloom.scratch import stage
from ledgerloom.session import run_concurrently
from ledgerloom.sources.keyed_table import KeyedTable, generate_commit_label
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.merging import insert_absent

REJECTED_REPLIES = NODE_REPLIES.extended("rejected_replies", reason="string")
BLOCK_DOCUMENTS = table(
    "block_documents", ["call_id"], call_id="bigint", **RAW_BLOCKS.types
)
TRANSACTION_DOCUMENTS = table(
    "transaction_documents",
    ["call_id"],
    call_id="bigint",
    txid="string",
    blockhash="string",
    time="bigint",
    vin=RAW_TRANSACTIONS.types["vin"],
    vout=f"array<struct<value:{AMOUNT_TYPE},n:int,addresses:array<string>>>",
    is_coinbase="boolean",
)


def store_block_documents(replies: DataFrame, folder: str) -> DataFrame:
    """Decode every block reply into `block_documents` or `rejected_replies`, and return each with its status."""
    is_valid = expr(
        "height is not null and time is not null and forall(tx, txid -> txid is not null)"
    )
    return _store_documents(
        block_replies(replies).withColumn("status", reply_status(is_valid)),
        BLOCK_DOCUMENTS,
        folder,
    )


def store_transaction_documents(replies: DataFrame, folder: str) -> DataFrame:
    """Decode transaction replies into `transaction_documents` or `rejected_replies`, and return each with its status."""
    is_valid = expr(
        "forall(vin, item -> item is not null) and forall(vout, item -> item is not null)"
    )
    flat_outputs = expr(
        "transform(vout, item -> struct(item.value, item.n, item.scriptpubkey.addresses))"
    )
    decoded = transaction_replies(replies).withColumns(
        {
            "status": reply_status(is_valid),
            "is_coinbase": is_coinbase(),
            "vout": flat_outputs,
        }
    )
    return _store_documents(decoded, TRANSACTION_DOCUMENTS, folder)


def load_node_log(replies: DataFrame, ledger: Ledger) -> DataFrame:
    """Load the ledger from the first valid reply to each request, and report on every requested height."""
    decoded_replies = [
        hash_replies(replies).withColumn(
            "status", reply_status(expr("height is not null"))
        ),
        block_replies(replies).withColumn(
            "status", reply_status(expr("tx is not null"))
        ),
        transaction_replies(replies).withColumn(
            "status", reply_status(expr("vin is not null and vout is not null"))
        ),
    ]
    decoded_replies = run_concurrently(
        ledger.spark, [partial(_stage_decoded, decoded) for decoded in decoded_replies]
    )
    hashes, blocks, transactions = decoded_replies
    first_hash = min_by("hash", when(col("status") == "ok", col("call_id")))
    requested_heights = stage(
        hashes.filter("height is not null")
        .groupBy("height")
        .agg(first_hash.alias("hash"))
    )
    batch = build_load_batch(
        requested_heights,
        _get_first_valid_replies(blocks, RAW_BLOCKS),
        _get_first_valid_replies(transactions, RAW_TRANSACTIONS),
    )

    label = generate_commit_label("log")
    rejected_replies = union_by_name(map(_get_rejected_replies, decoded_replies))
    run_concurrently(
        ledger.spark,
        [
            partial(store, batch, ledger, label),
            partial(insert_absent, ledger[REJECTED_REPLIES], rejected_replies, label),
        ],
    )
    summary_columns = ["time", "ntx", "transactions", "miner", "rewards", "moved"]
    report = batch.heights.join(
        summarize_loaded_blocks(batch).select("hash", *summary_columns), "hash", "left"
    )
    return report.select("height", "hash", "status", *summary_columns)


def compute_poll_backlog(replies: DataFrame) -> DataFrame:
    """Return the chain tip, the run's highest requested height so far and the backlog at each successful poll."""
    polls = (
        tip_replies(replies)
        .filter("tip is not null")
        .select("call_id", "run_id", "called_at", "tip")
    )
    requests = replies.select(
        "call_id", "run_id", requested_height().alias("height")
    ).filter("height is not null")
    calls = with_running_aggregates(
        union_by_name([polls, requests]),
        ["run_id"],
        ["call_id"],
        last_height=running_max("height"),
    )
    return calls.filter("tip is not null").selectExpr(
        "call_id",
        "run_id",
        "called_at",
        "tip",
        "last_height",
        "greatest(tip, last_height) - last_height as backlog",
    )


def summarize_run_progress(replies: DataFrame) -> DataFrame:
    """Return each fetcher run's highest requested height, transaction, call and error counts, and throughput."""
    document = parse_object(when(col("method") == GET_TRANSACTION, reply_text()), [])
    runs = replies.groupBy("run_id").agg(
        F.max(requested_height()).alias("last_height"),
        count_distinct(when(document.isNotNull(), col("argument"))).alias(
            "transactions"
        ),
        count("*").alias("calls"),
        count_if(is_error_reply()).alias("error_calls"),
        F.min("called_at").alias("started_at"),
        (
            (unix_micros(F.max("called_at")) - unix_micros(F.min("called_at"))) / 1e6
        ).alias("elapsed_seconds"),
    )
    return runs.withColumn(
        "transactions_per_second", try_divide("transactions", "elapsed_seconds")
    )


def _store_documents(decoded: DataFrame, spec: TableSpec, folder: str) -> DataFrame:
    spark = decoded.sparkSession
    label = generate_commit_label("decode")
    decoded = _stage_decoded(decoded)
    is_ok = col("status") == "ok"
    targets = {
        spec: decoded.filter(is_ok),
        REJECTED_REPLIES: _get_rejected_replies(decoded),
    }
    run_concurrently(
        spark,
        [
            partial(insert_absent, KeyedTable(spark, folder, target_spec), df, label)
            for target_spec, df in targets.items()
        ],
    )
    call_id, request_key, *fields = spec.columns
    return decoded.select(
        call_id,
        request_key,
        "status",
        *[when(is_ok, col(field)).alias(field) for field in fields],
    )


def _stage_decoded(decoded: DataFrame) -> DataFrame:
    """Materialize the replies so they are parsed only once, keeping the raw text only for rejected ones."""
    return stage(
        decoded.withColumn("stdout", when(col("status") != "ok", col("stdout")))
    )


def _get_rejected_replies(decoded: DataFrame) -> DataFrame:
    return decoded.filter("status != 'ok'").selectExpr(
        *NODE_REPLIES.columns, "status as reason"
    )


def _get_first_valid_replies(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    valid_replies = decoded.filter("status = 'ok' and argument is not null").select(
        "call_id", *spec.columns
    )
    first_calls = deduplicate_by_key(
        valid_replies.select("call_id", *spec.key), spec.key
    )
    return valid_replies.join(first_calls, "call_id", "left_semi").drop("call_id")
