"""Build the ledger from a node's index entries, blocks and transactions, which may arrive in any order.

Each export file is read once. Spark's state store holds the transaction documents keyed by txid and
emits a document on arrival and whenever a block references it. Each micro-batch processes only the
blocks affected by new events, so a stale block, which never gets an index entry, is not reprocessed.

The state also tracks whether a transaction was already stored or is referenced by multiple blocks.
If neither is true, it cannot be in the ledger's history, so the history lookup is skipped.
"""

from __future__ import annotations

import re
import sys
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    lit,
    regexp_extract,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.files import BATCH_BYTES
from ledgerloom.operators.chain import height_between
from ledgerloom.operators.flatten import explode_block_txids
from ledgerloom.operators.keyed import skew_join, deduplicate_by_key, union_by_name
from ledgerloom.plans.ingest.load import LoadBatch, summarize_loaded_blocks, store
from ledgerloom.schemas import (
    AMOUNT_TYPE,
    BLOCK_INDEX,
    BTC_BLOCK,
    LEDGER_TABLES,
    RAW_BLOCKS,
    RAW_TRANSACTIONS,
    REJECTED_ROWS,
    TableSpec,
    table,
)
from ledgerloom.scratch import scratch_scope, stage
from ledgerloom.session import configured, run_concurrently
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.keyed_table import Commit, generate_commit_label
from ledgerloom.sources.ledger import Ledger, parse_table_versions
from ledgerloom.sources.merging import insert_absent, upsert
from ledgerloom.sources.topics import Topics
from ledgerloom.streaming.runner import StreamJob, start_foreach_batch

_BLOCK_TYPE = (
    "struct<hash: string, height: bigint, time: bigint, ntx: int, tx: array<string>>"
)
_DOCUMENT_TYPE = f"struct<{RAW_TRANSACTIONS.ddl}>"
_EVENT_SCHEMA = f"entry struct<{BLOCK_INDEX.ddl}>, block {_BLOCK_TYPE}, document {_DOCUMENT_TYPE}, is_shared boolean"

COMMITTED_BLOCKS = table(
    "committed_blocks",
    ["hash"],
    hash="string",
    height="bigint",
    time="bigint",
    ntx="int",
    transactions="bigint",
    miner="string",
    rewards=AMOUNT_TYPE,
    inputs="bigint",
    outputs="bigint",
    nonstandard="bigint",
)
# `block` holds the block document until the block is committed.
BLOCK_STATUS = table(
    "block_status",
    ["hash"],
    hash="string",
    height="bigint",
    status="string",
    received="bigint",
    missing="array<string>",
    indexed_height="bigint",
    block=_BLOCK_TYPE,
)
# Transactions buffered for uncommitted blocks. `height` comes from the block document.
# `since` is the earliest micro-batch that could have written the transaction to the ledger; null means no lower bound.
PENDING_DOCUMENTS = table(
    "pending_documents",
    ["height", "hash", "txid"],
    height="bigint",
    hash="string",
    txid="string",
    document=_DOCUMENT_TYPE,
    since="string",
)
# Txids already in the ledger when the follower was first created. The commit label records the table versions then.
STORED_TXIDS = table("stored_txids", ["txid"], txid="string")

_HOLD_REASON_BY_STATUS = {
    "no_list": "no_transaction_list",
    "waiting": "missing_transactions",
}
# Let Spark prune sources that a branch of `arrivals` filters out entirely. This is off by default because
# pruning could drop a watermark or stateful operator, but `arrivals` has neither.
_SOURCE_PRUNING_SETTINGS = {
    "spark.sql.optimizer.pruneFiltersCanPruneStreamingSubplan": "true"
}


def arrivals(export: Dataset, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Union an export's three streams. Blocks have a lower rate limit because each references many transactions."""
    streams = [
        ("entry", export.stream(BLOCK_INDEX, batch_bytes)),
        (
            "block",
            export.stream(RAW_BLOCKS, max(batch_bytes // 64, 1)).select(
                "hash", "height", "time", "ntx", "tx"
            ),
        ),
        ("document", export.stream(RAW_TRANSACTIONS, batch_bytes)),
        *(("bad_line", lines) for lines in export.bad_lines(streaming=True)),
    ]
    return union_by_name(
        stream.select(struct("*").alias(event_type)) for event_type, stream in streams
    )


class ChainFollower(StreamJob):
    """Write each main-chain block above `after` to the ledger and topics as soon as all its data has arrived.

    Late data is never dropped. A complete block above `limit` is deferred until a run with a higher limit.
    """

    def __init__(
        self,
        ledger: Ledger,
        topics: Topics | None,
        after: int | None = None,
        limit: int | None = None,
    ) -> None:
        self.folder = ledger.folder
        self.ledger = ledger
        self.topics = topics
        self.after, self.limit = after, limit
        self.committed = ledger[COMMITTED_BLOCKS]
        self.statuses = ledger[BLOCK_STATUS]
        self.pending = ledger[PENDING_DOCUMENTS]
        ledger[STORED_TXIDS].seed(
            ledger.rows().select("txid").dropna().distinct(), ledger.versions()
        )
        self._stored_version = parse_table_versions(ledger[STORED_TXIDS].labels()[0])

    def start(self, stream: DataFrame, live: bool = True) -> StreamingQuery:
        """Load deferred blocks that are now within the limit, then resume the `arrivals` stream from its checkpoint."""
        if not self._released().isEmpty():
            with scratch_scope():
                self._process(
                    self.ledger.spark.createDataFrame([], _EVENT_SCHEMA), "released"
                )
        blocks = stream.filter("block is not null").select("block.*")
        txid_refs = [
            stream.select("document.txid", "document"),
            explode_block_txids(blocks).selectExpr("txid", "hash as claimed_by"),
            self.ledger[STORED_TXIDS]
            .additions(sys.maxsize)
            .selectExpr("txid", "'the ledger' as claimed_by"),
        ]
        by_txid = union_by_name(txid_refs).filter("txid is not null").groupBy("txid")
        is_shared = F.min("claimed_by") != F.max("claimed_by")
        documents = by_txid.agg(
            first("document", ignorenulls=True).alias("document"),
            is_shared.alias("is_shared"),
        )
        events = union_by_name(
            [
                stream.filter("document is null"),
                documents.filter("document is not null").drop("txid"),
            ]
        )
        with configured(stream.sparkSession, _SOURCE_PRUNING_SETTINGS):
            return start_foreach_batch(
                events,
                f"{self.folder}/follower_checkpoint",
                live,
                self._process,
                mode="update",
            )

    def result(self) -> DataFrame:
        """Return one row per block committed so far."""
        return self.committed.read()

    def progress(self) -> DataFrame:
        """Return the status, received transaction count and missing txids for each block hash seen."""
        return self.statuses.read().select(
            "hash", "height", "status", "received", "missing"
        )

    def _process(self, events: DataFrame, label: str) -> None:
        # Writes are idempotent and statuses are updated last, so an interrupted batch is safe to retry.
        # Each retry gets a new label because a higher limit may have made more blocks eligible.
        events = stage(events)
        label = generate_commit_label(label)
        if "bad_line" in events.columns:
            bad_lines = (
                events.filter("bad_line is not null").select("bad_line.*").distinct()
            )
            upsert(self.ledger[REJECTED_ROWS], bad_lines, label)
        since = when(~col("is_shared"), label)
        documents = events.select(
            "document.txid", "document", since.alias("since")
        ).filter("txid is not null")
        affected_blocks = stage(self._touched(events, documents))
        blocks = affected_blocks.filter("block is not null").select("block.*")
        pending_docs = self.pending.lookup(blocks, ["height", "hash"])
        # The state store emits each document once per batch, so only pending documents can duplicate a txid.
        available_docs = documents
        if not self.pending.is_blank():
            pending_docs = stage(pending_docs)
            available_docs = union_by_name(
                [
                    documents.withColumn("is_new", lit(True)),
                    pending_docs.select(*documents.columns),
                ]
            )
            available_docs = deduplicate_by_key(
                available_docs, ["txid"], ["is_new", "since"]
            ).drop("is_new")
        new_statuses = stage(self._judged(affected_blocks, available_docs))

        complete_blocks = new_statuses.filter("status = 'committed'")
        matched_docs = stage(
            self._placed(new_statuses, available_docs), by=["is_loadable"]
        )
        loadable_docs = matched_docs.filter("is_loadable")
        deferred_docs = matched_docs.filter("not is_loadable")
        load_batch = self._delivery(new_statuses, loadable_docs)
        writes = [
            partial(
                store,
                load_batch,
                self._recalled(loadable_docs, label),
                label,
                self.topics,
                least_block_wins=True,
            ),
            partial(
                upsert,
                self.committed,
                summarize_loaded_blocks(load_batch).select(*COMMITTED_BLOCKS.columns),
                label,
            ),
            partial(insert_absent, self.pending, deferred_docs, label),
        ]
        run_concurrently(self.ledger.spark, writes)
        upsert(
            self.statuses,
            new_statuses.withColumn(
                "block", expr("if(status = 'committed', null, block)")
            ),
            label,
        )
        self.pending.commit(
            f"{label}.loaded",
            removed=pending_docs.join(complete_blocks, "hash", "left_semi"),
        )

    def _recalled(self, loadable_docs: DataFrame, label: str) -> Ledger:
        """Return a view of the ledger that skips commits that cannot contain any of these transactions."""
        if all(self.ledger[spec].is_blank() for spec in LEDGER_TABLES):
            return self.ledger
        batch_id_pattern = rf"{label.partition('.')[0]}\.([0-9]+)-"
        batch_ids = coalesce(
            regexp_extract("since", batch_id_pattern, 1).try_cast("bigint"), lit(-1)
        )
        (min_batch_id,) = loadable_docs.agg(
            coalesce(F.min(batch_ids), lit(sys.maxsize))
        ).first()

        def should_skip(spec: TableSpec, commit: Commit) -> bool:
            if spec is BTC_BLOCK or min_batch_id < 0:
                return False
            batch_match = re.search(batch_id_pattern, commit.label)
            return (
                int(batch_match[1]) < min_batch_id
                if batch_match
                else commit.number <= self._stored_version[spec]
            )

        return self.ledger.skipping(should_skip)

    def _released(self) -> DataFrame:
        return (
            self.statuses.read()
            .filter("status = 'above_limit'")
            .filter(height_between(None, self.limit))
        )

    def _touched(self, events: DataFrame, documents: DataFrame) -> DataFrame:
        """Return the uncommitted hashes affected by this batch, with their new or stored `indexed_height` and `block`."""
        is_new = height_between(self.after, None)
        entries = (
            events.select("entry.*")
            .filter(is_new)
            .selectExpr("hash", "height as indexed_height")
        )
        blocks = (
            events.select("block.hash", "block.height", "block")
            .filter(is_new)
            .drop("height")
        )
        missing_txids = (
            self.statuses.read()
            .filter("status != 'committed'")
            .select("hash", explode("missing").alias("txid"))
        )
        hashes_with_new_docs = missing_txids.join(
            documents, "txid", "left_semi"
        ).select("hash")
        updates = union_by_name(
            [entries, blocks, hashes_with_new_docs, self._released().select("hash")]
        ).filter("hash is not null")
        merged = union_by_name(
            [updates, self.statuses.lookup(updates.select("hash").distinct())]
        ).groupBy("hash")
        merged = merged.agg(
            F.min("indexed_height").alias("indexed_height"),
            first("block", ignorenulls=True).alias("block"),
            F.max("status").alias("status"),
        )
        return merged.filter("status is distinct from 'committed'").drop("status")

    def _judged(
        self, affected_blocks: DataFrame, available_docs: DataFrame
    ) -> DataFrame:
        """Compute the new status row for each affected block. Reads only the documents' txids, not their payloads."""
        received_txids = available_docs.selectExpr("txid", "true as has_arrived")
        block_txids = skew_join(
            explode_block_txids(affected_blocks.select("block.*")),
            received_txids,
            ["txid"],
            "left",
        )
        tx_stats = block_txids.groupBy("hash").agg(
            count("has_arrived").alias("received"),
            count("*").alias("entries"),
            sort_array(
                collect_list(when(col("has_arrived").isNull(), col("txid")))
            ).alias("missing"),
        )
        status = (
            when(col("block").isNull(), "no_block")
            .when(col("indexed_height").isNull(), "not_indexed")
            .when(col("block.tx").isNull(), "no_list")
            .when(col("received") < col("entries"), "waiting")
            .when(~height_between(None, self.limit), "above_limit")
            .otherwise("committed")
        )
        height = coalesce("indexed_height", "block.height")
        blocks_with_stats = affected_blocks.join(tx_stats, "hash", "left").withColumn(
            "height", height
        )
        filled_columns = {
            "received": coalesce("received", lit(0)),
            "missing": coalesce("missing", array()),
        }
        return blocks_with_stats.withColumns(
            {"status": status, **filled_columns}
        ).select(*BLOCK_STATUS.columns)

    @staticmethod
    def _placed(new_statuses: DataFrame, available_docs: DataFrame) -> DataFrame:
        """Return each document once if any complete block lists it (`is_loadable`), plus once per pending block that does.

        Only pending rows have a `height` and `hash`. Matching is done on txids first, so documents are joined only once.
        """
        blocks = new_statuses.selectExpr(
            "block.*", "status = 'committed' as is_loadable"
        )
        pending_key_columns = [
            when(~col("is_loadable"), col(column)).alias(column)
            for column in ("height", "hash")
        ]
        txid_refs = (
            explode_block_txids(blocks, "is_loadable")
            .select("txid", "is_loadable", *pending_key_columns)
            .distinct()
        )
        return skew_join(txid_refs, available_docs, ["txid"])

    @staticmethod
    def _delivery(new_statuses: DataFrame, loadable_docs: DataFrame) -> LoadBatch:
        attempted_blocks = new_statuses.filter(
            col("status").isin("committed", *_HOLD_REASON_BY_STATUS)
        )
        heights = attempted_blocks.selectExpr(
            "height", "hash", "if(status = 'committed', 'loaded', status) as status"
        )
        heights = deduplicate_by_key(heights, ["height"], ["status"]).withColumn(
            "reason", col("status")
        )
        batch_dfs = (
            heights.replace(_HOLD_REASON_BY_STATUS, subset="reason"),
            new_statuses.filter("status = 'committed'").select("block.*"),
            loadable_docs.select("document.*"),
        )
        return LoadBatch(*(df.withColumn("round_no", lit(1)) for df in batch_dfs))
