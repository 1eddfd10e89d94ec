"""Batch ingestion of a node export: backfill, incremental load and replay.

A load reads the export, compares it with the ledger and writes the new files in one pass. It then commits
them in rounds of ascending height, so a retry after a late failure can skip the completed rounds.
"""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, struct

from ledgerloom.functions.arithmetic import floor_div, amount_or_zero
from ledgerloom.operators.chain import (
    DEFAULT_HEIGHT_LIMIT,
    HEIGHTS_PER_FETCH,
    get_max_height,
    height_between,
)
from ledgerloom.operators.flatten import MISSING_FIELD, filter_valid_rows
from ledgerloom.operators.keyed import union_by_name
from ledgerloom.plans.ingest.load import (
    HELD_BACK,
    build_load_batch,
    summarize_loaded_blocks,
)
from ledgerloom.plans.ingest.rounds import RoundWriter
from ledgerloom.schemas import (
    BTC_BLOCK,
    BTC_TX_META,
    LEDGER_TABLES,
    REJECTED_ROWS,
    table,
)
from ledgerloom.scratch import scratch_scope, stage
from ledgerloom.session import run_concurrently
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.keyed_table import (
    ADDED,
    REMOVED,
    KeyedTable,
    PreparedCommits,
    generate_commit_label,
)
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.merging import upsert
from ledgerloom.sources.topics import Topics

log = logging.getLogger(__name__)

LOAD_ROUNDS = table(
    "load_rounds",
    ["first_height"],
    round_no="bigint",
    first_height="bigint",
    last_height="bigint",
    loaded_blocks="bigint",
    held_blocks="bigint",
    block_rows="bigint",
    meta_rows="bigint",
    vin_rows="bigint",
    vout_rows="bigint",
)


@dataclass(frozen=True)
class LoadProgress:
    """Result of a run: one row per attempted height, the last committed height and the loaded transaction count.

    `beyond_limit` counts the indexed heights that were skipped because they exceed the height limit.
    """

    heights: DataFrame
    last_height: int
    transactions: int
    beyond_limit: int
    seconds: float


def backfill(
    export: Dataset,
    ledger: Ledger,
    after: int | None = None,
    limit: int | None = None,
    topics: Topics | None = None,
    heights_per_round: int = HEIGHTS_PER_FETCH,
    least_block_wins: bool = True,
) -> None:
    """Load the main chain's blocks above `after` and up to `limit`, and record each round in `load_rounds`.

    The load is idempotent. For rounds already recorded, only the held-back heights are retried.
    """
    index = export.block_index.filter(height_between(after, limit))
    progress_table = ledger[LOAD_ROUNDS]
    record_malformed_lines(export, ledger)
    min_height, tip = index.agg(F.min("height"), F.max("height")).first()
    if tip is None:
        return
    after = min_height - 1 if after is None else after
    index = index.withColumn("round_no", _round_no(after, heights_per_round))

    def get_bounds(round_no: int) -> tuple[int, int]:
        return after + (round_no - 1) * heights_per_round + 1, min(
            after + round_no * heights_per_round, tip
        )

    # Safe to collect to the driver: there is only one entry per round.
    round_sizes = dict(index.groupBy("round_no").count().collect())
    progress_records = {
        record.first_height: record for record in progress_table.read().collect()
    }
    recorded_sizes = {
        (r.first_height, r.last_height): r.loaded_blocks + r.held_blocks
        for r in progress_records.values()
    }
    completed_rounds = [
        round_no
        for round_no, size in round_sizes.items()
        if recorded_sizes.get(get_bounds(round_no)) == size
    ]
    with scratch_scope():
        pending_heights = _exclude_loaded_heights(
            index, col("round_no").isin(completed_rounds), ledger
        )
        batch = build_load_batch(
            pending_heights, export.raw_blocks, export.raw_transactions
        )
        writer = RoundWriter(batch, ledger, least_block_wins)
        pending_rounds = {
            n: held_count
            for n, loaded_count, held_count in _collect_round_outcomes(batch.heights)
            if loaded_count or n not in completed_rounds
        }
        if not pending_rounds:
            return
        round_names = {
            round_no: f"round-from-{get_bounds(round_no)[0]}"
            for round_no in pending_rounds
        }
        inserted_counts = _count_inserted_rows(ledger, writer, round_names)
        progress_changes = []
        for round_no, held_count in pending_rounds.items():
            row_counts = [
                inserted_counts[round_no, spec.name] for spec in LEDGER_TABLES
            ]
            progress_changes.append(
                (
                    round_no,
                    *get_bounds(round_no),
                    round_sizes[round_no] - held_count,
                    held_count,
                    *row_counts,
                    ADDED,
                    round_no,
                )
            )
            if previous_record := progress_records.get(get_bounds(round_no)[0]):
                progress_changes.append((*previous_record, REMOVED, round_no))
        progress_commits = _prepare_progress_commits(progress_table, progress_changes)
        for round_no, name in round_names.items():
            writer.store(round_no, generate_commit_label(name), topics)
            progress_table.commit_marked(
                generate_commit_label(name), progress_commits.folders[round_no]
            )


def resume(
    export: Dataset,
    ledger: Ledger,
    topics: Topics | None = None,
    last: int | None = None,
    limit: int | None = DEFAULT_HEIGHT_LIMIT,
    heights_per_round: int = HEIGHTS_PER_FETCH,
) -> LoadProgress:
    """Load the heights after `last` (default: the ledger's maximum height) and retry held-back heights."""
    start_time = time.monotonic()
    if last is None:
        last = get_max_height(ledger[BTC_BLOCK].read())
    index = export.block_index.filter(height_between(None, limit))
    index = index.withColumn("round_no", _round_no(last, heights_per_round))
    pending_heights = _exclude_loaded_heights(index, col("height") <= last, ledger)

    record_malformed_lines(export, ledger)
    batch = build_load_batch(
        pending_heights, export.raw_blocks, export.raw_transactions
    )
    count_columns = ["transactions", "new_transactions", "inputs", "outputs"]
    summary = summarize_loaded_blocks(
        batch, ledger[BTC_TX_META].lookup(batch.transactions)
    )
    report = batch.heights.join(
        summary.select("hash", "round_no", *count_columns, "moved"),
        ["hash", "round_no"],
        "left",
    )
    report = report.fillna(0, count_columns).withColumn(
        "moved", amount_or_zero("moved")
    )
    report = stage(report.select("height", "hash", "status", *count_columns, "moved"))
    with scratch_scope():
        writer = RoundWriter(batch, ledger, least_block_wins=True)
        for round_no, _, _ in _collect_round_outcomes(batch.heights):
            writer.store(round_no, generate_commit_label("resume"), topics)
    if topics is not None:
        ledger.publish(topics)

    loaded_heights = report.filter("status = 'loaded'")
    last_height, transaction_count = loaded_heights.agg(
        greatest(F.max("height"), lit(last)), F.sum("transactions")
    ).first()
    beyond_limit = export.block_index.filter(
        ~height_between(None, limit) & (col("height") > last)
    ).count()
    progress = LoadProgress(
        report,
        last_height,
        transaction_count or 0,
        beyond_limit,
        time.monotonic() - start_time,
    )
    log.info(
        "committed up to height %d: %d transactions in %.1f s",
        last_height,
        progress.transactions,
        progress.seconds,
    )
    if beyond_limit:
        log.warning(
            "stopped short of the tip: %d indexed heights lie above the limit of %d",
            beyond_limit,
            limit,
        )
    return progress


def record_malformed_lines(export: Dataset, ledger: Ledger) -> None:
    """Upsert the malformed lines of a JSON export into the ledger's `rejected_rows`."""
    if bad_lines := export.bad_lines():
        upsert(
            ledger[REJECTED_ROWS],
            union_by_name(bad_lines).distinct(),
            generate_commit_label("lines"),
        )


def replay(export: Dataset, ledger: Ledger) -> DataFrame:
    """Merge the full export into the ledger and report the inserted, ignored and differing keys per table."""
    batch = build_load_batch(
        export.block_index, export.raw_blocks, export.raw_transactions
    )
    record_malformed_lines(export, ledger)
    label = generate_commit_label("replay")
    merge_tasks = [
        partial(_merge_table, ledger[spec], df, label)
        for spec, df in batch.rows().items()
    ]
    return union_by_name(run_concurrently(ledger.spark, merge_tasks))


def _round_no(after: int, heights_per_round: int) -> Column:
    """Return each height's round number, starting at 1 above `after`. Other heights are retries and get round 0."""
    if heights_per_round < 1:
        raise ValueError(f"a round needs at least one height, got {heights_per_round}")
    return greatest(floor_div(col("height") - after - 1, heights_per_round) + 1, lit(0))


def _exclude_loaded_heights(
    index: DataFrame, was_attempted: Column, ledger: Ledger
) -> DataFrame:
    retry_heights = index.filter(was_attempted).join(
        ledger[HELD_BACK].read(), "height", "left_semi"
    )
    return index.filter(~was_attempted).unionByName(retry_heights)


def _collect_round_outcomes(heights: DataFrame) -> list[tuple[int, int, int]]:
    """Return (round number, loaded height count, held-back height count) tuples, sorted by round."""
    is_loaded = col("status") == "loaded"
    return sorted(
        heights.groupBy("round_no")
        .agg(count_if(is_loaded), count_if(~is_loaded))
        .collect()
    )


def _count_inserted_rows(
    ledger: Ledger, writer: RoundWriter, round_names: Mapping[int, str]
) -> Counter[tuple[int, str]]:
    """Count net inserted keys per round and table, across the pending attempt and earlier ones with the same name."""
    deltas = [writer.signs()]
    for spec in LEDGER_TABLES:
        attempts = [
            (n, label)
            for label in ledger[spec].labels()
            for n, name in round_names.items()
            if f"{name}-" in label
        ]
        for round_no, label in attempts:
            changes = ledger[spec].changes(label).signed()
            deltas.append(
                changes.selectExpr(
                    f"bigint({round_no}) as round_no",
                    f"'{spec.name}' as table_name",
                    "sign",
                )
            )
    totals = (
        union_by_name(deltas).groupBy("round_no", "table_name").sum("sign").collect()
    )
    return Counter(
        {
            (round_no, table_name): key_count
            for round_no, table_name, key_count in totals
        }
    )


def _prepare_progress_commits(
    progress_table: KeyedTable, changes: Sequence[tuple]
) -> PreparedCommits:
    """Prepare `load_rounds` commits from tuples of (*row values, change type, round to commit in)."""
    arrow_table = pa.table(
        [list(values) for values in zip(*changes)],
        names=[*LOAD_ROUNDS.columns, "change", "in_round"],
    )
    return progress_table.prepare(
        progress_table.spark.createDataFrame(arrow_table), "in_round"
    )


def _merge_table(table: KeyedTable, offered: DataFrame, label: str) -> DataFrame:
    """Run an insert-only merge into one table and return a row of merge metrics."""
    key = table.spec.key
    row_struct = struct(*table.spec.columns)
    before = table.read()
    existing = stage(table.lookup(filter_valid_rows(offered)))
    inserted = table.commit(
        label, added=filter_valid_rows(offered).join(existing, key, "left_anti")
    ).added
    differing = (
        offered.filter(~col("reason").eqNullSafe(MISSING_FIELD))
        .join(existing.select(*key, row_struct.alias("stored")), key)
        .filter(row_struct != col("stored"))
        .select(*key)
        .distinct()
    )
    ignored = existing.select(*key).distinct()
    row_sets = {
        "before": before,
        "inserted": inserted,
        "ignored": ignored,
        "differing": differing,
        "after": table.read(),
    }
    return union_by_name(
        df.select(lit(name).alias("set")) for name, df in row_sets.items()
    ).selectExpr(
        f"'{table.spec.name}' as table_name",
        "count_if(set = 'before') as stored_rows",
        "count_if(set in ('inserted', 'ignored')) as offered_keys",
        "count_if(set = 'inserted') as inserted",
        "count_if(set = 'ignored') as ignored",
        "count_if(set = 'differing') as differing",
        "count_if(set = 'after') as final_rows",
    )
