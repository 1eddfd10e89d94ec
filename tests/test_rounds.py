"""Tests that each load round commits the expected changes and reads only its own rows. All chains are synthetic."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest

from ledgerloom.catalog import JOBS
from ledgerloom.plans.ingest import exports
from ledgerloom.plans.ingest.load import (
    HELD_BACK,
    LOADED_HASHES,
    LoadBatch,
    build_load_batch,
    store,
)
from ledgerloom.schemas import BTC_BLOCK, LEDGER_TABLES, REJECTED_ROWS, json_name
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.topics import FolderTopics
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    to_sorted_rows,
    stages_run,
    stopping_at,
    write_tables,
)
from tests.tangled import generate_fuzz_tables

BLOCKS, TRANSFERS, STORED = 5, 200, 3000


def write_spaced_chain(export_dir, spacing):
    """Write blocks `spacing` heights apart, plus existing transactions whose keys interleave with the new ones."""
    outputs = [{"value": Decimal(1), "n": 0, "scriptpubkey": {"addresses": ["A"]}}]
    blocks, documents = [], []
    for block_no in range(BLOCKS):
        txids = [f"{n}-{block_no}" for n in range(TRANSFERS + 1)]
        blocks.append(
            (f"b{block_no}", block_no * spacing, 0, len(txids), txids, None, 1.0)
        )
        inputs = [{"coinbase": "00"}, *({"txid": txid, "vout": 0} for txid in txids)]
        documents += [
            (txid, f"b{block_no}", 0, [tx_input], outputs, 1)
            for txid, tx_input in zip(txids, inputs)
        ]
    return write_tables(
        export_dir,
        block_index=[(block[1], block[0]) for block in blocks],
        raw_blocks=blocks,
        raw_transactions=documents,
        btc_tx_meta=[(f"{n}-stored", "earlier", 0) for n in range(STORED)],
    )


@pytest.mark.parametrize(
    "job", ["ledger_sink", "ledger_resume", "fanout_sink", "ledger_backfill"]
)
def test_more_rounds_do_not_read_more_rows(spark, tmp_path, job):
    results, input_counts = [], []
    for spacing in (1, 10_000):
        export_dir = write_spaced_chain(tmp_path / str(spacing), spacing)
        with stages_run(spark) as stages:
            results.append(to_sorted_rows(JOBS[job](spark, export_dir).drop("height")))
        input_counts.append(sum(stage.inputRecords() for stage in stages))
    assert results[0] and results[0] == results[1]
    assert input_counts[1] < 1.1 * input_counts[0]


@pytest.mark.parametrize("least_block_wins", [False, True])
def test_backfill_commits_match_per_round_merges(spark, tmp_path, least_block_wins):
    tables = generate_fuzz_tables(seed=3)
    export = Dataset(
        spark,
        write_tables(
            tmp_path / "export", **{**tables, "btc_block": tables["btc_block"][:20]}
        ),
    )
    backfill_ledger, merged_ledger = (
        Ledger.copy_of(export, str(tmp_path / name)) for name in ("loaded", "merged")
    )
    exports.backfill(
        export,
        backfill_ledger,
        after=-1,
        heights_per_round=200,
        least_block_wins=least_block_wins,
    )
    index_df = export.block_index.selectExpr("*", "height div 200 as round_no")
    full_batch = build_load_batch(index_df, export.raw_blocks, export.raw_transactions)
    for round_no in range(2):
        round_batch = LoadBatch(
            *(df.filter(f"round_no = {round_no}") for df in vars(full_batch).values())
        )
        store(
            round_batch,
            merged_ledger,
            f"round-{round_no}",
            least_block_wins=least_block_wins,
        )

    def get_commit_history(table):
        return [
            to_sorted_rows(table.changes(label).signed()) for label in table.labels()
        ]

    for spec in (*LEDGER_TABLES, LOADED_HASHES, HELD_BACK, REJECTED_ROWS):
        assert get_commit_history(backfill_ledger[spec]) == get_commit_history(
            merged_ledger[spec]
        )


@pytest.mark.parametrize(
    ("least_block_wins", "changes"),
    [(False, [(7, 1)]), (True, [(7, 1), (7, -1), (5, 1)])],
)
def test_later_round_replaces_block_row_only_when_keeping_minimum(
    spark, tmp_path, least_block_wins, changes
):
    # Deliberately malformed: three blocks share one coinbase, and their heights do not match the index.
    outputs = [{"value": Decimal(1), "n": 0, "scriptpubkey": {"addresses": ["A"]}}]
    export_dir = write_tables(
        tmp_path / "export",
        block_index=[(n, f"b{n}") for n in range(3)],
        raw_blocks=[
            (f"b{n}", height, 0, 1, ["c"], None, 1.0)
            for n, height in enumerate((7, 5, 6))
        ],
        raw_transactions=[("c", "b0", 0, [{"coinbase": "00"}], outputs, 1)],
    )
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    exports.backfill(
        Dataset(spark, export_dir),
        ledger,
        heights_per_round=1,
        least_block_wins=least_block_wins,
    )
    assert_rows_equal(
        ledger[BTC_BLOCK].changes_between(0, 3).signed().select("height", "sign"),
        changes,
    )
    assert_rows_equal(
        ledger.rows().select("table_name"), [("btc_block",), ("btc_tx_meta",)]
    )


def test_recording_round_does_not_scan_previous_records(spark, tmp_path, monkeypatch):
    scanned_paths = []
    original_scan = KeyedTable._scan

    def spy_scan(table, paths):
        scanned_paths.extend(paths if table.spec is exports.LOAD_ROUNDS else [])
        return original_scan(table, paths)

    monkeypatch.setattr(KeyedTable, "_scan", spy_scan)
    report_df = JOBS["ledger_load_rounds"](spark, write_spaced_chain(tmp_path, 10_000))
    expected_running_totals = [(n, n * (TRANSFERS + 1)) for n in range(1, BLOCKS + 1)]
    assert_rows_equal(
        report_df.select("round_no", "transactions_so_far"), expected_running_totals
    )
    # Each record is scanned twice: by its own commit and by the report.
    assert len(scanned_paths) == 2 * BLOCKS


def test_committing_and_recording_round_triggers_no_spark_job(
    spark, tmp_path, monkeypatch
):
    commits = []
    original_commit = KeyedTable.commit_marked

    def spy_commit(table, label, rows):
        with stages_run(spark) as stages:
            changes = original_commit(table, label, rows)
        commits.append((table.spec.name, len(stages)))
        return changes

    monkeypatch.setattr(KeyedTable, "commit_marked", spy_commit)
    exports.backfill(
        Dataset(spark, write_spaced_chain(tmp_path, 10_000)),
        Ledger(spark, str(tmp_path / "ledger")),
    )
    assert_rows_equal(
        commits,
        [
            (spec.name, 0)
            for spec in (*LEDGER_TABLES, LOADED_HASHES, exports.LOAD_ROUNDS)
        ]
        * BLOCKS,
    )


def test_interrupted_load_hides_uncommitted_rounds_and_retry_completes_both_sinks(
    spark, tmp_path
):
    export = Dataset(spark, write_spaced_chain(tmp_path / "export", 10_000))
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    rows_per_round = (1, TRANSFERS + 1, TRANSFERS, TRANSFERS)

    def count_sink_rows():
        return [
            (ledger[spec].read().count(), topics.read(spec.name).count())
            for spec in LEDGER_TABLES
        ]

    with stopping_at("load_rounds"):
        exports.backfill(export, ledger, topics=topics)
    assert count_sink_rows() == [(row_count, row_count) for row_count in rows_per_round]
    assert not list(tmp_path.glob("ledger/*/_pending*"))
    exports.backfill(export, ledger, topics=topics)
    assert count_sink_rows() == [
        (BLOCKS * row_count, BLOCKS * row_count) for row_count in rows_per_round
    ]
    rounds_df = ledger[exports.LOAD_ROUNDS].read()
    assert_rows_equal(
        rounds_df.select("block_rows", "meta_rows", "vin_rows", "vout_rows"),
        [rows_per_round] * BLOCKS,
    )


def test_each_topic_is_parsed_with_its_table_schema(spark, tmp_path):
    plan_text = get_physical_plan(
        JOBS["fanout_sink"](spark, write_spaced_chain(tmp_path, 1))
    )
    json_schemas = re.findall(
        r"from_json\(StructField\(items(.*?)__end_of_text", plan_text
    )
    fields = [
        re.findall(r"StructField\((\w+),VariantType", schema) for schema in json_schemas
    ]
    assert sorted(fields) == sorted(
        [json_name(column) for column in spec.columns] for spec in LEDGER_TABLES
    )
