"""Tests for ingest side effects: stored rows, published messages, idempotency and failure recovery."""

from __future__ import annotations

import json
import random
from contextlib import nullcontext
from decimal import Decimal

import pytest

from ledgerloom.catalog import JOBS
from ledgerloom.cli import main
from ledgerloom.operators.chain import pending_heights
from ledgerloom.plans.history.extract import extract
from ledgerloom.plans.ingest import exports, node_log
from ledgerloom.plans.ingest.load import HELD_BACK
from ledgerloom.plans.ingest.rollback import roll_back_stale_blocks
from ledgerloom.plans.ingest.sql import LEDGER_BACKFILL_SQL, load_rounds
from ledgerloom.plans.spending.unspent import UnspentOutputs
from ledgerloom.schemas import (
    BLOCK_INDEX,
    BTC_BLOCK,
    BTC_VOUT,
    LEDGER_TABLES,
    MONITOR_SERIES_COLUMNS,
    RAW_BLOCKS,
    RAW_TRANSACTIONS,
    REJECTED_ROWS,
    json_name,
)
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.topics import FolderTopics
from ledgerloom.streaming.end_to_end import ingest_and_monitor_export
from ledgerloom.streaming.follower import ChainFollower, arrivals
from ledgerloom.streaming.monitor import LedgerMonitor
from ledgerloom.streaming.sql import STREAM_LEDGER_ASSEMBLY_SQL
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    to_sorted_rows,
    count_input_rows,
    stages_run,
    stopping_at,
    write_tables,
)
from tests.tangled import generate_fuzz_tables
from tests.worked_chain import (
    B100,
    B101,
    B102,
    EXPECTED_LEDGER,
    EXPECTED_SERIES,
    TRANSACTIONS,
    T,
    append_to_export,
    write_export,
)

TRANSACTIONS_WITHOUT_T2 = [
    document for document in TRANSACTIONS if document["txid"] != "t2"
]


@pytest.fixture
def ledger(spark, tmp_path):
    return Ledger(spark, str(tmp_path / "ledger"))


@pytest.fixture
def topics(spark, tmp_path):
    return FolderTopics(spark, str(tmp_path / "topics"))


@pytest.fixture
def export(spark, tmp_path):
    return Dataset(spark, write_export(tmp_path / "export"))


def parse_message_row(spec, payload):
    """Parse a message into a tuple with Python's JSON parser, asserting that its fields match the table schema."""
    fields = json.loads(payload, parse_float=Decimal)
    assert list(fields) == [json_name(column) for column in spec.columns]
    return tuple(fields.values())


def assert_chain_ingested(ledger, topics=None):
    for spec in LEDGER_TABLES:
        assert_rows_equal(ledger[spec].read(), EXPECTED_LEDGER[spec.name])
        if topics:
            messages = topics.read(spec.name).collect()
            assert_rows_equal(
                [parse_message_row(spec, message.value) for message in messages],
                EXPECTED_LEDGER[spec.name],
            )
            assert {message.key for message in messages} == {None}
            assert len({message.message_id for message in messages}) == len(messages)


def test_backfill_builds_expected_ledger_idempotently(export, ledger):
    exports.backfill(export, ledger, after=100, limit=101)
    assert_rows_equal(
        ledger.rows().select("table_name", "txid"), [("btc_tx_meta", "c101")]
    )
    for _ in range(2):
        exports.backfill(export, ledger)
        assert_chain_ingested(ledger)


def test_large_transaction_is_fully_loaded(spark, tmp_path, ledger):
    size = 100_000
    vin = [{"txid": "p", "vout": n} for n in range(size)]
    vout = [{"n": -n, "value": 1e-08} for n in range(size)]
    documents = [TRANSACTIONS[4], {**TRANSACTIONS[5], "vin": vin, "vout": vout}]
    progress = exports.resume(
        Dataset(spark, write_export(tmp_path / "export", [B102], documents)),
        ledger,
        last=101,
    )
    assert_rows_equal(
        progress.heights.select("inputs", "outputs", "moved"),
        [(size, size, Decimal("0.001"))],
    )
    assert ledger.rows().count() == 1 + 2 + 2 * size


def test_rejected_rows_are_recorded_once_with_reason(spark, tmp_path, ledger):
    # Deliberately malformed: an output with no value, and two with a duplicate index.
    malformed_tx = {
        **TRANSACTIONS[5],
        "vout": [{"n": 0}, {"n": 0, "value": 2}, {"n": 0, "value": 1}],
    }
    export = Dataset(
        spark,
        write_export(tmp_path / "export", [B102], [TRANSACTIONS[4], malformed_tx]),
    )
    for _ in range(2):
        exports.backfill(export, ledger)
    assert_rows_equal(ledger[BTC_VOUT].read(), [("t3", 1, "nonstandard", 0)])
    rejected_rows = (
        ledger[REJECTED_ROWS].read().filter("reason != 'unreadable'").collect()
    )
    actual = [
        (row.table_name, json.loads(row.record)["val"], row.reason)
        for row in rejected_rows
    ]
    assert_rows_equal(
        actual,
        [("btc_vout", None, "missing_field"), ("btc_vout", 2.0, "duplicate_key")],
    )
    assert_rows_equal(
        ledger[HELD_BACK].read(), [(100, "b100", "no_block"), (101, "b101", "no_block")]
    )


def test_held_back_height_is_retried_on_next_run(spark, tmp_path, ledger, topics):
    export = Dataset(
        spark, write_export(tmp_path / "export", transactions=TRANSACTIONS_WITHOUT_T2)
    )
    first_run = exports.resume(export, ledger, topics)
    assert (first_run.last_height, first_run.transactions) == (102, 3)
    assert_rows_equal(ledger[HELD_BACK].read(), [(100, "b100", "missing_transactions")])
    assert_rows_equal(ledger[BTC_VOUT].read().select("txid"), [("t3",)])

    append_to_export(tmp_path / "export", transactions=TRANSACTIONS)
    second_run = exports.resume(export, ledger, topics)
    assert_rows_equal(
        second_run.heights, [(100, "b100", "loaded", 3, 3, 3, 4, Decimal("2.90000001"))]
    )
    assert ledger[HELD_BACK].read().isEmpty()
    assert_chain_ingested(ledger, topics)


@pytest.mark.parametrize("table", ["ledger/btc_vout", "topics/btc_vin"])
def test_resume_completes_interrupted_run(export, ledger, topics, table):
    with stopping_at(table):
        exports.resume(export, ledger, topics)
    exports.resume(export, ledger, topics)
    assert_chain_ingested(ledger, topics)


@pytest.mark.parametrize("stop", [False, True])
def test_follower_handles_duplicates_late_data_and_interruption(
    spark, tmp_path, ledger, topics, stop
):
    export = Dataset(
        spark,
        write_export(tmp_path / "export", [B102, B100, B102], TRANSACTIONS_WITHOUT_T2),
    )

    def run_follower():
        return ChainFollower(Ledger(spark, ledger.folder), topics).catch_up(
            arrivals(export)
        )

    with stopping_at("committed_blocks") if stop else nullcontext():
        run_follower()
    append_to_export(tmp_path / "export", [B101, B102], TRANSACTIONS)
    committed_df = run_follower().select("hash", "transactions", "miner")
    assert_rows_equal(
        committed_df, [("b100", 3, "A"), ("b101", 1, None), ("b102", 2, "B")]
    )
    assert ledger[HELD_BACK].read().isEmpty()
    assert_chain_ingested(ledger, topics)


def test_block_is_loaded_once_complete_in_any_arrival_order(
    spark, tmp_path, ledger, topics
):
    def ingest_batch(index_entries=(), blocks=(), transactions=()):
        add_file(tmp_path / "export", BLOCK_INDEX, index_entries)
        append_to_export(tmp_path / "export", blocks, transactions)
        follower.catch_up(arrivals(Dataset(spark, str(tmp_path / "export"))))
        return follower.progress().drop("hash")

    follower = ChainFollower(ledger, topics)
    expected_pending = [
        (100, "waiting", 2, ["t2"]),
        (101, "no_block", 0, []),
        (102, "not_indexed", 2, []),
    ]
    assert_rows_equal(
        ingest_batch(
            [(100, "b100"), (101, "b101")], [B100, B102], TRANSACTIONS_WITHOUT_T2
        ),
        expected_pending,
    )
    assert_rows_equal(
        ingest_batch(transactions=[TRANSACTIONS[2]]),
        [(100, "committed", 3, []), *expected_pending[1:]],
    )
    assert_rows_equal(
        ingest_batch([(102, "b102")], [B101]).select("status", "received"),
        [("committed", n) for n in (3, 1, 2)],
    )
    assert follower.pending.read().isEmpty()
    assert_chain_ingested(ledger, topics)


def test_follower_matches_backfill_on_out_of_order_fuzz_data_with_existing_rows(
    spark, tmp_path, ledger
):
    tables = generate_fuzz_tables(seed=3)
    full_export_dir = write_tables(tmp_path / "whole", **tables)
    exports.backfill(Dataset(spark, full_export_dir), ledger, limit=5)
    follower = ChainFollower(ledger, None)
    for batch_index in range(3):
        for spec in (BLOCK_INDEX, RAW_BLOCKS, RAW_TRANSACTIONS):
            add_file(tmp_path / "export", spec, tables[spec.name][batch_index::3])
        follower.catch_up(arrivals(Dataset(spark, str(tmp_path / "export"))))
    assert_matches_sql(ledger.rows(), LEDGER_BACKFILL_SQL, full_export_dir)
    assert_matches_sql(follower.progress(), STREAM_LEDGER_ASSEMBLY_SQL, full_export_dir)


def test_pending_transaction_loaded_by_another_block_is_not_duplicated(
    spark, tmp_path, ledger
):
    export = Dataset(
        spark, write_export(tmp_path / "export", [B100], TRANSACTIONS_WITHOUT_T2)
    )
    for blocks, transactions in (
        ([], []),
        ([{**B101, "tx": ["c101", "t1"]}], []),
        ([B102], TRANSACTIONS[2:3]),
    ):
        append_to_export(tmp_path / "export", blocks, transactions)
        ChainFollower(ledger, None).catch_up(arrivals(export))
    assert_chain_ingested(ledger)


def test_follower_shuffles_documents_only_for_state_and_block_assembly(
    spark, tmp_path, as_on_a_cluster
):
    # Long, random synthetic addresses dominate the shuffle bytes, which then measure how often each document is shuffled.
    addresses = {f"t{n}": random.Random(n).randbytes(10_000).hex() for n in range(100)}
    documents = [
        (txid, "b", T, [(None, "p", 0)], [(1, 0, ([addr],))], 1)
        for txid, addr in addresses.items()
    ]
    block = ("b", 1, T, 100, list(addresses), None, 1.0)
    export_dir = write_tables(
        tmp_path, block_index=[(1, "b")], raw_blocks=[block], raw_transactions=documents
    )
    with stages_run(spark) as stages:
        assert_rows_equal(
            JOBS["follow_chain"](spark, export_dir).select("transactions", "outputs"),
            [(100, 100)],
        )
    shuffle_amplification = sum(stage.shuffleWriteBytes() for stage in stages) / sum(
        map(len, addresses.values())
    )
    assert 1 < shuffle_amplification < 2.5


def test_follower_handles_null_empty_duplicate_and_shared_tx_entries(
    spark, tmp_path, ledger
):
    txids_by_block = {
        "a": ["t1", "t1", "t2"],
        "b": ["t1"],
        "c": ["t1", "t3", "late"],
        "d": ["t2", None],
        "e": [],
        "f": None,
    }
    blocks = [
        (block_hash, height, T, 1, txids, None, 1.0)
        for height, (block_hash, txids) in enumerate(
            [*txids_by_block.items(), (None, ["t4"])]
        )
    ]
    documents = [
        (txid, "a", T, [], [], 1) for txid in ("late", "t1", "t2", "t3", "t4", None)
    ]
    tables = {
        "block_index": enumerate(txids_by_block),
        "raw_blocks": blocks * 2,
        "raw_transactions": documents[1:] * 2,
    }
    export = Dataset(spark, write_tables(tmp_path / "export", **tables))
    follower = ChainFollower(ledger, None)

    assert_rows_equal(
        follower.catch_up(arrivals(export)).select("hash", "transactions"),
        [("a", 2), ("b", 1), ("e", 0)],
    )
    expected_pending = [
        ("c", 2, "waiting", 2, ["late"]),
        ("d", 3, "waiting", 1, []),
        ("f", 5, "no_list", 0, []),
    ]
    assert_rows_equal(
        follower.progress().filter("status != 'committed'"), expected_pending
    )
    assert_rows_equal(
        follower.pending.read().select("hash", "document.txid"),
        [("c", "t1"), ("c", "t3"), ("d", "t2")],
    )
    assert_rows_equal(ledger.rows().select("txid"), [("t1",), ("t2",)])

    add_file(export.folder, RAW_TRANSACTIONS, documents)
    follower.catch_up(arrivals(export))
    assert_rows_equal(
        follower.pending.read().select("height", "hash", "txid"), [(3, "d", "t2")]
    )
    assert_rows_equal(
        ledger.rows().select("txid"), [("t1",), ("t2",), ("t3",), ("late",)]
    )


def test_follower_scans_only_required_streams_per_step(spark, tmp_path, ledger):
    txids = [f"t{n}" for n in range(500)]
    documents = [
        (txid, "b", T, [(None, "p", 0)], [(1, 0, (["A"],))], 1) for txid in txids
    ]
    block = ("b", 1, T, 500, txids, None, 1.0)
    export_dir = write_tables(
        tmp_path / "export",
        block_index=[(1, "b")],
        raw_blocks=[block],
        raw_transactions=documents,
    )
    with stages_run(spark) as stages:
        query = ChainFollower(ledger, None).start(
            arrivals(Dataset(spark, export_dir)), live=False
        )
        query.awaitTermination()
    assert ledger.rows().count() == 3 * len(txids)
    # The index and transactions are read once; the block is read once for its txid list and once in full.
    assert (
        sum(progress.numInputRows for progress in query.recentProgress)
        == 1 + len(txids) + 2
    )
    # Nine scans: the stream, statuses, join, three tables, rejected rows, coinbases and block metrics.
    assert 0 < count_input_rows(stages) < 9.5 * len(txids)


def test_follower_rejects_same_rows_as_backfill(spark, tmp_path, ledger):
    valid_input = (None, "p", 0)
    valid_output = (1, 0, (["A"],))
    # Synthetic documents, each deliberately malformed in one way.
    vin_cases = [
        None,
        [],
        [None],
        [valid_input, valid_input],
        [valid_input, ("00", "p", 0)],
        [(None, None, 0)],
        [(None, "p", None)],
    ]
    vout_cases = [
        None,
        [],
        [None],
        [valid_output, (2, 0, None)],
        [(None, 0, None)],
        [(1, None, None)],
    ]
    payloads = [
        (None, T, [valid_input], [valid_output]),
        ("b", None, [("00", None, None)], [valid_output, valid_output]),
    ]
    payloads += [("b", T, vin, [valid_output]) for vin in vin_cases] + [
        ("b", T, [valid_input], vout) for vout in vout_cases
    ]
    documents = [(f"odd{n}", *payload, 1) for n, payload in enumerate(payloads)]
    tables = generate_fuzz_tables(seed=3)
    tables["block_index"].append((400, "b"))
    tables["raw_blocks"].append(
        ("b", 400, T, 1, [document[0] for document in documents], None, 1.0)
    )
    export = Dataset(spark, write_tables(tmp_path / "in", **tables))
    backfill_ledger = Ledger(spark, str(tmp_path / "loaded"))
    add_file(export.folder, RAW_TRANSACTIONS, documents * 2)
    exports.backfill(export, backfill_ledger)
    ChainFollower(ledger, None).catch_up(arrivals(export))
    assert_rows_equal(
        ledger[REJECTED_ROWS].read(), backfill_ledger[REJECTED_ROWS].read()
    )
    assert ledger[REJECTED_ROWS].read().filter("record like '%odd%'").count() == 11


def test_follow_is_unlimited_by_default_and_resumes_past_previous_limit(
    spark, tmp_path
):
    blocks = [{**block, "height": block["height"] + 999_900} for block in (B100, B102)]
    add_file(
        tmp_path / "export",
        BLOCK_INDEX,
        [(block["height"], block["hash"]) for block in blocks],
    )
    append_to_export(tmp_path / "export", blocks, TRANSACTIONS)
    for options, expected_heights in (
        (["--limit", "1000000"], [1_000_000]),
        ([], [1_000_000, 1_000_002]),
    ):
        main(
            [
                "follow",
                str(tmp_path / "export"),
                str(tmp_path / "ledger"),
                "--once",
                *options,
            ],
            spark,
        )
        assert_rows_equal(
            Dataset(spark, str(tmp_path / "ledger")).blocks.select("height"),
            zip(expected_heights),
        )


@pytest.mark.parametrize(
    "blocks", [(B100, B102), (B102, B100)], ids=["least first", "least last"]
)
def test_duplicate_block_hash_keeps_minimum_row(
    spark, tmp_path, ledger, topics, blocks
):
    # Deliberately malformed: both coinbases reference the same block hash.
    documents = [{**document, "blockhash": "b100"} for document in TRANSACTIONS]
    export = Dataset(spark, write_export(tmp_path / "export", [], documents))
    for block in blocks:
        append_to_export(tmp_path / "export", [block])
        ChainFollower(ledger, topics).catch_up(arrivals(export))
    assert_rows_equal(ledger[BTC_BLOCK].read(), EXPECTED_LEDGER["btc_block"][:1])
    assert (
        parse_message_row(BTC_BLOCK, max(topics.read("btc_block").collect()).value)
        == EXPECTED_LEDGER["btc_block"][0]
    )


@pytest.mark.parametrize(
    "load",
    [
        exports.backfill,
        lambda export, target_ledger: ChainFollower(target_ledger, None).catch_up(
            arrivals(export)
        ),
    ],
)
def test_malformed_lines_are_rejected_with_raw_text(spark, tmp_path, ledger, load):
    load(
        Dataset(spark, write_export(tmp_path / "export", [B100, {"hash": "timeless"}])),
        ledger,
    )
    truncated_rows = [
        (table_name, '{"hash": "b1', "unreadable")
        for table_name in ("raw_blocks", "raw_transactions")
    ]
    assert_rows_equal(
        ledger[REJECTED_ROWS].read(),
        [*truncated_rows, ("raw_blocks", '{"hash": "timeless"}', "missing_field")],
    )


def test_interrupted_backfill_retries_one_round_without_double_counting(export, ledger):
    exports.backfill(export, ledger, limit=101, heights_per_round=2)
    with stopping_at("btc_block"):
        exports.backfill(export, ledger, heights_per_round=2)
    for _ in range(2):
        exports.backfill(export, ledger, heights_per_round=2)
    expected_rounds = [(1, 100, 101, 2, 0, 1, 4, 3, 4), (2, 102, 102, 1, 0, 1, 2, 1, 1)]
    assert_rows_equal(ledger[exports.LOAD_ROUNDS].read(), expected_rounds)
    assert [ledger[spec].version() for spec in LEDGER_TABLES] == [2] * 4
    assert_chain_ingested(ledger)


def test_load_rounds_match_sql_on_fuzz_data(spark, tangled, ledger):
    assert_matches_sql(
        JOBS["ledger_load_rounds"](spark, tangled, heights_per_round=160),
        load_rounds(160),
        tangled,
    )
    exports.resume(Dataset(spark, tangled), ledger, heights_per_round=160)
    assert_matches_sql(ledger.rows(), LEDGER_BACKFILL_SQL, tangled)


def test_ledger_monitor_includes_newly_ingested_blocks(export, ledger, topics):
    for limit, expected_metrics in ((100, (0.0, 1.0)), (102, (0.12, 0.62))):
        assert (
            exports.resume(export, ledger, topics, limit=limit).beyond_limit
            == 102 - limit
        )
        ledger[BTC_BLOCK].compact()
        monitor = LedgerMonitor(ledger)
        monitor.catch_up(topics.subscribe("btc_block"))
        assert_rows_equal(
            monitor.monitor_data.read().select("gini_index", "max_hash_rate"),
            [expected_metrics],
        )


def test_replay_keeps_existing_row_and_reports_conflict(spark, export, ledger):
    existing_row = ("b100", 100, T, 3, "someone else", Decimal("12.5"))
    ledger[BTC_BLOCK].commit(
        "earlier", added=create_df(spark, BTC_BLOCK, [existing_row])
    )
    assert ("btc_block", 1, 2, 1, 1, 1, 2) in to_sorted_rows(
        exports.replay(export, ledger)
    )
    assert_rows_equal(exports.replay(export, ledger).select("inserted"), [(0,)] * 4)
    assert_rows_equal(
        ledger[BTC_BLOCK].read(), [existing_row, EXPECTED_LEDGER["btc_block"][1]]
    )


def test_end_to_end_pipeline_builds_expected_series_idempotently(
    export, ledger, topics
):
    for _ in range(2):
        assert_rows_equal(
            ingest_and_monitor_export(export, ledger, topics).select(
                *MONITOR_SERIES_COLUMNS
            ),
            EXPECTED_SERIES,
        )
    assert ledger[BTC_BLOCK].read().count() == topics.read("btc_block").count() == 2


def test_interrupted_rollback_is_resumable_and_idempotent(spark, tmp_path, export):
    forked_tables = {
        "btc_block": [
            *EXPECTED_LEDGER["btc_block"],
            ("stale", 102, T, 2, "S", Decimal(1)),
        ],
        "btc_tx_meta": [
            *EXPECTED_LEDGER["btc_tx_meta"][:-1],
            ("t3", "stale", T),
            ("orphan", "stale", T),
        ],
        "btc_vin": [*EXPECTED_LEDGER["btc_vin"], ("t2", "orphan", 0)],
        "btc_vout": [*EXPECTED_LEDGER["btc_vout"], ("orphan", Decimal(1), "S", 0)],
    }
    ledger = Ledger.copy_of(
        Dataset(spark, write_tables(tmp_path / "stored", **forked_tables)),
        str(tmp_path / "copy"),
    )
    with stopping_at("btc_block"):
        roll_back_stale_blocks(ledger, export.block_index, export.raw_transactions)
    roll_back_stale_blocks(ledger, export.block_index, export.raw_transactions)
    assert roll_back_stale_blocks(
        ledger, export.block_index, export.raw_transactions
    ).isEmpty()
    assert_chain_ingested(ledger)


def test_ingest_reloads_rolled_back_height(spark, export, ledger):
    ledger[BTC_BLOCK].seed(
        create_df(spark, BTC_BLOCK, [("stale", 100, T, 1, "S", Decimal(1))])
    )
    exports.resume(export, ledger)
    main(["rollback", export.folder, ledger.folder], spark)
    assert_rows_equal(ledger[HELD_BACK].read(), [(100, "b100", "reorganised")])
    exports.resume(export, ledger)
    assert_chain_ingested(ledger)


def test_load_node_log_is_idempotent(spark, samples, ledger):
    replies_df = Dataset(spark, str(samples / "sf0.01")).node_replies
    node_log.load_node_log(replies_df, ledger)
    loaded_rows = to_sorted_rows(ledger.rows())
    rejected_rows = to_sorted_rows(ledger[node_log.REJECTED_REPLIES].read())
    assert loaded_rows and rejected_rows
    assert {row[:-1] for row in rejected_rows} <= set(to_sorted_rows(replies_df))
    node_log.load_node_log(replies_df, ledger)
    assert_rows_equal(ledger.rows(), loaded_rows)
    assert_rows_equal(ledger[node_log.REJECTED_REPLIES].read(), rejected_rows)


def test_unspent_outputs_merge_is_order_independent_and_idempotent(
    spark, tmp_path, export
):
    existing_outputs = [
        ("p0", Decimal(2), "spent later", 3),
        ("p0", Decimal(1), "kept", 0),
    ]
    dataset = Dataset(
        spark, write_tables(tmp_path / "stored", btc_vout=existing_outputs)
    )
    for height_filter in ("height = 102", "height < 102", "true"):
        unspent = UnspentOutputs(
            str(tmp_path / "unspent"), dataset.inputs, dataset.outputs
        )
        unspent.merge(export.raw_transactions, export.block_index.filter(height_filter))
    expected = [
        ("p0", 0),
        ("c100", 1),
        ("t3", 0),
        *((txid, n) for txid in ("t2", "c101", "c102") for n in (0, 1)),
    ]
    assert_rows_equal(unspent.table.read().select("txid", "vout_n"), expected)


@pytest.mark.parametrize("job", ["topic_publish", "encoded_records"])
def test_messages_round_trip_stored_rows(spark, tangled, job):
    messages = JOBS[job](spark, tangled).collect()
    for spec in LEDGER_TABLES:
        stored_rows = Dataset(spark, tangled).read(spec).collect()
        expected = [
            (":".join(str(row[column]) for column in spec.key), *row)
            for row in stored_rows
        ]
        assert_rows_equal(
            [
                (m.record_key, *parse_message_row(spec, m.value))
                for m in messages
                if m.topic == spec.name
            ],
            expected,
        )


@pytest.mark.parametrize(
    ("last", "tip", "limit", "end"),
    [
        (500, 1000, None, 1000),
        (1000, 1000, None, 1000),
        (1000, 990, None, 990),
        (0, 25_000, None, 25_000),
        (500, 1000, 600, 600),
    ],
)
def test_pending_heights_start_after_last_height_and_stop_at_limit(
    spark, last, tip, limit, end
):
    pending_df = pending_heights(
        create_df(spark, BLOCK_INDEX, [(tip, "tip")]), last, limit
    )
    heights = enumerate(range(last + 1, end + 1))
    assert_rows_equal(
        pending_df,
        [
            (height, n // 10_000 + 1, "tip" if height == tip else None)
            for n, height in heights
        ],
    )


@pytest.mark.parametrize("spec", LEDGER_TABLES, ids=lambda spec: spec.name)
def test_union_of_adjacent_history_ranges_equals_full_table(spark, tmp_path, spec):
    dataset = Dataset(spark, write_tables(tmp_path, **EXPECTED_LEDGER))
    earlier_df, later_df = (
        extract(dataset, spec.name, *time_range, spec.columns)
        for time_range in ((T, T + 1201), (T + 1201, T + 1202))
    )
    assert earlier_df.count() and later_df.count()
    assert_rows_equal(earlier_df.union(later_df), EXPECTED_LEDGER[spec.name])


def test_only_ledger_tables_are_published(spark, tangled):
    with pytest.raises(ValueError, match="not a ledger table"):
        JOBS["topic_publish"](spark, tangled, ["btc_block", "block_index"])


def test_history_rejects_unknown_tables_and_columns(spark, tangled):
    with pytest.raises(ValueError, match="not a ledger table"):
        extract(Dataset(spark, tangled), "known_addresses", 0, 1)
    with pytest.raises(ValueError, match="no column 'blockhash'"):
        extract(Dataset(spark, tangled), "btc_vout", 0, 1, ["txid", "blockhash"])
