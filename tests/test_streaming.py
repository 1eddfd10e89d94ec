"""Tests for streaming jobs across micro-batches, crashes and restarts."""

from __future__ import annotations

import json
import os
import random
from collections import Counter
from datetime import timedelta

import pytest

from ledgerloom.functions.calendar import Windows
from ledgerloom.operators.monitor import monitor as batch_monitor
from ledgerloom.plans.audit.sql import MESSAGE_REJECTS_SQL
from ledgerloom.plans.steps.sql import TABLE_ROWS_SQL
from ledgerloom.schemas import (
    BTC_BLOCK,
    BTC_TX_META,
    BTC_VIN,
    BTC_VOUT,
    INDEX_CHANGES,
    MONITOR_DATA,
    TOPIC_MESSAGES,
)
from ledgerloom.session import configured
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.ledger import Ledger
from ledgerloom.streaming import alerts, monitor, sql, totals
from ledgerloom.streaming.ledger import LedgerWriter, LiveFeed
from ledgerloom.streaming.reorgs import ReorgRollbackJob
from tests.support import (
    add_file,
    assert_rows_equal,
    create_df,
    count_input_rows,
    run_sql,
    stages_run,
    stopping_at,
    write_tables,
)
from tests.tangled import EPOCH, generate_fuzz_tables

# Job name -> (job factory, SQL for the expected result, table whose commit is followed by a simulated crash).
JOBS = {
    "monitor": (
        lambda dataset, output_dir: monitor.Monitor(
            dataset.spark, output_dir, Windows(3600, 1200)
        ),
        sql.STREAM_MONITOR_SLIDING_SQL,
        "miner_totals",
    ),
    "arrival monitor": (
        lambda dataset, output_dir: monitor.ArrivalMonitor(dataset.spark, output_dir),
        sql.STREAM_MONITOR_ARRIVAL_SQL,
        "monitor_data",
    ),
    "ledger monitor": (
        lambda dataset, output_dir: monitor.LedgerMonitor(
            Ledger.copy_of(dataset, output_dir, (BTC_BLOCK,))
        ),
        sql.MONITOR_REFRESH_SQL,
        "first_btc_block",
    ),
    "majority alerts": (
        lambda dataset, output_dir: alerts.MajorityAlerts(
            dataset.spark, output_dir, dataset.known_addresses
        ),
        sql.STREAM_MAJORITY_ALERTS_SQL,
        "first_btc_block",
    ),
    "fork alerts": (
        lambda dataset, output_dir: alerts.ForkAlerts(dataset.spark, output_dir),
        sql.STREAM_FORK_ALERTS_SQL,
        "sightings",
    ),
    "double spend alerts": (
        lambda dataset, output_dir: alerts.DoubleSpendAlerts(
            dataset.spark, output_dir, dataset.inputs
        ),
        sql.STREAM_DOUBLE_SPEND_ALERTS_SQL,
        "live_inputs",
    ),
    "watchlist": (
        lambda dataset, output_dir: alerts.Watchlist(
            dataset.spark, output_dir, dataset.known_addresses
        ),
        sql.STREAM_WATCHLIST_SQL,
        "live_inputs",
    ),
    "hourly volume": (
        lambda dataset, output_dir: totals.HourlyVolume(dataset.spark, output_dir),
        sql.STREAM_HOURLY_VOLUME_SQL,
        "transaction_volumes",
    ),
    "block completeness": (
        lambda dataset, output_dir: totals.BlockCompleteness(dataset.spark, output_dir),
        sql.STREAM_BLOCK_COMPLETENESS_SQL,
        "block_completeness",
    ),
    "address totals": (
        lambda dataset, output_dir: totals.AddressTotals(
            dataset.spark, output_dir, dataset.outputs
        ),
        sql.STREAM_ADDRESS_TOTALS_SQL,
        "address_totals",
    ),
}


def run_with_crash_and_restart(spark, tmp_path, make_job, stop_after, sort_key=None):
    """Run a job on half of the fuzz messages, optionally crash it during the other half, and restart it.

    Without a sort key the split is random, so the second half has earlier messages that supersede rows from the first.
    """
    tables = generate_fuzz_tables(seed=2)
    messages = (
        sorted(tables["topic_messages"], key=sort_key)
        if sort_key
        else tables["topic_messages"]
    )
    midpoint = len(messages) // 2
    dataset = Dataset(
        spark,
        write_tables(
            tmp_path / "in", **{**tables, "topic_messages": messages[:midpoint]}
        ),
    )

    def run_job():
        job = make_job(dataset, str(tmp_path / "out"))
        job.catch_up(dataset.stream(TOPIC_MESSAGES))
        return job

    run_job()
    add_file(dataset.folder, TOPIC_MESSAGES, messages[midpoint:])
    if stop_after:
        with stopping_at(stop_after, committed=True):
            run_job()
    return run_job(), dataset.folder


def assert_result(job, expected_sql, input_dir):
    expected = run_sql(expected_sql, input_dir)
    assert expected.num_rows
    assert_rows_equal(job.result().select(*expected.column_names), expected)


def by_arrival(message):
    return message[4], message[0]


def make_block_message(message_id, block_hash, time, miner, arrival_seconds):
    fields = {"hash": block_hash, "time": time, "miner": miner, "rewards": 12.5}
    return (
        message_id,
        None,
        json.dumps(fields).encode(),
        "btc_block",
        EPOCH + timedelta(seconds=arrival_seconds),
    )


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_ordering_batching_and_crash(spark, tmp_path, name):
    make_job, expected_sql, stop_after = JOBS[name]
    job, input_dir = run_with_crash_and_restart(spark, tmp_path, make_job, stop_after)
    assert_result(job, expected_sql, input_dir)


def test_ledger_writer_writes_records_and_rejects_exactly_once(spark, tmp_path):
    job, input_dir = run_with_crash_and_restart(
        spark,
        tmp_path,
        lambda dataset, output_dir: LedgerWriter(Ledger.copy_of(dataset, output_dir)),
        "first_btc_vout",
    )
    assert_result(job, sql.TOPICS_TO_LEDGER_SQL, input_dir)
    assert_rows_equal(
        job.ledger.rows(),
        run_sql(f"{TABLE_ROWS_SQL} UNION ALL {sql.TOPICS_TO_LEDGER_SQL}", input_dir),
    )
    rejects_sql = f"""SELECT message_id, reason, value FROM ({MESSAGE_REJECTS_SQL}) JOIN topic_messages USING (message_id)
                  WHERE reason <> 'unknown_topic'"""
    assert_rows_equal(
        job.rejects.read().select("message_id", "reason", "value"),
        run_sql(rejects_sql, input_dir),
    )


def test_live_feed_resumes_without_duplicates(spark, tmp_path):
    job, input_dir = run_with_crash_and_restart(
        spark, tmp_path, lambda dataset, output_dir: LiveFeed(spark, output_dir), None
    )
    assert_result(job, sql.LIVE_FEED_SQL, input_dir)


@pytest.mark.parametrize(
    ("kind", "expected_sql", "stop_after"),
    [
        (monitor.ClosingMonitor, sql.STREAM_MONITOR_CLOSED_WINDOWS_SQL, "topic_clock"),
        (monitor.WatermarkMonitor, sql.STREAM_MONITOR_WATERMARKED_SQL, "monitor_data"),
    ],
    ids=["grace period", "watermark"],
)
def test_open_windows_are_recovered_after_crash(
    spark, tmp_path, kind, expected_sql, stop_after
):
    job, input_dir = run_with_crash_and_restart(
        spark,
        tmp_path,
        lambda _, output_dir: kind(spark, output_dir),
        stop_after,
        by_arrival,
    )
    assert_result(job, expected_sql, input_dir)


@pytest.mark.parametrize(
    ("kind", "expected_sql"),
    [
        (monitor.ClosingMonitor, sql.STREAM_MONITOR_CLOSED_WINDOWS_SQL),
        (monitor.WatermarkMonitor, sql.STREAM_MONITOR_WATERMARKED_SQL),
    ],
    ids=["grace period", "watermark"],
)
def test_unsorted_table_is_replayed_in_order(
    spark, tmp_path, tangled, as_on_a_cluster, kind, expected_sql
):
    job = kind(spark, str(tmp_path))
    for _ in range(2):
        job.replay_in_order(Dataset(spark, tangled).messages, batch_bytes=1)
        assert_result(job, expected_sql, tangled)
    assert len(job.rejects.labels()) > 2


def test_watermark_monitor_supports_slide_longer_than_window(spark, tmp_path):
    add_file(
        tmp_path,
        TOPIC_MESSAGES,
        [
            make_block_message(arrival, "h", 0, "A", arrival)
            for arrival in (2999, 3000, 3599, 7000)
        ],
    )
    job = monitor.WatermarkMonitor(spark, str(tmp_path / "out"), Windows(600, 3600))
    series_df = job.catch_up(Dataset(spark, str(tmp_path)).stream(TOPIC_MESSAGES))
    assert_rows_equal(
        series_df.select("window_start", "window_end", "blocks"), [(3000, 3600, 2)]
    )


def record(message_id, topic, **fields):
    return message_id, None, json.dumps(fields).encode(), topic, EPOCH


def make_payment_messages(message_id, txid, time, vout_n=0):
    output_message = record(
        message_id, "btc_vout", txid=txid, val=1, addr="a", vout_n=vout_n
    )
    return [
        output_message,
        record(message_id, "btc_tx_meta", txid=txid, blockhash="b", time=time),
    ]


def test_hourly_volume_handles_time_corrections_and_late_output_across_many_batches(
    spark, tmp_path
):
    batches = [
        make_payment_messages(1000, "t", 0) + make_payment_messages(1001, "u", 0),
        make_payment_messages(900, "t", 3600),
        make_payment_messages(800, "t", 7200),
    ]
    batches += [make_payment_messages(2000 + n, f"other{n}", 10_800) for n in range(36)]
    batches.append(
        make_payment_messages(3000, "t", 0, 1) + make_payment_messages(3001, "v", 0)
    )
    for batch_id, batch in enumerate(batches):
        add_file(tmp_path, TOPIC_MESSAGES, batch)
        os.utime(
            max((tmp_path / "topic_messages.parquet").iterdir()),
            (batch_id + 1, batch_id + 1),
        )
    job = totals.HourlyVolume(spark, str(tmp_path / "out"))
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        hourly_df = job.catch_up(
            Dataset(spark, str(tmp_path)).stream(TOPIC_MESSAGES, batch_bytes=1)
        )
    assert_rows_equal(
        hourly_df, [(0, 2, 2, 2, 1), (7200, 1, 2, 2, 1), (10_800, 36, 36, 36, 1)]
    )
    assert (len(job.outputs.labels()), job.rejects.labels()) == (40, [])


def test_batch_scans_only_commits_containing_its_transactions(
    spark, tmp_path, monkeypatch
):
    dataset = Dataset(
        spark, write_tables(tmp_path / "in", btc_tx_meta=[("stored", "b", 5)])
    )
    ledger = Ledger.copy_of(dataset, str(tmp_path / "out"))
    original_scan = KeyedTable._scan
    scanned_versions = set()

    def spy_on_scan(table, paths):
        scanned_versions.update(
            int(path.split("commit=")[1][:10])
            for path in paths
            if table.spec is BTC_TX_META
        )
        return original_scan(table, paths)

    def ingest_and_get_scanned_versions(*txids):
        add_file(
            dataset.folder,
            TOPIC_MESSAGES,
            [make_payment_messages(1, txid, 0)[1] for txid in txids],
        )
        scanned_versions.clear()
        previous_version = ledger[BTC_TX_META].version()
        LedgerWriter(ledger).start(
            dataset.stream(TOPIC_MESSAGES), live=False
        ).awaitTermination()
        return {version for version in scanned_versions if version <= previous_version}

    ingest_and_get_scanned_versions("first")
    monkeypatch.setattr(
        Ledger, "rows", lambda _, snapshot_df=ledger.rows(): snapshot_df
    )
    monkeypatch.setattr(KeyedTable, "_scan", spy_on_scan)
    assert ingest_and_get_scanned_versions(*map(str, range(5000))) == set()
    assert ingest_and_get_scanned_versions("first", "new") == {2}
    assert ingest_and_get_scanned_versions("stored", "7") == {1, 3}
    assert ledger[BTC_TX_META].read().count() == 5003


def test_ledger_writer_decodes_once_and_reads_topics_separately(spark, tmp_path):
    messages = [
        message
        for n in range(500)
        for message in make_payment_messages(n, "t", 0, vout_n=n)
    ]
    messages += [
        record(0, "btc_vin", vin_txid="s", txid="t", vin_n=0),
        record(0, "btc_block"),
    ]
    dataset = Dataset(spark, write_tables(tmp_path / "in", topic_messages=messages))
    job = LedgerWriter(Ledger(spark, str(tmp_path / "out")))
    with stages_run(spark) as stages:
        query = job.start(dataset.stream(TOPIC_MESSAGES), live=False)
        query.awaitTermination()
    assert (job.result().count(), job.rejects.read().count()) == (502, 1)
    # Expect two scans of the topics, one of the decoded batch and one of the appended rows (half the input).
    assert 3 * len(messages) < count_input_rows(stages) < 4 * len(messages)
    assert (
        sum(
            "wrong_type" in plan_line
            for plan_line in query._jsq.explainInternal(False).splitlines()
        )
        == 1
    )


def test_ledger_writer_detects_existing_keys_in_edge_case_messages(spark, tmp_path):
    def ingest(*payloads):
        add_file(
            dataset.folder,
            TOPIC_MESSAGES,
            [
                (next(message_ids), None, value, topic, EPOCH)
                for topic, value in payloads
            ],
        )
        return job.catch_up(dataset.stream(TOPIC_MESSAGES)).select(
            "table_name", "txid", "time"
        )

    def make_tx_meta(fields):
        return "btc_tx_meta", b'{"blockhash": "b", "time": 1, %s}' % fields

    existing_tables = {
        "btc_tx_meta": [("s", "b", 5), ("s", "b", 5), (None, "b", 5)],
        "btc_block": [("b", 1, 5, 1, "A", 1)],
    }
    dataset = Dataset(spark, write_tables(tmp_path / "in", **existing_tables))
    message_ids = iter(range(100))
    job = LedgerWriter(Ledger.copy_of(dataset, str(tmp_path / "out")))
    # All messages are synthetic, and those in the first batch are deliberately malformed.
    assert_rows_equal(
        ingest(
            ("btc_vin", None),
            ("btc_vout", b"\xff"),
            make_tx_meta(b'"txid": null'),
            (None, b"{}"),
        ),
        [],
    )
    block_payload = b'{"txid": "other", "hash": "b", "height": 1, "time": 1, "nTx": 1, "miner": "B", "rewards": 2}'
    assert_rows_equal(ingest(("btc_block", block_payload)), [])
    duplicate_field_payload = make_tx_meta(rb'"txid": "other", "txid": "\u0073"')
    assert_rows_equal(
        ingest(
            duplicate_field_payload,
            make_tx_meta(b'"txid": ""'),
            make_tx_meta(b'"txid": "", "time": 2'),
        ),
        [("btc_tx_meta", "", 1)],
    )
    expected_rejects = [
        (0, "btc_vin", "unreadable"),
        (1, "btc_vout", "unreadable"),
        (2, "btc_tx_meta", "missing_field"),
    ]
    assert_rows_equal(
        job.rejects.read().select("message_id", "topic", "reason"), expected_rejects
    )


def test_address_totals_update_from_topic_in_live_mode(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ledgerloom.streaming.runner.BATCH_SECONDS", 1)
    dataset = Dataset(
        spark,
        write_tables(
            tmp_path / "in",
            btc_vout=[("s", 2, "a", 0)],
            topic_messages=make_payment_messages(1, "t", 0),
        ),
    )
    job = totals.AddressTotals(spark, str(tmp_path / "out"), dataset.outputs)
    try:
        # Wait twice, since a query that is just finishing an idle trigger reports that it has caught up.
        for query in (
            job.start(dataset.stream(TOPIC_MESSAGES)),
            *spark.streams.active * 2,
        ):
            query.processAllAvailable()
    finally:
        for query in spark.streams.active:
            query.stop()
    assert_rows_equal(job.result(), [("a", 2, 3, 1, 1)])


def test_out_of_range_block_time_is_rejected(spark, tmp_path):
    add_file(
        tmp_path,
        TOPIC_MESSAGES,
        [
            make_block_message(1, "s1", 2**63 - 1, "A", 0),
            make_block_message(2, "s2", 0, "A", 0),
        ],
    )
    job = monitor.Monitor(spark, str(tmp_path / "out"))
    assert (
        job.catch_up(Dataset(spark, str(tmp_path)).stream(TOPIC_MESSAGES)).count() == 1
    )
    assert_rows_equal(
        job.rejects.read().select("message_id", "reason"), [(1, "time_out_of_range")]
    )


def test_block_without_height_is_counted_but_not_written_to_ledger(spark, tmp_path):
    def refresh_block_counts():
        job.catch_up(Dataset(spark, str(tmp_path)).stream(TOPIC_MESSAGES))
        return job.monitor_data.read().select("window_start", "blocks")

    add_file(tmp_path, TOPIC_MESSAGES, [make_block_message(1, "s1", 0, "A", 0)])
    job = monitor.LedgerMonitor(Ledger(spark, str(tmp_path / "out")))
    assert_rows_equal(refresh_block_counts(), [(0, 1)])
    assert (job.stored_blocks.read().count(), job.partial_blocks.read().count()) == (
        0,
        1,
    )
    job.stored_blocks.commit(
        "ingested", added=create_df(spark, BTC_BLOCK, [("s1", 7, 3600, 1, "A", 1)])
    )
    assert_rows_equal(refresh_block_counts(), [(3600, 1)])


def test_reorgs_are_applied_and_reverted_in_any_order(spark, tmp_path):
    tables = generate_fuzz_tables(seed=2)
    dataset = Dataset(
        spark, write_tables(tmp_path / "in", **{**tables, "index_changes": []})
    )
    job = ReorgRollbackJob(dataset, str(tmp_path / "out"))
    for batch_id in range(3):
        add_file(dataset.folder, INDEX_CHANGES, tables["index_changes"][batch_id::3])
        if batch_id:
            with stopping_at(
                ["stale_blocks", "deleted_btc_vout"][batch_id - 1], committed=True
            ):
                job.catch_up(dataset.stream(INDEX_CHANGES))
        job.catch_up(dataset.stream(INDEX_CHANGES))
    assert_result(job, sql.STREAM_REORG_ROLLBACK_SQL, dataset.folder)
    expected_sql_by_table = {
        BTC_BLOCK: "FROM remaining",
        BTC_TX_META: """FROM btc_tx_meta ANTI JOIN fates USING (txid)
                        UNION ALL SELECT txid, new_hash, new_time FROM fates WHERE new_hash IS NOT NULL""",
        BTC_VIN: "FROM btc_vin ANTI JOIN orphans USING (txid)",
        BTC_VOUT: "FROM btc_vout ANTI JOIN orphans USING (txid)",
    }
    for spec, expected_sql in expected_sql_by_table.items():
        assert_rows_equal(
            job.ledger[spec].read(),
            run_sql(sql.REORG_OUTCOMES_CTE + expected_sql, dataset.folder),
        )
    assert_rows_equal(
        job.ledger[MONITOR_DATA].read(), batch_monitor(job.ledger[BTC_BLOCK].read())
    )


def test_window_closes_once_and_late_blocks_are_stored_separately(spark, tmp_path):
    def ingest(*messages):
        add_file(tmp_path, TOPIC_MESSAGES, messages)
        return job.catch_up(
            Dataset(spark, str(tmp_path)).stream(TOPIC_MESSAGES)
        ).select("window_start", "blocks")

    job = monitor.ClosingMonitor(spark, str(tmp_path / "out"))
    assert_rows_equal(
        ingest(
            make_block_message(1, "s1", 0, "A", 5),
            make_block_message(2, "s2", 4000, "B", 4005),
        ),
        [],
    )
    on_time_message = make_block_message(4, "s3", 1200, "B", 10799.9)
    late_message = make_block_message(5, "s4", 1800, "D", 10800)
    with stopping_at("topic_clock", committed=True):
        ingest(
            make_block_message(3, "s1", 0, "A", 5000),
            on_time_message,
            make_block_message(7, "s5", 10800, "A", 10800),
        )
    assert_rows_equal(ingest(late_message), [(0, 2)])
    # Even an unparseable message advances the topic clock.
    assert_rows_equal(
        ingest((6, None, None, "btc_block", EPOCH + timedelta(hours=4))),
        [(0, 2), (3600, 1)],
    )
    assert_rows_equal(job.late_blocks.read().select("hash"), [("s4",)])


def test_monitor_cannot_resume_with_different_settings(spark, tmp_path):
    monitor.Monitor(spark, str(tmp_path))
    for monitor_cls, windows in (
        (monitor.Monitor, Windows(600)),
        (monitor.ArrivalMonitor, Windows()),
    ):
        with pytest.raises(ValueError, match="use a new folder"):
            monitor_cls(spark, str(tmp_path), windows)


def test_majority_alert_is_retracted_when_no_longer_valid(spark, tmp_path):
    dataset = Dataset(
        spark,
        write_tables(tmp_path, topic_messages=[make_block_message(1, "s1", 0, "A", 0)]),
    )
    job = alerts.MajorityAlerts(spark, str(tmp_path / "out"), dataset.known_addresses)
    assert_rows_equal(
        job.catch_up(dataset.stream(TOPIC_MESSAGES)), [(0, "addr:A", 1.0, 1, 1)]
    )
    add_file(tmp_path, TOPIC_MESSAGES, [make_block_message(2, "s2", 600, "B", 10**6)])
    assert_rows_equal(job.catch_up(dataset.stream(TOPIC_MESSAGES)), [])


def test_file_is_processed_regardless_of_modification_time(spark, tmp_path):
    job = monitor.MinerTotals(spark, str(tmp_path / "out"))
    for batch_id in range(2):
        add_file(
            tmp_path,
            TOPIC_MESSAGES,
            [make_block_message(batch_id, f"s{batch_id}", 0, "A", 0)],
        )
        if batch_id:
            os.utime(max((tmp_path / "topic_messages.parquet").iterdir()), (1, 1))
        totals_df = job.catch_up(Dataset(spark, str(tmp_path)).stream(TOPIC_MESSAGES))
    assert_rows_equal(totals_df.select("miner", "blocks"), [("A", 2)])


def test_earlier_message_reassigns_block_to_another_window(spark, tmp_path):
    add_file(tmp_path, TOPIC_MESSAGES, [make_block_message(9, "s1", 0, "A", 0)])
    add_file(tmp_path, TOPIC_MESSAGES, [make_block_message(1, "s1", 3600, "B", 0)])
    job = monitor.Monitor(spark, str(tmp_path / "out"))
    series_df = job.catch_up(
        Dataset(spark, str(tmp_path)).stream(TOPIC_MESSAGES, batch_bytes=1)
    )
    assert len(job.blocks.labels()) == 2
    assert_rows_equal(series_df.select("window_start", "blocks"), [(3600, 1)])


def test_frequent_address_error_bounds_hold_beyond_sketch_capacity(spark, tmp_path):
    # The heavy hitters arrive last, when the sketch is already full of rare addresses.
    rare = [f"rare{i}" for i in range(90_000)] + ["nonstandard"] * 500 + [None, 5]
    frequent = [f"paid{count}" for count in range(60, 400, 7) for _ in range(count)]
    random.Random(1).shuffle(frequent)
    exact_counts = Counter(
        addr
        for addr in rare + frequent
        if isinstance(addr, str) and addr != "nonstandard"
    )

    def write_messages(addresses):
        payloads = [json.dumps({"addr": addr}).encode() for addr in addresses]
        add_file(
            tmp_path,
            TOPIC_MESSAGES,
            [(n, None, value, "btc_vout", EPOCH) for n, value in enumerate(payloads)],
        )

    def run_job():
        messages_df = Dataset(spark, str(tmp_path)).stream(TOPIC_MESSAGES)
        return totals.HeavyAddresses(spark, str(tmp_path / "out")).catch_up(messages_df)

    write_messages(rare[:60_000])
    with stopping_at("heavy_addresses", committed=True):
        run_job()
    write_messages(rare[60_000:] + frequent)
    heavy_hitters = run_job().collect()
    total = exact_counts.total()
    assert {addr for addr, count in exact_counts.items() if count > 0.002 * total} <= {
        row.addr for row in heavy_hitters
    }
    assert len({row.addr for row in heavy_hitters}) == len(heavy_hitters)
    for row in heavy_hitters:
        assert row.total == total
        assert exact_counts[row.addr] >= 0.001 * total
        assert abs(row.estimate - exact_counts[row.addr]) <= 0.001 * total
