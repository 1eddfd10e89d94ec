"""Test the reports against hand-calculated results for a small synthetic chain.

The chain covers a competing block, a height gap, out-of-order timestamps, a double spend, a spent reward,
orphaned rows, miner addresses that differ only in case, ties, and a day on which the rewards total 0.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledgerloom.catalog import JOBS
from ledgerloom.plans.ingest.node_log import (
    BLOCK_DOCUMENTS,
    REJECTED_REPLIES,
    TRANSACTION_DOCUMENTS,
)
from ledgerloom.schemas import REJECTED_ROWS
from ledgerloom.scratch import tables_in
from ledgerloom.sources.keyed_table import KeyedTable
from tests.support import assert_rows_equal, write_tables
from tests.tangled import EPOCH

SECONDS_PER_DAY = 86_400
D0, D1, D3 = (date(1970, 1, day) for day in (1, 2, 4))


def at(seconds):
    return EPOCH + timedelta(seconds=seconds)


def document(txid, block_hash, time, inputs, outputs, vsize=None):
    vin = [{"txid": prev_txid, "vout": n} for prev_txid, n in inputs] or [
        {"coinbase": "00"}
    ]
    vout = [
        {"value": Decimal(value), "n": n, "scriptpubkey": {"addresses": addresses}}
        for n, (value, addresses) in enumerate(outputs)
    ]
    return txid, block_hash, time, vin, vout, vsize


def make_block_message(message_id, arrival_seconds, *field_values):
    payload = json.dumps(
        dict(zip(["hash", "height", "time", "nTx", "miner", "rewards"], field_values))
    )
    return message_id, None, payload.encode(), "btc_block", at(arrival_seconds)


BLOCK_RESPONSE = (
    '{"height": 10, "time": 100, "nTx": "2", "tx": ["p", "p"], "difficulty": 3}'
)
COINBASE_RESPONSE = '{"time": 100, "vin": [{"coinbase": "00"}], "vout": [{"value": 1e-08, "scriptPubKey": {}}]}'

TABLES = {
    "btc_block": [
        ("b1", 1, 0, 2, "A", 10),
        ("b2", 2, 700, 1, "A", 10),
        ("r2", 2, 650, 1, "B", 20),
        ("b3", 3, 600, 3, "a", 0),
        ("b6", 6, SECONDS_PER_DAY, 1, "B", 5),
        ("b7", 7, SECONDS_PER_DAY + 600, 1, "C", 15),
        ("b8", 8, 3 * SECONDS_PER_DAY, 1, "A", 0),
    ],
    "btc_tx_meta": [
        ("c1", "b1", 0),
        ("t1", "b1", 0),
        ("t2", "b2", 700),
        ("t3", "r2", 650),
        ("t4", "r2", 650),
        ("t5", "gone", SECONDS_PER_DAY),
    ],
    "btc_vout": [
        ("t1", 4, "X", 0),
        ("t1", 4, "Y", 1),
        ("t1", 0, "nonstandard", 2),
        ("t2", 3, "Y", 0),
        ("t3", 3, "A", 0),
        ("t5", 2, "X", 0),
        ("t5", 1, "Z", 1),
        ("lost", 9, "X", 0),
    ],
    "btc_vin": [
        ("t1", "t2", 0),
        ("t1", "t3", 0),
        ("c1", "t4", 0),
        ("t2", "t5", 0),
        ("old", "t5", 7),
    ],
    "known_addresses": [
        *[("X", "Shop", "merchant")] * 2,
        ("X", "Zed", "merchant"),
        ("Y", None, "exchange"),
        ("A", "P", "pool"),
        ("a", "P", "pool"),
        ("B", "Q", "exchange"),
    ],
    "block_index": [(10, "m10"), (11, "m11"), (12, "m12"), (13, "m13")],
    "raw_blocks": [
        *[("m10", 10, 100, 2, ["k10", "p"], "m9", 3.0)] * 2,
        ("m11", 11, 700, 9, ["k11", "q", "absent"], "other", 1.0),
        ("s11", 11, 690, 1, ["ks"], "m10", 1.0),
        ("m13", 20, 900, 1, ["p"], "m12", None),
    ],
    "raw_transactions": [
        *[document("k10", "m10", 100, [], [(6, ["A"]), (2, ["B", "A"])])] * 2,
        document("k11", "m11", 700, [], [(1, []), (4, ["B"])]),
        document("ks", "s11", 690, [], [(5, ["C"])]),
        document("p", "m10", 100, [("t1", 1)], [("3.5", ["X"])], vsize=250),
        document(
            "q",
            "m11",
            700,
            [("k10", 0), ("nowhere", 0)],
            [(2, None), (2, ["Y"])],
            vsize=100,
        ),
    ],
    "index_changes": [
        (change_id, at(change_id), height, block_hash, connected, 0, None)
        for change_id, height, block_hash, connected in [
            *[(1, 5, "x", True)] * 2,
            (2, 6, "y", True),
            (3, 6, "y", False),
            (4, 5, "never held", False),
            (5, 5, "z", True),
            (6, 5, "z", True),
            (7, 5, "x", True),
        ]
    ],
    "node_replies": [
        (1, 1, at(0), "getblockchaininfo", None, '{"blocks": 12}', ""),
        (2, 1, at(1), "getblockhash", "10", "", "error"),
        (3, 1, at(2), "getblockchaininfo", None, '{"blocks": 9}', None),
        (4, 1, at(3), "getblock", "m10", BLOCK_RESPONSE, ""),
        (5, 1, at(4), "getrawtransaction", "p", COINBASE_RESPONSE, ""),
        (6, 1, at(5), "getrawtransaction", "p", '{"vin": [1], "vout": []}', ""),
        (7, 1, at(6), "getblock", "m11", '{"height": 1', ""),
        (8, 1, at(8), "getblock", "m12", "{}", "error"),
        (9, 2, at(9), "getblockchaininfo", None, '{"blocks": 15}', ""),
    ],
    "topic_messages": [
        make_block_message(9, 10, "b1", 1, 0, 2, "A", 10),
        make_block_message(1, 3700, "b1", 1, 0, 2, "A", 10.0),
        make_block_message(2, 20, "b2", 2, 700, 1, "a", 10),
        make_block_message(3, 7300, "new", 9, 5, 1, "A", 10),
        make_block_message(4, 30, "timeless"),
    ],
}

EXPECTED = {
    "chart_series": [
        (0, 3, 0, 0, 4, 0, 0, 4, 8),
        (7, 1, 650, 650, 3, 3, 3, 3, 3),
        (8, 1, 700, 700, 3, 3, 3, 3, 3),
        (999, 2, SECONDS_PER_DAY, SECONDS_PER_DAY, 2, 1, 1, 2, 3),
    ],
    "transaction_details": [
        ("c1", "b1", 0, 1, [], []),
        ("t1", "b1", 0, 1, [], [(0, "X", 4), (1, "Y", 4), (2, "nonstandard", 0)]),
        ("t2", "b2", 700, 2, [("t1", 0, "X", 4)], [(0, "Y", 3)]),
        ("t3", "r2", 650, 2, [("t1", 0, "X", 4)], [(0, "A", 3)]),
        ("t4", "r2", 650, 2, [("c1", 0, None, None)], []),
        (
            "t5",
            "gone",
            SECONDS_PER_DAY,
            None,
            [("old", 7, None, None), ("t2", 0, "Y", 3)],
            [(0, "X", 2), (1, "Z", 1)],
        ),
    ],
    "largest_transactions": [
        (D0, 1, "t1", "b1", 8, 3, "X", 4),
        (D0, 2, "t2", "b2", 3, 1, "Y", 3),
        (D0, 3, "t3", "r2", 3, 1, "A", 3),
        (D1, 1, "t5", "gone", 3, 2, "X", 2),
    ],
    "block_summary": [
        ("b1", 1, "A", 2, 2, 0, 3, 8, "complete"),
        ("b2", 2, "A", 1, 1, 1, 1, 3, "complete"),
        ("r2", 2, "B", 1, 2, 2, 1, 3, "over"),
        ("b3", 3, "a", 3, 0, 0, 0, 0, "short"),
        ("b6", 6, "B", 1, 0, 0, 0, 0, "short"),
        ("b7", 7, "C", 1, 0, 0, 0, 0, "short"),
        ("b8", 8, "A", 1, 0, 0, 0, 0, "short"),
        ("gone", None, None, None, 1, 2, 2, 3, "no_block_row"),
    ],
    "daily_chain_activity": [
        (D0, 4, 40, 5, 3, 5, 14, 1, 3, 3),
        (D1, 2, 20, 1, 2, 2, 3, 0, 2, 1),
        (D3, 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ],
    "block_intervals": [
        (D0, 2, 300.0, 300.0, -50, 650, 1, 1),
        (D1, 1, 600.0, 600.0, 600, 600, 0, 0),
        (D3, 1, 172_200.0, 172_200.0, 172_200, 172_200, 0, 1),
    ],
    "address_summary": [
        ("A", 3, 20, 1, 3, 0, 0, 3 * SECONDS_PER_DAY),
        ("a", 1, 0, 0, 0, 0, 600, 600),
        ("B", 2, 25, 0, 0, 0, 650, SECONDS_PER_DAY),
        ("C", 1, 15, 0, 0, 0, SECONDS_PER_DAY + 600, SECONDS_PER_DAY + 600),
        ("X", 0, 0, 3, 15, 4, 0, SECONDS_PER_DAY),
        ("Y", 0, 0, 2, 7, 3, 0, 700),
        ("Z", 0, 0, 1, 1, 0, SECONDS_PER_DAY, SECONDS_PER_DAY),
    ],
    "address_statement": [
        ("A", "t3", 650, 1, 3, 0, 3),
        ("X", "t1", 0, 1, 4, 0, 4),
        ("X", "t3", 650, 2, 0, 4, 0),
        ("X", "t2", 700, 3, 0, 4, -4),
        ("X", "t5", SECONDS_PER_DAY, 4, 2, 0, -2),
        ("X", "lost", None, 5, 9, 0, 7),
        ("Y", "t1", 0, 1, 4, 0, 4),
        ("Y", "t2", 700, 2, 3, 0, 7),
        ("Y", "t5", SECONDS_PER_DAY, 3, 0, 3, 4),
        ("Z", "t5", SECONDS_PER_DAY, 1, 1, 0, 1),
    ],
    "owner_flows": [
        (D0, "unknown", "Shop", 1, 1, 4),
        (D0, "unknown", "unknown", 1, 2, 4),
        (D0, "Shop", "unknown", 1, 1, 3),
        (D0, "Shop", "P", 1, 1, 3),
        (D1, "unknown", "Shop", 1, 1, 2),
        (D1, "unknown", "unknown", 1, 1, 1),
    ],
    "main_chain_history": [
        (1, 5, "x", at(1), at(4), 2, "z"),
        (2, 6, "y", at(2), at(3), 1, None),
        (5, 5, "z", at(5), at(7), 1, "x"),
        (7, 5, "x", at(7), None, None, None),
    ],
    "resolved_inputs": [
        ("t2", "t1", 0, "resolved", "X", 4, 700, 4 * 700 / SECONDS_PER_DAY),
        ("t3", "t1", 0, "resolved", "X", 4, 650, 4 * 650 / SECONDS_PER_DAY),
        ("t4", "c1", 0, "no_output", None, None, 650, None),
        ("t5", "t2", 0, "resolved", "Y", 3, 85_700, 3 * 85_700 / SECONDS_PER_DAY),
        ("t5", "old", 7, "unknown", None, None, None, None),
    ],
    "double_spends": [
        ("t1", 0, "t3", 2, 1, 4, "r2", 650, 2, "B"),
        ("t1", 0, "t2", 2, 2, 4, "b2", 700, 2, "A"),
    ],
    "holder_concentration": [(4, 19, 31 / 76, 11 / 19, 11 / 19, 1)],
    "coin_age_bands": [(D0, 0, 4, 10), (D1, 0, 2, 3), (D1, 1, 3, 7)],
    "transaction_fees": [
        ("p", 1, 0, 4, Decimal("3.5"), Decimal("0.5"), 200_000.0),
        ("q", 2, 1, None, 4, None, None),
    ],
    "reward_spending": [("k10", 100, "A", 6, "q", 600, "nonstandard")],
    "export_validation": [
        ("no_block", "m12", None),
        ("height_mismatch", "m13", None),
        ("count_mismatch", "m11", None),
        ("parent_mismatch", "m11", None),
        ("no_transaction", "m11", "absent"),
        ("wrong_block", "m13", "p"),
        ("unlisted", None, "ks"),
    ],
    "height_gaps": [(2, 2, "contested", 1, 2), (4, 5, "missing", 2, 0)],
    "topic_ledger_reconciliation": [
        ("btc_block", "matching", 1, 2, 1),
        ("btc_block", "differing", 1, 1, 0),
        ("btc_block", "topic_only", 1, 1, 0),
        ("btc_block", "table_only", 5, 0, 0),
        ("btc_tx_meta", "table_only", 6, 0, 0),
        ("btc_vin", "table_only", 5, 0, 0),
        ("btc_vout", "table_only", 8, 0, 0),
    ],
    "feed_latency": [
        (0, 2, 0, 0, 0, -680, -335.0, 10),
        (3600, 0, 1, 0, 0, None, None, None),
        (7200, 1, 0, 1, 1, 7295, 7295.0, 7295),
    ],
    "decode_block_documents": [
        (4, "m10", "ok", 10, 100, None, ["p", "p"], None, 3.0),
        (7, "m11", "unreadable", *[None] * 6),
        (8, "m12", "error", *[None] * 6),
    ],
    "decode_transaction_documents": [
        (
            5,
            "p",
            "ok",
            None,
            100,
            [("00", None, None)],
            [(Decimal("1e-8"), None, None)],
            True,
        ),
        (6, "p", "invalid", *[None] * 5),
    ],
    "chain_tip_backlog": [
        (1, 1, at(0), 12, None, None),
        (3, 1, at(2), 9, 10, 0),
        (9, 2, at(9), 15, None, None),
    ],
    "ingest_progress": [
        (1, 10, 1, 8, 2, at(0), 8.0, 0.125),
        (2, None, 0, 1, 0, at(9), 0.0, None),
    ],
    "monitor_multi_resolution": [
        *[
            (window_seconds, 0, 487, 0.33, 0.5, 4, 3)
            for window_seconds in (3600, 21_600, SECONDS_PER_DAY)
        ],
        *[
            (window_seconds, SECONDS_PER_DAY, SECONDS_PER_DAY + 300, 0.25, 0.75, 2, 2)
            for window_seconds in (3600, 21_600, SECONDS_PER_DAY)
        ],
        *[
            (window_seconds, 3 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY, None, None, 1, 1)
            for window_seconds in (3600, 21_600, SECONDS_PER_DAY)
        ],
        *[
            (window_seconds, 0, 62_078, 0.33, 0.42, 7, 4)
            for window_seconds in (7 * SECONDS_PER_DAY, 30 * SECONDS_PER_DAY)
        ],
    ],
    "pool_concentration": [
        (D0, 3, 2, 0.0, 0.5, "addr:B"),
        (D1, 2, 2, 0.25, 0.75, "addr:C"),
        (D3, 1, 1, None, None, "pool:P"),
    ],
    "full_reward_concentration": [(D0, 2, 1, 13, 6, 2, 0.0, 0.5)],
    "miner_lorenz_curve": [
        (D0, "a", 0, 1, 1 / 3, 0.0),
        (D0, "A", 20, 2, 2 / 3, 0.5),
        (D0, "B", 20, 3, 1.0, 1.0),
        (D1, "B", 5, 1, 0.5, 0.25),
        (D1, "C", 15, 2, 1.0, 1.0),
        (D3, "A", 0, 1, 1.0, None),
    ],
    "miner_leaderboard": [
        (D0, 1, "A", 2, 20, 0.5, None),
        (D0, 2, "B", 1, 20, 0.5, None),
        (D0, 3, "a", 1, 0, 0.0, None),
        (D1, 1, "C", 1, 15, 0.75, None),
        (D1, 2, "B", 1, 5, 0.25, 2),
        (D3, 1, "A", 1, 0, None, None),
    ],
    "miner_churn": [
        (D0, 3, 3, 0, 0, 0, 1.0),
        (D1, 2, 1, 1, 0, 2, 0.75),
        (D3, 1, 0, 0, 1, 0, None),
    ],
    "miner_streaks": [("A", 1, 2, 2, 20, 700)],
    "miner_hash_rate": [
        (D0, "A", 1, 3 * 2**32 / SECONDS_PER_DAY, 0.75),
        (D0, "unknown", 1, 2**32 / SECONDS_PER_DAY, 0.25),
    ],
    "stale_rate_by_pool": [
        ("pool:P", 1, 0, 0.0, []),
        ("unknown", 1, 0, 0.0, []),
        ("addr:C", 1, 1, 1.0, [("unknown", 1)]),
    ],
}


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, chain, name):
    assert_rows_equal(JOBS[name](spark, chain), EXPECTED[name])


def test_decoded_responses_are_stored_once_as_documents_or_rejects(
    spark, chain, tmp_path
):
    with tables_in(str(tmp_path)):
        for job_name in ["decode_block_documents", "decode_transaction_documents"] * 2:
            JOBS[job_name](spark, chain)
    blocks_df, transactions_df, rejects_df = (
        KeyedTable(spark, str(tmp_path / "documents"), spec).read()
        for spec in (BLOCK_DOCUMENTS, TRANSACTION_DOCUMENTS, REJECTED_REPLIES)
    )
    assert_rows_equal(blocks_df, [(4, "m10", 10, 100, None, ["p", "p"], None, 3.0)])
    assert_rows_equal(
        transactions_df,
        [
            (
                5,
                "p",
                None,
                100,
                [("00", None, None)],
                [(Decimal("1e-8"), None, None)],
                True,
            )
        ],
    )
    expected_rejects = [
        (6, '{"vin": [1], "vout": []}', "invalid"),
        (7, '{"height": 1', "unreadable"),
        (8, "{}", "error"),
    ]
    assert_rows_equal(
        rejects_df.select("call_id", "stdout", "reason"), expected_rejects
    )


def test_backfill_rejects_out_of_range_block_time(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        btc_block=[("far", 1, -(2**63), 1, "A", 1), ("near", 2, 0, 1, "A", 1)],
    )
    with tables_in(str(tmp_path)):
        assert JOBS["monitor_backfill"](spark, input_dir).count() == 1
    (rejected_row,) = (
        KeyedTable(spark, str(tmp_path / "monitor"), REJECTED_ROWS).read().collect()
    )
    assert (json.loads(rejected_row.record)["hash"], rejected_row.reason) == (
        "far",
        "time_out_of_range",
    )
