"""A synthetic three-block chain with hand-calculated expected ledger rows."""

from __future__ import annotations

import json
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

from ledgerloom.schemas import BLOCK_INDEX
from tests.support import add_file

T = 1704067200


def _make_output(output_index: int, value: float, *addresses: str) -> dict:
    return {
        "value": value,
        "n": output_index,
        "scriptPubKey": {"addresses": list(addresses)} if addresses else {},
    }


def _make_transaction(
    txid: str, block: dict, inputs: list[tuple[str, int]], *outputs: dict
) -> dict:
    vin = [{"txid": prev_txid, "vout": n} for prev_txid, n in inputs] or [
        {"coinbase": "00"}
    ]
    return {
        "txid": txid,
        "blockhash": block["hash"],
        "time": block["time"],
        "vin": vin,
        "vout": list(outputs),
    }


B100, B101, B102 = BLOCKS = [
    {"hash": "b100", "height": 100, "time": T, "nTx": 3, "tx": ["c100", "t1", "t2"]},
    {"hash": "b101", "height": 101, "time": T + 600, "nTx": 1, "tx": ["c101"]},
    {"hash": "b102", "height": 102, "time": T + 1201, "nTx": 2, "tx": ["c102", "t3"]},
]
TRANSACTIONS = [
    _make_transaction("c100", B100, [], _make_output(0, 12.5, "A"), _make_output(1, 0)),
    _make_transaction(
        "t1",
        B100,
        [("p0", 3)],
        _make_output(0, 1.5, "X"),
        _make_output(1, 1e-08, "Y", "Z"),
    ),
    _make_transaction(
        "t2",
        B100,
        [("t1", 1), ("t1", 0)],
        _make_output(0, 1.4, "W"),
        _make_output(1, 0),
    ),
    _make_transaction("c101", B101, [], _make_output(0, 0), _make_output(1, 12.5, "B")),
    _make_transaction(
        "c102", B102, [], _make_output(0, 7.5, "B", "Q"), _make_output(1, 5.0, "C")
    ),
    _make_transaction("t3", B102, [("c100", 0)], _make_output(0, 12.4, "X")),
]

# b101 has no btc_block row because its first coinbase output has no address. b102's reward counts only the first output.
EXPECTED_LEDGER = {
    "btc_block": [
        ("b100", 100, T, 3, "A", Decimal("12.5")),
        ("b102", 102, T + 1201, 2, "B", Decimal("7.5")),
    ],
    "btc_tx_meta": [
        ("c100", "b100", T),
        ("t1", "b100", T),
        ("t2", "b100", T),
        ("c101", "b101", T + 600),
        ("c102", "b102", T + 1201),
        ("t3", "b102", T + 1201),
    ],
    "btc_vin": [("p0", "t1", 3), ("t1", "t2", 1), ("t1", "t2", 0), ("c100", "t3", 0)],
    "btc_vout": [
        ("t1", Decimal("1.5"), "X", 0),
        ("t1", Decimal("0.00000001"), "Y", 1),
        ("t2", Decimal("1.4"), "W", 0),
        ("t2", Decimal(0), "nonstandard", 1),
        ("t3", Decimal("12.4"), "X", 0),
    ],
}

# The mean time ends in .5 and is floored. Both ratios, 0.125 and 0.625, are rounded half to even.
EXPECTED_SERIES = [(T, T + 3600, T + 600, 0.12, 0.62)]


def write_export(
    export_dir: Path,
    blocks: Iterable[dict] = BLOCKS,
    transactions: Iterable[dict] = TRANSACTIONS,
) -> str:
    """Write the full block index and the given block and transaction documents."""
    add_file(
        export_dir, BLOCK_INDEX, [(block["height"], block["hash"]) for block in BLOCKS]
    )
    append_to_export(export_dir, blocks, transactions)
    return str(export_dir)


def append_to_export(
    export_dir: Path, blocks: Iterable[dict] = (), transactions: Iterable[dict] = ()
) -> None:
    """Append documents to an export as JSON Lines, ending each file with a deliberately truncated record."""
    for table_name, documents in (
        ("raw_blocks", blocks),
        ("raw_transactions", transactions),
    ):
        table_dir = export_dir / f"{table_name}.json"
        table_dir.mkdir(exist_ok=True)
        lines = [*map(json.dumps, documents), '{"hash": "b1']
        (table_dir / f"part-{len(list(table_dir.iterdir()))}.json").write_text(
            "\n".join(lines)
        )
