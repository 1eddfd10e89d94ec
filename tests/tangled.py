"""Generate small synthetic fuzz tables with key collisions, duplicates and malformed records.

Keys are drawn from low-cardinality pools to produce ties, cycles, double spends and competing blocks.
Timestamps fall on both sides of the Unix epoch and amounts cover the extremes of their type. Only
primary key and NOT NULL constraints are enforced.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from ledgerloom import schemas
from ledgerloom.schemas import json_name

ADDRESSES = [
    "A",
    "a",
    "B",
    "b ",
    "C",
    "D",
    "E",
    "F",
    "G",
    "é",
    "Ａ",
    "\U0001f600",
    "",
    "nonstandard",
    "unknown",
]
AMOUNTS = ["12.5"] * 6 + [
    "6.25",
    "6.25",
    "7.5",
    "0",
    "0",
    "0.00000001",
    "1.23456789",
    "-3",
    "99999999.99999999",
]
TIMES = [
    day * 86400 + hour * 3600 + second
    for day in (-1, 0, 1, 3)
    for hour in (0, 1, 2)
    for second in (-1, 0, 1801)
]
HASHES = [f"{number:064x}" for number in range(0xB00, 0xB00 + 90)]
TXIDS = [f"t{number}" for number in range(150)]
HEIGHTS = [*range(40), 143, 144, 145, 150, 288, 300]
INVALID_FIELD_VALUES = [
    None,
    "text",
    "5",
    5,
    1.5,
    2.0,
    True,
    [],
    ["x", 1],
    {},
    {"a": 1},
    2**31,
    2**70,
]
NON_OBJECT_PAYLOADS = [None, "", " ", "null", "[]", "5", '"text"', "{'a': 1}"]
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def generate_fuzz_tables(seed: int) -> dict[str, list[tuple]]:
    """Return random rows for all eleven tables, keyed by table name."""
    return _FuzzDataGenerator(seed).tables()


class _FuzzDataGenerator(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        height_by_hash = dict(
            zip(self.sample(HASHES, 45), self.sample([*HEIGHTS, *range(301, 325)], 45))
        )
        blocks = [
            self.block_document(block_hash, height_by_hash)
            for block_hash in self.sample(HASHES, 80)
        ]
        transactions = [
            self.transaction_document(txid, list(height_by_hash))
            for txid in self.sample(TXIDS, 140)
        ]
        ledger = {
            spec.name: self.stored(spec, size)
            for spec, size in zip(schemas.LEDGER_TABLES, (150, 250, 260, 500))
        }
        owners = ["P", "p", "P ", "Ö", "unknown", None]
        categories = ["pool", "pool", "theft", "exchange", None]
        known_addresses = [
            (self.choice(ADDRESSES), self.choice(owners), self.choice(categories))
            for _ in range(12)
        ]
        return {
            **ledger,
            "block_index": [
                (height, block_hash) for block_hash, height in height_by_hash.items()
            ],
            "raw_blocks": self.with_repeats(blocks),
            "raw_transactions": self.with_repeats(transactions),
            "node_replies": self.replies(blocks, transactions),
            "topic_messages": self.messages(ledger),
            "known_addresses": self.with_repeats(
                [*known_addresses, ("G", "Thief", "theft"), ("A", "P", "pool")]
            ),
            "index_changes": self.with_repeats(
                [self.index_change(n) for n in self.sample(range(-50, 900), 130)]
            ),
        }

    def mostly(self, value, fallback=None, chance=0.93):
        return value if self.random() < chance else fallback

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 4)
        self.shuffle(rows)
        return rows

    def amount(self):
        return Decimal(self.choice(AMOUNTS))

    def address(self):
        return self.mostly(
            self.choice(ADDRESSES), f"rare{self.randrange(150)}", chance=0.4
        )

    def record(self, spec):
        txid = self.choice(TXIDS)
        time = self.choice(TIMES)
        position = self.randrange(3)
        if spec is schemas.BTC_BLOCK:
            miner = self.mostly("A", self.choice(ADDRESSES), chance=0.35)
            return (
                self.choice(HASHES),
                self.choice(HEIGHTS),
                time,
                position + 1,
                miner,
                self.amount(),
            )
        if spec is schemas.BTC_TX_META:
            return (
                txid,
                self.mostly(HASHES[0], self.choice(HASHES), chance=0.5),
                self.mostly(time, 1_550_000_000),
            )
        if spec is schemas.BTC_VIN:
            return self.mostly(self.choice(TXIDS), txid, chance=0.98), txid, position
        return txid, self.amount(), self.address(), position

    def stored(self, spec, max_rows):
        rows = [self.record(spec) for _ in range(max_rows)]
        return list(
            {
                tuple(row[spec.columns.index(name)] for name in spec.key): row
                for row in rows
            }.values()
        )

    def block_document(self, block_hash, height_by_hash):
        height = self.mostly(
            height_by_hash.get(block_hash, self.choice(list(height_by_hash.values()))),
            self.choice(HEIGHTS),
        )
        parent_hashes = [
            other
            for other, other_height in height_by_hash.items()
            if other_height == height - 1 and block_hash in height_by_hash
        ]
        parent_hash = self.mostly(self.choice(parent_hashes or HASHES))
        txids = [
            self.mostly(txid, chance=0.99)
            for txid in self.choices(TXIDS, k=self.randrange(6))
        ]
        txids += txids[: self.mostly(0, 1, chance=0.8)]
        difficulty = self.mostly(
            self.uniform(1, 9),
            self.choice([None, 0.0, -1.0, float("inf"), float("nan")]),
            0.8,
        )
        ntx = self.mostly(len(txids), self.choice([None, 9]))
        return (
            block_hash,
            height,
            self.choice(TIMES),
            ntx,
            self.mostly(txids),
            parent_hash,
            difficulty,
        )

    def index_change(self, change_id):
        height = self.mostly(self.choice(HEIGHTS), 7, chance=0.8)
        block_hash = self.mostly(HASHES[height % 90], self.choice(HASHES), chance=0.5)
        changed_at = EPOCH + timedelta(seconds=self.randrange(50))
        txids = self.mostly(self.choices(TXIDS, k=4))
        return (
            change_id,
            changed_at,
            height,
            block_hash,
            self.random() < 0.7,
            self.choice(TIMES),
            txids,
        )

    def transaction_document(self, txid, main_chain_hashes):
        def make_input():
            outpoint = {
                "txid": self.mostly(self.choice(TXIDS)),
                "vout": self.mostly(self.choice([0, 0, 0, 1, 2, -1])),
            }
            return self.mostly(
                {"coinbase": self.mostly(None, "00"), **outpoint}, chance=0.98
            )

        def make_output(position):
            addresses = self.mostly(
                [self.address()], self.choice([None, [], [None, "A"], ["B", "C"]]), 0.8
            )
            fields = {
                "value": self.mostly(self.amount()),
                "n": self.mostly(position, self.choice([None, 0, 1]), 0.8),
            }
            return self.mostly(
                {**fields, "scriptpubkey": self.mostly({"addresses": addresses})},
                chance=0.98,
            )

        vin = [make_input() for _ in range(self.randrange(4))]
        vin += vin[: self.mostly(0, 1)]
        if self.random() < 0.35:
            vin = [
                {
                    "coinbase": self.choice(["", "03abcdef2f502f", "not hex"]),
                    "txid": None,
                    "vout": None,
                }
            ]
        vout = [
            make_output(position)
            for position in range(self.mostly(self.randrange(1, 4), 0))
        ]
        blockhash = self.mostly(
            self.choice(main_chain_hashes), self.choice([None, *HASHES[:2]]), 0.85
        )
        return (
            txid,
            blockhash,
            self.mostly(self.choice(TIMES)),
            vin,
            vout,
            self.choice([None, 0, 200, 250]),
        )

    def as_json(self, value):
        """Convert a value to the node's JSON format, occasionally dropping a field or injecting an invalid type."""
        if self.random() < 0.02:
            return self.choice(INVALID_FIELD_VALUES)
        if isinstance(value, dict):
            return {
                json_name(name): self.as_json(item)
                for name, item in value.items()
                if self.random() < 0.99
            }
        if isinstance(value, list):
            return [self.as_json(item) for item in value]
        if isinstance(value, float):
            return value if 0 <= value < 10 else None
        return float(value) if isinstance(value, Decimal) else value

    def text(self, fields):
        """Serialize fields to JSON, occasionally corrupting the payload on purpose."""
        document = self.as_json({**fields, "further": {"tx": [1], "time": "x"}})
        payload = json.dumps(
            document, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        malformed = [
            *NON_OBJECT_PAYLOADS,
            payload[:-1],
            payload[:20],
            payload + "}",
            payload + payload,
            f"[{payload}]",
        ]
        return self.mostly(payload, self.choice(malformed))

    def replies(self, blocks, transactions):
        calls = [
            ("getblockchaininfo", None, self.text({"blocks": self.choice(HEIGHTS)}))
            for _ in range(30)
        ]
        for height in self.choices(HEIGHTS, k=70):
            line = self.choice(HASHES) + self.choice(["\n", "\r\n", " \t"])
            response = self.mostly(line, self.choice([None, "b0\n"]), 0.8)
            edge_case_argument = self.choice(
                [None, "", "-1", "7\n", "007", "1e1", "9" * 30]
            )
            calls.append(
                (
                    "getblockhash",
                    self.mostly(str(height), edge_case_argument, 0.85),
                    response,
                )
            )
        lookups = [
            ("getblock", schemas.RAW_BLOCKS, blocks),
            ("getrawtransaction", schemas.RAW_TRANSACTIONS, transactions),
        ]
        for method, spec, documents in lookups:
            for document in self.with_repeats(documents):
                response_document = self.mostly(document, self.choice(documents))
                argument = self.mostly(document[0], chance=0.98)
                calls.append(
                    (
                        method,
                        argument,
                        self.text(dict(zip(spec.columns, response_document))),
                    )
                )
        self.shuffle(calls)
        log_rows = [
            (
                i * 3,
                self.randrange(3),
                EPOCH + timedelta(seconds=i * 1.000001),
                *call,
                self.stderr(),
            )
            for i, call in enumerate(calls)
        ]
        return [*log_rows, (1, 9, EPOCH, "uptime", None, "1", "")]

    def stderr(self):
        return self.mostly(self.choice(["", "", None]), "error code: -5", 0.96)

    def messages(self, ledger):
        messages = []
        for message_id in self.sample(range(5000), 900):
            spec = self.choice(schemas.LEDGER_TABLES)
            fields = dict(
                zip(
                    spec.columns,
                    self.mostly(self.record(spec), self.choice(ledger[spec.name]), 0.8),
                )
            )
            text = self.text(fields)
            value = (
                None
                if text is None
                else self.mostly(
                    text.encode(), text.encode().replace(b"x", b"\xff"), 0.98
                )
            )
            delay = self.choice([0, 0.5, 3600, 7199.999999, 7200, 7201, 10800, 90000])
            arrival_time = EPOCH + timedelta(
                seconds=min(fields.get("time", 0), max(TIMES)) + delay
            )
            topic = self.mostly(
                spec.name,
                self.choice([spec.name.upper(), "heartbeat", "btc_block"]),
                0.97,
            )
            messages.append(
                (message_id, self.mostly(None, b"key"), value, topic, arrival_time)
            )
        return messages
