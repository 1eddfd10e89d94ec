"""Explicit schemas and keys for tables shared across jobs. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

AMOUNT_TYPE = "decimal(16,8)"
TOTAL_TYPE = "decimal(26,8)"
WIDE_INTEGER_TYPE = "decimal(38,0)"

# Placeholder for outputs without an address.
NONSTANDARD = "nonstandard"

# Columns whose JSON field name differs in node documents and topic messages.
JSON_FIELD_NAMES = {"ntx": "nTx", "scriptpubkey": "scriptPubKey"}


def json_name(column: str) -> str:
    """Return the JSON field name for a column."""
    return JSON_FIELD_NAMES.get(column, column)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, primary key and ordered mapping of columns to SQL types."""

    name: str
    key: list[str]
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in self.types.items()
        )

    def extended(self, name: str, **column_types: str) -> TableSpec:
        """Return a new table spec with the same key and additional columns."""
        return TableSpec(name, self.key, {**self.types, **column_types})


def table(name: str, key: list[str], /, **column_types: str) -> TableSpec:
    """Declare a table."""
    return TableSpec(name, key, column_types)


BTC_BLOCK = table(
    "btc_block",
    ["hash"],
    hash="string",
    height="bigint",
    time="bigint",
    ntx="int",
    miner="string",
    rewards=AMOUNT_TYPE,
)
BTC_TX_META = table(
    "btc_tx_meta", ["txid"], txid="string", blockhash="string", time="bigint"
)
BTC_VIN = table(
    "btc_vin",
    ["vin_txid", "txid", "vin_n"],
    vin_txid="string",
    txid="string",
    vin_n="int",
)
BTC_VOUT = table(
    "btc_vout",
    ["txid", "vout_n"],
    txid="string",
    val=AMOUNT_TYPE,
    addr="string",
    vout_n="int",
)

LEDGER_TABLES = (BTC_BLOCK, BTC_TX_META, BTC_VIN, BTC_VOUT)

# Combined schema of the four ledger tables, for results that union their rows.
LEDGER_TYPES = {
    column: sql_type
    for spec in LEDGER_TABLES
    for column, sql_type in spec.types.items()
}

BLOCK_INDEX = table("block_index", ["height"], height="bigint", hash="string")
RAW_BLOCKS = table(
    "raw_blocks",
    ["hash"],
    hash="string",
    height="bigint",
    time="bigint",
    ntx="int",
    tx="array<string>",
    previousblockhash="string",
    difficulty="double",
)
RAW_TRANSACTIONS = table(
    "raw_transactions",
    ["txid"],
    txid="string",
    blockhash="string",
    time="bigint",
    vin="array<struct<coinbase:string,txid:string,vout:int>>",
    vout=f"array<struct<value:{AMOUNT_TYPE},n:int,scriptpubkey:struct<addresses:array<string>>>>",
    vsize="int",
)
INDEX_CHANGES = table(
    "index_changes",
    ["change_id"],
    change_id="bigint",
    changed_at="timestamp",
    height="bigint",
    hash="string",
    connected="boolean",
    time="bigint",
    tx="array<string>",
)
NODE_REPLIES = table(
    "node_replies",
    ["call_id"],
    call_id="bigint",
    run_id="bigint",
    called_at="timestamp",
    method="string",
    argument="string",
    stdout="string",
    stderr="string",
)
TOPIC_MESSAGES = table(
    "topic_messages",
    ["topic", "message_id"],
    message_id="bigint",
    key="binary",
    value="binary",
    topic="string",
    timestamp="timestamp",
)
KNOWN_ADDRESSES = table(
    "known_addresses",
    ["addr", "owner", "category"],
    addr="string",
    owner="string",
    category="string",
)

MONITOR_DATA = table(
    "monitor_data",
    ["window_start", "window_end"],
    window_start="bigint",
    window_end="bigint",
    time="bigint",
    gini_index="double",
    max_hash_rate="double",
    blocks="bigint",
    miners="bigint",
    total_rewards=TOTAL_TYPE,
)

# The monitor_data columns needed to plot the time series.
MONITOR_SERIES_COLUMNS = [
    "window_start",
    "window_end",
    "time",
    "gini_index",
    "max_hash_rate",
]

REJECTED_MESSAGES = TOPIC_MESSAGES.extended(
    "rejected_messages", reason="string", field="string"
)
REJECTED_ROWS = table(
    "rejected_rows",
    ["record", "table_name"],
    table_name="string",
    record="string",
    reason="string",
)


def get_ledger_table(name: str) -> TableSpec:
    """Look up a ledger table spec by name, raising ValueError if there is no match."""
    for spec in LEDGER_TABLES:
        if spec.name == name:
            return spec
    raise ValueError(
        f"{name!r} is not a ledger table; expected one of {[spec.name for spec in LEDGER_TABLES]}"
    )
