"""DuckDB SQL equivalents of the single-step jobs."""

from __future__ import annotations

from ledgerloom.plans.audit.sql import MESSAGE_REJECTS_SQL
from ledgerloom.plans.ingest.sql import (
    CALLS,
    LEDGER_BACKFILL_SQL,
    PENDING_HEIGHTS_SQL,
    flatten_documents,
    select_block_txids,
    loaded_rows,
)
from ledgerloom.plans.sql import (
    ARRIVAL_SECONDS,
    DOCUMENTS,
    IS_COINBASE,
    LEDGER_COLUMNS,
    MAIN_BLOCKS,
    decoded,
    union_ledger_tables,
    all_not_null,
    floor_to,
    divide_half_even,
    json_value,
    monitor,
    total,
    units,
    select_new_rows,
    valid,
    assign_windows,
)
from ledgerloom.schemas import BTC_BLOCK, BTC_TX_META, BTC_VIN, BTC_VOUT, TableSpec


def _with_rejection_reason(spec: TableSpec, relation: str) -> str:
    is_complete = all_not_null(spec.columns)
    row_number = f"row_number() OVER (PARTITION BY {', '.join(spec.key)}, {is_complete} ORDER BY {', '.join(spec.columns)})"
    return f"""
    SELECT *, CASE WHEN NOT ({is_complete}) THEN 'missing_field' WHEN {row_number} > 1 THEN 'duplicate_key' END AS reason
    FROM {relation}"""


CHAIN_TIP_SQL = """
SELECT *, greatest(tip - last_height, 0) AS backlog FROM (
    SELECT (SELECT max(height) FROM block_index) AS tip,
           (SELECT coalesce(max(height), -1) FROM btc_block) AS last_height)
"""
HEIGHT_LIMIT_SQL = f"""
SELECT round_no, min(height) AS first_height, max(height) AS last_height, count(hash) AS indexed
FROM ({PENDING_HEIGHTS_SQL}) WHERE height <= 1000000 GROUP BY round_no
"""
HEIGHT_TO_HASH_SQL = (
    f"SELECT height, hash FROM ({PENDING_HEIGHTS_SQL}) WHERE hash IS NOT NULL"
)
HASH_TO_BLOCK_SQL = f"SELECT * FROM {MAIN_BLOCKS}"
BLOCK_TXS_SQL = f"SELECT hash, height, block_time AS time, ntx, txid FROM {select_block_txids(MAIN_BLOCKS)}"
TXID_TO_TX_SQL = f"""
SELECT txid, hash, height, blockhash, len(vin)::INT AS inputs, len(vout)::INT AS outputs
FROM {select_block_txids(MAIN_BLOCKS)} LEFT JOIN {DOCUMENTS} USING (txid)
"""
COINBASE_SPLIT_SQL = f"SELECT txid, {IS_COINBASE} AS is_coinbase FROM {DOCUMENTS}"

_LISTED_DOCUMENTS = (
    f"(FROM {select_block_txids(MAIN_BLOCKS)} JOIN {DOCUMENTS} USING (txid))"
)
BLOCK_REWARDS_SQL = _with_rejection_reason(
    BTC_BLOCK,
    f"(SELECT DISTINCT * FROM {flatten_documents(BTC_BLOCK, _LISTED_DOCUMENTS)})",
)
TX_META_SQL = _with_rejection_reason(
    BTC_TX_META, flatten_documents(BTC_TX_META, DOCUMENTS)
)
TX_INPUTS_SQL = _with_rejection_reason(BTC_VIN, flatten_documents(BTC_VIN, DOCUMENTS))
TX_OUTPUTS_SQL = _with_rejection_reason(
    BTC_VOUT, flatten_documents(BTC_VOUT, DOCUMENTS)
)
OUTPUT_ADDRESS_SQL = f"""
SELECT txid, (place - 1)::INT AS position, item.scriptpubkey.addresses AS addresses,
       coalesce(addresses[1], 'nonstandard') AS addr
FROM (SELECT txid, unnest(vout) AS item, generate_subscripts(vout, 1) AS place FROM {DOCUMENTS})
"""
TABLE_ROWS_SQL = f"SELECT table_name, {LEDGER_COLUMNS} FROM {union_ledger_tables(lambda spec: spec.name)}"
INSERT_IF_ABSENT_SQL = f"""
SELECT table_name, {LEDGER_COLUMNS} FROM {union_ledger_tables(lambda spec: select_new_rows(loaded_rows(spec), spec))}
"""
LEDGER_SINK_SQL = f"{TABLE_ROWS_SQL} UNION ALL {INSERT_IF_ABSENT_SQL}"
FANOUT_SINK_SQL = (
    f"SELECT unnest(['table', 'topic']) AS sink, * FROM ({LEDGER_BACKFILL_SQL})"
)

_HOURLY_METRICS = monitor(assign_windows("btc_block"))

MINER_RECORDS_SQL = "SELECT miner, rewards, time FROM btc_block"
MINER_TOTALS_SQL = f"""
SELECT window_start, window_end, miner, {total('rewards')} AS total_rewards, sum(time)::BIGINT AS time_sum,
       count(*) AS blocks
FROM {assign_windows('btc_block')} GROUP BY ALL
"""
NONEMPTY_WINDOWS_SQL = f"SELECT window_start, window_end FROM {_HOURLY_METRICS}"
WINDOW_BLOCK_COUNT_SQL = (
    f"SELECT window_start, window_end, blocks FROM {_HOURLY_METRICS}"
)
WINDOW_MEAN_TIME_SQL = f"SELECT window_start, window_end, time FROM {_HOURLY_METRICS}"
MINER_MEAN_TIMES_SQL = f"""
SELECT window_start, window_end, miner, {floor_to('time_sum', 'blocks')} // blocks AS time FROM ({MINER_TOTALS_SQL})
"""
MINER_SHARES_SQL = f"""
SELECT window_start, window_end, miner, {divide_half_even(units('total_rewards'), units('whole'))} AS share
FROM (SELECT *, sum(total_rewards) OVER (PARTITION BY window_start) AS whole FROM ({MINER_TOTALS_SQL}))
"""
MINER_RANK_SQL = f"""
SELECT window_start, window_end, miner, total_rewards,
       row_number() OVER (PARTITION BY window_start ORDER BY total_rewards, miner) AS position
FROM ({MINER_TOTALS_SQL})
"""
SORTED_REWARDS_SQL = f"""
SELECT window_start, window_end, total_rewards, min(position) AS first_position, max(position) AS last_position
FROM ({MINER_RANK_SQL}) GROUP BY ALL
"""
TOP_REWARD_SQL = f"""
SELECT window_start, window_end, max(total_rewards) AS top_reward FROM ({MINER_TOTALS_SQL}) GROUP BY ALL
"""
MAX_HASH_RATE_SQL = (
    f"SELECT window_start, window_end, max_hash_rate FROM {_HOURLY_METRICS}"
)
GINI_INDEX_SQL = (
    f"SELECT window_start, window_end, miners, gini_index FROM {_HOURLY_METRICS}"
)
TUMBLING_WINDOW_SQL = f"SELECT * FROM {monitor(assign_windows('btc_block', 86400))}"
SLIDING_WINDOW_SQL = f"SELECT * FROM {monitor(assign_windows('btc_block', 3600, 1200))}"
ARRIVAL_TIME_WINDOW_SQL = f"""
SELECT * FROM {monitor(assign_windows(valid(BTC_BLOCK, ['miner', 'time', 'rewards']), clock=ARRIVAL_SECONDS))}
"""
MONITOR_SINK_SQL = ARRIVAL_TIME_WINDOW_SQL

TOPIC_SOURCE_SQL = "SELECT message_id, try(decode(value)) AS value FROM topic_messages WHERE topic = 'btc_block'"
TOPIC_SINK_SQL = "SELECT * FROM btc_block"
DECODED_MESSAGES_SQL = f"""
SELECT message_id, m.topic, {LEDGER_COLUMNS}, reason
FROM topic_messages m LEFT JOIN {union_ledger_tables(decoded)} USING (message_id)
LEFT JOIN ({MESSAGE_REJECTS_SQL}) USING (message_id)
"""
POLLED_TIPS_SQL = f"""
SELECT call_id, {json_value('doc', '$.blocks', 'bigint')} AS tip FROM {CALLS} WHERE method = 'getblockchaininfo'
"""
LOOKED_UP_HASHES_SQL = f"SELECT call_id, asked AS height, found AS hash FROM {CALLS} WHERE method = 'getblockhash'"
PRESENT_FIELDS_SQL = f"""
SELECT txid, blockhash IS NOT NULL AS has_blockhash, time IS NOT NULL AS has_time,
       list_count([item.coinbase FOR item IN vin]) > 0 AS has_coinbase,
       list_count([item.scriptpubkey.addresses[1] FOR item IN vout]) > 0 AS has_address
FROM {DOCUMENTS}
"""
LISTED_ENDS_SQL = """
SELECT DISTINCT hash, len(tx)::INT AS listed, tx[1] AS first_txid, tx[-1] AS last_txid FROM raw_blocks
"""
