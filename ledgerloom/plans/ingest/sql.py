"""DuckDB SQL equivalents of the ingest jobs."""

from __future__ import annotations

from ledgerloom.plans.sql import (
    CONFIRMED_TRANSACTIONS,
    DOCUMENTS,
    IS_COINBASE,
    LEDGER_COLUMNS,
    MAIN_BLOCKS,
    MINER,
    union_ledger_tables,
    all_not_null,
    json_object,
    json_value,
    least,
    total,
    select_new_rows,
)
from ledgerloom.schemas import (
    AMOUNT_TYPE,
    BTC_BLOCK,
    BTC_TX_META,
    BTC_VIN,
    BTC_VOUT,
    TableSpec,
)


def select_block_txids(blocks: str) -> str:
    """Return SQL that explodes each block into one row per distinct txid."""
    return f"""(
    SELECT hash, height, time AS block_time, ntx, txid, min(place) AS place
    FROM (SELECT *, unnest(tx) AS txid, generate_subscripts(tx, 1) AS place FROM {blocks}) GROUP BY ALL)"""


def _select_complete_blocks(blocks: str, documents: str) -> str:
    incomplete_hashes = f"(SELECT hash FROM {select_block_txids(blocks)} ANTI JOIN {documents} USING (txid))"
    return f"(FROM {blocks} WHERE tx IS NOT NULL AND hash NOT IN {incomplete_hashes})"


_LOADED_BLOCKS = _select_complete_blocks(MAIN_BLOCKS, DOCUMENTS)


def flatten_documents(spec: TableSpec, documents: str) -> str:
    """Return SQL that flattens transaction documents into a table's rows.

    For btc_block, the documents must include their block's fields.
    """
    return {
        BTC_BLOCK: f"""(
            SELECT blockhash AS hash, height, block_time AS time, ntx, {MINER} AS miner, vout[1].value AS rewards
            FROM {documents} WHERE {IS_COINBASE} AND {MINER} IS NOT NULL)""",
        BTC_TX_META: f"(SELECT txid, blockhash, time FROM {documents})",
        BTC_VIN: f"""(
            SELECT item.txid AS vin_txid, txid, item.vout AS vin_n
            FROM (SELECT txid, unnest(vin) AS item FROM {documents} WHERE NOT {IS_COINBASE}))""",
        BTC_VOUT: f"""(
            SELECT txid, item.value AS val, coalesce(item.scriptpubkey.addresses[1], 'nonstandard') AS addr,
                   item.n AS vout_n
            FROM (SELECT txid, unnest(vout) AS item FROM {documents} WHERE NOT {IS_COINBASE}))""",
    }[spec]


def _select_candidate_rows(spec: TableSpec) -> str:
    documents = (
        f"(FROM {select_block_txids(_LOADED_BLOCKS)} JOIN {DOCUMENTS} USING (txid))"
    )
    return f"(FROM {flatten_documents(spec, documents)} WHERE {all_not_null(spec.columns)})"


def loaded_rows(spec: TableSpec) -> str:
    """Return SQL for the rows that a full load of the export inserts into an empty table."""
    return least(_select_candidate_rows(spec), spec, ", ".join(spec.columns))


def _contents(blocks: str, documents: str) -> str:
    return f"""(
    WITH entries AS (SELECT *, {IS_COINBASE} AS is_coinbase FROM {select_block_txids(blocks)} JOIN {documents} USING (txid)),
    transfers AS (SELECT hash, unnest(vout) AS item FROM entries WHERE NOT is_coinbase),
    coinbases AS (SELECT DISTINCT ON (hash) hash, vout FROM entries WHERE is_coinbase ORDER BY hash, place)
    SELECT b.hash, height, time, ntx,
           (SELECT count(*) FROM entries WHERE hash = b.hash) AS transactions,
           (SELECT count(*) FROM entries ANTI JOIN btc_tx_meta USING (txid) WHERE hash = b.hash) AS new_transactions,
           {MINER} AS miner,
           CASE WHEN miner IS NOT NULL THEN vout[1].value END AS rewards,
           (SELECT coalesce(sum(len(vin)), 0)::BIGINT FROM entries WHERE hash = b.hash AND NOT is_coinbase) AS inputs,
           (SELECT count(*) FROM transfers WHERE hash = b.hash) AS outputs,
           (SELECT count(*) FROM transfers WHERE hash = b.hash AND item.scriptpubkey.addresses[1] IS NULL)
               AS nonstandard,
           (SELECT {total('item.value')} FROM transfers WHERE hash = b.hash) AS moved
    FROM {blocks} b LEFT JOIN coinbases USING (hash))"""


LEDGER_BACKFILL_SQL = (
    f"SELECT table_name, {LEDGER_COLUMNS} FROM {union_ledger_tables(loaded_rows)}"
)

BLOCK_CONTENTS = _contents(_LOADED_BLOCKS, DOCUMENTS)

LEDGER_RESUME_SQL = f"""
SELECT i.height, hash,
       CASE WHEN hash NOT IN (SELECT hash FROM raw_blocks) THEN 'no_block'
            WHEN transactions IS NULL THEN 'incomplete' ELSE 'loaded' END AS status,
       coalesce(transactions, 0) AS transactions, coalesce(new_transactions, 0) AS new_transactions,
       coalesce(inputs, 0) AS inputs, coalesce(outputs, 0) AS outputs, coalesce(moved, 0) AS moved
FROM block_index i LEFT JOIN {BLOCK_CONTENTS} USING (hash)
WHERE i.height > (SELECT coalesce(max(height), -1) FROM btc_block)
"""


def _select_merge_counts(spec: TableSpec) -> str:
    key_columns = ", ".join(spec.key)
    new_or_changed_rows = (
        f"(FROM {_select_candidate_rows(spec)} EXCEPT FROM {spec.name})"
    )
    return f"""(
    SELECT (SELECT count(*) FROM {spec.name}) AS stored_rows,
           (SELECT count(*) FROM {loaded_rows(spec)}) AS offered_keys,
           (SELECT count(*) FROM {select_new_rows(loaded_rows(spec), spec)}) AS inserted,
           (SELECT count(*) FROM {spec.name} SEMI JOIN {new_or_changed_rows} USING ({key_columns})) AS differing)"""


LEDGER_REPLAY_MERGE_SQL = f"""
SELECT table_name, stored_rows, offered_keys, inserted, offered_keys - inserted AS ignored, differing,
       stored_rows + inserted AS final_rows
FROM {union_ledger_tables(_select_merge_counts)}
"""

REORG_ROLLBACK_SQL = f"""
WITH stale AS (
    SELECT hash FROM btc_block
    WHERE height IN (SELECT height FROM block_index) AND hash NOT IN (SELECT hash FROM block_index)),
stranded AS (
    SELECT m.txid, m.blockhash AS stale_hash, d.blockhash AS new_blockhash, d.time AS new_time
    FROM btc_tx_meta m LEFT JOIN {CONFIRMED_TRANSACTIONS} d ON d.txid = m.txid AND d.time IS NOT NULL
    WHERE m.blockhash IN (FROM stale)),
orphans AS (FROM stranded WHERE new_time IS NULL)
SELECT 'btc_tx_meta' AS table_name, txid AS record_key, if(new_time IS NULL, 'deleted', 'updated') AS action,
       stale_hash, new_blockhash, new_time FROM stranded
UNION ALL SELECT 'btc_block', hash, 'deleted', hash, NULL, NULL FROM stale
UNION ALL SELECT 'btc_vin', concat_ws(':', vin_txid, txid, vin_n), 'deleted', stale_hash, NULL, NULL
          FROM btc_vin JOIN orphans USING (txid)
UNION ALL SELECT 'btc_vout', concat_ws(':', txid, vout_n), 'deleted', stale_hash, NULL, NULL
          FROM btc_vout JOIN orphans USING (txid)
"""

PENDING_HEIGHTS_SQL = """
WITH ends AS (
    SELECT (SELECT coalesce(max(height), -1) FROM btc_block) AS stored, (SELECT max(height) FROM block_index) AS tip)
SELECT height, (height - stored + 9999) // 10000 AS round_no, hash
FROM (SELECT stored, unnest(range(stored + 1, tip + 1)) AS height FROM ends) LEFT JOIN block_index USING (height)
"""

CALLS = f"""(
    SELECT *, coalesce(stderr, '') <> '' AS failed, CASE WHEN NOT failed THEN {json_object('stdout')} END AS doc,
           CASE WHEN method = 'getblockhash' AND regexp_full_match(argument, '[0-9]+')
                THEN try_cast(argument AS BIGINT) END AS asked,
           CASE WHEN NOT failed
                THEN nullif(regexp_extract(stdout, '^[ \\t\\r\\n]*([0-9a-fA-F]{{64}})[ \\t\\r\\n]*$', 1), '')
                END AS found
    FROM node_replies)"""

_BLOCK_REPLIES = f"""(
    SELECT call_id, failed, doc, argument AS hash,
           {json_value('doc', '$.height', 'bigint')} AS height,
           {json_value('doc', '$.time', 'bigint')} AS time,
           {json_value('doc', '$.nTx', 'int')} AS ntx,
           CASE WHEN json_type(doc, '$.tx') = 'ARRAY'
                THEN [{json_value('item', '$', 'string')} FOR item IN json_extract(doc, '$.tx[*]')] END AS tx,
           {json_value('doc', '$.previousblockhash', 'string')} AS previousblockhash,
           {json_value('doc', '$.difficulty', 'double')} AS difficulty
    FROM {CALLS} WHERE method = 'getblock')"""

_TRANSACTION_REPLIES = f"""(
    SELECT call_id, failed, doc, argument AS txid,
           {json_value('doc', '$.blockhash', 'string')} AS blockhash,
           {json_value('doc', '$.time', 'bigint')} AS time,
           CASE WHEN json_type(doc, '$.vin') = 'ARRAY' THEN [{{
               'coinbase': json_extract_string(item, '$.coinbase'),
               'txid': {json_value('item', '$.txid', 'string')},
               'vout': {json_value('item', '$.vout', 'int')}
           }} FOR item IN json_extract(doc, '$.vin[*]')] END AS vin,
           CASE WHEN json_type(doc, '$.vout') = 'ARRAY' THEN [{{
               'value': {json_value('item', '$.value', AMOUNT_TYPE)},
               'n': {json_value('item', '$.n', 'int')},
               'scriptpubkey': {{'addresses': CASE WHEN json_type(item, '$.scriptPubKey.addresses') = 'ARRAY' THEN [
                   {json_value('name', '$', 'string')} FOR name IN json_extract(item, '$.scriptPubKey.addresses[*]')
               ] END}}
           }} FOR item IN json_extract(doc, '$.vout[*]')] END AS vout
    FROM {CALLS} WHERE method = 'getrawtransaction')"""

DECODE_BLOCK_DOCUMENTS_SQL = f"""
WITH replies AS (
    SELECT *, CASE WHEN failed THEN 'error' WHEN doc IS NULL THEN 'unreadable'
                   WHEN {all_not_null(['height', 'time'])} AND len(tx) = list_count(tx) THEN 'ok' ELSE 'invalid' END AS status
    FROM {_BLOCK_REPLIES})
SELECT call_id, r.hash, r.status, d.height, d.time, d.ntx, d.tx, d.previousblockhash, d.difficulty
FROM replies r LEFT JOIN (FROM replies WHERE status = 'ok') d USING (call_id)
"""

DECODE_TRANSACTION_DOCUMENTS_SQL = f"""
WITH replies AS (
    SELECT *, CASE WHEN failed THEN 'error' WHEN doc IS NULL THEN 'unreadable'
                   WHEN {all_not_null(['vin', 'vout'])}
                        AND list_has_all(['OBJECT'], json_type(doc, '$.vin[*]') || json_type(doc, '$.vout[*]'))
                   THEN 'ok' ELSE 'invalid' END AS status
    FROM {_TRANSACTION_REPLIES})
SELECT call_id, r.txid, r.status, d.blockhash, d.time, d.vin,
       [{{'value': item.value, 'n': item.n, 'addresses': item.scriptpubkey.addresses}} FOR item IN d.vout] AS vout,
       is_coinbase
FROM replies r LEFT JOIN (SELECT *, {IS_COINBASE} AS is_coinbase FROM replies WHERE status = 'ok') d USING (call_id)
"""

NODE_LOG_INGEST_SQL = f"""
WITH heights AS (
    SELECT asked AS height, first(found ORDER BY found IS NULL, call_id) AS hash
    FROM {CALLS} WHERE asked IS NOT NULL GROUP BY asked),
blocks AS (
    SELECT DISTINCT ON (hash) hash, height, time, ntx, tx FROM {_BLOCK_REPLIES}
    WHERE {all_not_null(['hash', 'tx'])} ORDER BY hash, call_id),
transaction_documents AS (
    SELECT DISTINCT ON (txid) txid, vin, vout FROM {_TRANSACTION_REPLIES}
    WHERE {all_not_null(['txid', 'vin', 'vout'])} ORDER BY txid, call_id)
SELECT h.height, hash,
       CASE WHEN hash IS NULL THEN 'no_hash' WHEN hash NOT IN (SELECT hash FROM blocks) THEN 'no_block'
            WHEN transactions IS NULL THEN 'incomplete' ELSE 'loaded' END AS status,
       time, ntx, transactions, miner, rewards, moved
FROM heights h
LEFT JOIN {_contents(_select_complete_blocks('blocks', 'transaction_documents'), 'transaction_documents')} USING (hash)
"""

CHAIN_TIP_BACKLOG_SQL = f"""
SELECT *, CASE WHEN last_height IS NOT NULL THEN greatest(tip - last_height, 0) END AS backlog FROM (
    SELECT call_id, run_id, called_at::TIMESTAMP AS called_at, {json_value('doc', '$.blocks', 'bigint')} AS tip,
           (SELECT max(asked) FROM {CALLS} WHERE run_id = poll.run_id AND call_id < poll.call_id) AS last_height
    FROM {CALLS} poll WHERE method = 'getblockchaininfo')
WHERE tip IS NOT NULL
"""

INGEST_PROGRESS_SQL = f"""
SELECT *, transactions / nullif(elapsed_seconds, 0) AS transactions_per_second FROM (
    SELECT run_id, max(asked) AS last_height,
           count(DISTINCT argument) FILTER (method = 'getrawtransaction' AND doc IS NOT NULL) AS transactions,
           count(*) AS calls, count(*) FILTER (failed) AS error_calls, min(called_at)::TIMESTAMP AS started_at,
           (epoch_us(max(called_at)) - epoch_us(min(called_at))) / 1e6 AS elapsed_seconds
    FROM {CALLS} GROUP BY run_id)
"""


def _count_new_keys_in_round(spec: TableSpec) -> str:
    """Return SQL that counts the keys first seen in the outer query's round `r`."""

    def count_distinct_keys(comparison: str) -> str:
        blocks = f"(FROM loaded WHERE hash IN (SELECT hash FROM rounds WHERE round_no {comparison} r.round_no))"
        rows = flatten_documents(
            spec, f"(FROM {select_block_txids(blocks)} JOIN {DOCUMENTS} USING (txid))"
        )
        return f"(SELECT count(DISTINCT ({', '.join(spec.key)})) FROM {rows} WHERE {all_not_null(spec.columns)})"

    return f"{count_distinct_keys('<=')} - {count_distinct_keys('<')}"


def load_rounds(batch_size: int) -> str:
    """Return SQL for the per-round report of a load that processes `batch_size` heights at a time."""
    return f"""
    WITH loaded AS (FROM {_LOADED_BLOCKS}),
    rounds AS (SELECT *, min(height) OVER () AS low, max(height) OVER () AS tip,
                      (height - min(height) OVER ()) // {batch_size} + 1 AS round_no FROM block_index),
    counted AS (
        SELECT round_no, low + (round_no - 1) * {batch_size} AS first_height,
               least(low + round_no * {batch_size} - 1, tip) AS last_height,
               count(loaded.hash) AS loaded_blocks, count(*) - count(loaded.hash) AS held_blocks
        FROM rounds LEFT JOIN loaded USING (hash) GROUP BY ALL)
    SELECT *, (sum(meta_rows) OVER (ORDER BY round_no))::BIGINT AS transactions_so_far FROM (
        SELECT *, {_count_new_keys_in_round(BTC_BLOCK)} AS block_rows, {_count_new_keys_in_round(BTC_TX_META)} AS meta_rows,
               {_count_new_keys_in_round(BTC_VIN)} AS vin_rows, {_count_new_keys_in_round(BTC_VOUT)} AS vout_rows
        FROM counted r)"""


LEDGER_LOAD_ROUNDS_SQL = load_rounds(10_000)
