"""DuckDB reference queries for the output of each streaming job after it has processed all input."""

from ledgerloom.plans.ingest.sql import BLOCK_CONTENTS, loaded_rows
from ledgerloom.plans.sql import (
    ARRIVAL_SECONDS,
    ENTITY,
    LEDGER_COLUMNS,
    union_ledger_tables,
    first_records,
    floor_to,
    monitor,
    total,
    select_new_rows,
    valid,
    assign_windows,
)
from ledgerloom.schemas import BTC_BLOCK, BTC_TX_META, BTC_VIN, BTC_VOUT

_SERIES_COLUMNS = "window_start, window_end, time, gini_index, max_hash_rate"
_BLOCK_COLUMNS = ["hash", "miner", "time", "rewards"]
_DEDUPLICATED_BLOCKS = first_records(BTC_BLOCK, _BLOCK_COLUMNS)
_BLOCK_ARRIVALS = valid(BTC_BLOCK, ["miner", "time", "rewards"])

FOLLOW_CHAIN_SQL = f"SELECT * EXCLUDE (new_transactions, moved) FROM {BLOCK_CONTENTS}"

TOPICS_TO_LEDGER_SQL = f"""
SELECT table_name, {LEDGER_COLUMNS} FROM {union_ledger_tables(lambda spec: select_new_rows(first_records(spec), spec))}
"""

LIVE_FEED_SQL = f"""
SELECT message_id, topic, timestamp::TIMESTAMP AS arrived_at, {LEDGER_COLUMNS} FROM {union_ledger_tables(valid)}
"""

STREAM_MONITOR_SQL = (
    f"SELECT {_SERIES_COLUMNS} FROM {monitor(assign_windows(_DEDUPLICATED_BLOCKS))}"
)

STREAM_MONITOR_SLIDING_SQL = f"SELECT {_SERIES_COLUMNS} FROM {monitor(assign_windows(_DEDUPLICATED_BLOCKS, 3600, 1200))}"

STREAM_MONITOR_ARRIVAL_SQL = f"SELECT {_SERIES_COLUMNS} FROM {monitor(assign_windows(_BLOCK_ARRIVALS, clock=ARRIVAL_SECONDS))}"

STREAM_MONITOR_WATERMARKED_SQL = f"""
{STREAM_MONITOR_ARRIVAL_SQL}
WHERE window_end > 0 AND window_end + 600 <= (SELECT max({ARRIVAL_SECONDS}) FROM {_BLOCK_ARRIVALS})
"""

STREAM_MONITOR_CLOSED_WINDOWS_SQL = f"""
WITH in_time AS (
    FROM {assign_windows(first_records(BTC_BLOCK, _BLOCK_COLUMNS, 'timestamp, message_id'))} WHERE {ARRIVAL_SECONDS} < window_end + 7200)
SELECT {_SERIES_COLUMNS} FROM {monitor('in_time')}
WHERE window_end + 7200 <= (SELECT max({ARRIVAL_SECONDS}) FROM topic_messages WHERE topic = 'btc_block')
"""

MONITOR_REFRESH_SQL = f"""
WITH merged AS (
    SELECT miner, time, rewards, false AS is_new FROM btc_block
    UNION ALL SELECT miner, time, rewards, true FROM {select_new_rows(_DEDUPLICATED_BLOCKS, BTC_BLOCK)})
SELECT {_SERIES_COLUMNS}, new_blocks, action FROM {monitor(assign_windows('merged'))}
JOIN (SELECT window_start, count(*) FILTER (is_new) AS new_blocks, if(bool_and(is_new), 'inserted', 'updated') AS action
      FROM {assign_windows('merged')} GROUP BY window_start) USING (window_start)
WHERE new_blocks > 0
"""

CHAIN_TO_MONITOR_SQL = (
    f"SELECT {_SERIES_COLUMNS} FROM {monitor(assign_windows(loaded_rows(BTC_BLOCK)))}"
)

STREAM_MINER_TOTALS_SQL = f"""
SELECT window_start, window_end, miner, {total('rewards')} AS total_rewards, sum(time)::BIGINT AS time_sum,
       count(*) AS blocks
FROM {assign_windows(_DEDUPLICATED_BLOCKS, 3600, 1200)} GROUP BY ALL
"""

STREAM_MAJORITY_ALERTS_SQL = f"""
SELECT window_start, entity, sum(rewards)::DOUBLE / sum(sum(rewards)) OVER whole_hour AS share,
       count(*) AS entity_blocks, (sum(count(*)) OVER whole_hour)::BIGINT AS all_blocks
FROM (SELECT *, {ENTITY} AS entity FROM {assign_windows(_DEDUPLICATED_BLOCKS)}) GROUP BY window_start, entity
WINDOW whole_hour AS (PARTITION BY window_start)
QUALIFY sum(sum(rewards)) OVER whole_hour > 0 AND 100 * sum(rewards) > 51 * sum(sum(rewards)) OVER whole_hour
"""

STREAM_FORK_ALERTS_SQL = f"""
WITH seen AS (
    SELECT *, row_number() OVER (PARTITION BY height, hash ORDER BY timestamp) = 1 AS is_arrival
    FROM {valid(BTC_BLOCK, ['hash', 'miner', 'height'])})
SELECT height, list(DISTINCT hash ORDER BY hash) AS hashes, list(DISTINCT miner ORDER BY miner) AS miners,
       min(timestamp)::TIMESTAMP AS first_seen,
       (list(timestamp ORDER BY timestamp) FILTER (is_arrival))[2]::TIMESTAMP AS detected_at
FROM seen GROUP BY height HAVING count(DISTINCT hash) > 1
"""

STREAM_DOUBLE_SPEND_ALERTS_SQL = f"""
WITH live AS (SELECT vin_txid, txid, vin_n FROM {valid(BTC_VIN)})
SELECT vin_txid, vin_n, list(txid ORDER BY txid) AS spenders,
       (SELECT count(DISTINCT txid) FROM btc_vin WHERE vin_txid = s.vin_txid AND vin_n = s.vin_n) AS stored_spenders
FROM (FROM live UNION FROM btc_vin) s SEMI JOIN live USING (vin_txid, vin_n)
GROUP BY vin_txid, vin_n HAVING count(*) > 1
"""

STREAM_WATCHLIST_SQL = f"""
SELECT txid, vout_n, addr, val, owner,
       coalesce((SELECT list(txid ORDER BY txid) FROM {first_records(BTC_VIN)}
                 WHERE vin_txid = o.txid AND vin_n = o.vout_n), []) AS spent_by
FROM {first_records(BTC_VOUT)} o
JOIN (SELECT addr, min(owner) AS owner FROM known_addresses WHERE category = 'theft' GROUP BY addr) USING (addr)
"""

STREAM_HOURLY_VOLUME_SQL = f"""
SELECT {floor_to('time', 3600)} AS window_start, count(DISTINCT txid) AS transactions, count(*) AS outputs,
       {total('val')} AS moved, max(val) AS largest
FROM {first_records(BTC_VOUT)} JOIN {first_records(BTC_TX_META)} USING (txid) GROUP BY window_start
"""

STREAM_BLOCK_COMPLETENESS_SQL = f"""
SELECT hash, height, ntx, coalesce(found, 0) AS received,
       CASE WHEN height IS NULL THEN 'no_block' WHEN found IS NULL THEN 'no_transactions'
            WHEN found = ntx THEN 'complete' WHEN found < ntx THEN 'short' ELSE 'over' END AS status
FROM {first_records(BTC_BLOCK)}
FULL JOIN (SELECT blockhash AS hash, count(*) AS found FROM {first_records(BTC_TX_META)} GROUP BY ALL) USING (hash)
"""

STREAM_ADDRESS_TOTALS_SQL = f"""
SELECT addr, count(*) AS outputs, {total('val')} AS received,
       count(message_id) AS new_outputs, {total('if(message_id IS NULL, 0, val)')} AS new_received
FROM (FROM btc_vout UNION ALL BY NAME FROM {select_new_rows(first_records(BTC_VOUT), BTC_VOUT)})
WHERE addr <> 'nonstandard' GROUP BY addr
"""

STREAM_LEDGER_ASSEMBLY_SQL = """
WITH entries AS (
    SELECT DISTINCT hash, txid, coalesce(txid IN (SELECT txid FROM raw_transactions), false) AS is_there
    FROM (SELECT hash, unnest(tx) AS txid FROM raw_blocks)),
tallies AS (
    SELECT hash, count(*) FILTER (is_there) AS received, bool_and(is_there) AS is_whole,
           list(txid ORDER BY txid) FILTER (NOT is_there AND txid IS NOT NULL) AS missing
    FROM entries GROUP BY hash)
SELECT hash, coalesce(i.height, b.height) AS height,
       CASE WHEN b.height IS NULL THEN 'no_block' WHEN i.height IS NULL THEN 'not_indexed'
            WHEN tx IS NULL THEN 'no_list' WHEN NOT is_whole THEN 'waiting' ELSE 'committed' END AS status,
       coalesce(received, 0) AS received, coalesce(missing, []) AS missing
FROM block_index i FULL JOIN (SELECT DISTINCT hash, height, tx FROM raw_blocks) b USING (hash)
LEFT JOIN tallies USING (hash)
"""

# Stale blocks and their transactions, each with the main-chain block it is reassigned to, if any.
REORG_OUTCOMES_CTE = f"""
WITH latest AS (SELECT DISTINCT ON (height) * FROM index_changes ORDER BY height, change_id DESC),
main AS (FROM latest WHERE connected),
stale AS (
    SELECT hash AS blockhash, {floor_to('time', 3600)} AS window_start FROM btc_block
    WHERE height IN (SELECT height FROM latest) AND hash NOT IN (SELECT hash FROM main)),
homes AS (
    SELECT DISTINCT ON (txid) txid, hash AS new_hash, time AS new_time
    FROM (SELECT *, unnest(tx) AS txid FROM main) ORDER BY txid, height),
fates AS (FROM btc_tx_meta JOIN stale USING (blockhash) LEFT JOIN homes USING (txid)),
orphans AS (FROM fates WHERE new_hash IS NULL),
remaining AS (FROM btc_block WHERE hash NOT IN (SELECT blockhash FROM stale))
"""

STREAM_REORG_ROLLBACK_SQL = f"""{REORG_OUTCOMES_CTE}
SELECT window_start, stale_blocks,
       (SELECT count(new_hash) FROM fates WHERE window_start = s.window_start) AS moved_transactions,
       (SELECT count(*) FROM orphans WHERE window_start = s.window_start) AS deleted_transactions,
       (SELECT count(*) FROM orphans JOIN btc_vin USING (txid) WHERE window_start = s.window_start) AS deleted_inputs,
       (SELECT count(*) FROM orphans JOIN btc_vout USING (txid) WHERE window_start = s.window_start) AS deleted_outputs,
       time, gini_index, max_hash_rate
FROM (SELECT window_start, count(*) AS stale_blocks FROM stale GROUP BY ALL) s
LEFT JOIN {monitor(assign_windows('remaining'))} USING (window_start)
"""
