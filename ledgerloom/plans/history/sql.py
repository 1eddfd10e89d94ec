"""DuckDB SQL implementations of the history reports."""

from ledgerloom.plans.sql import IS_SPENT, RESOLVED_INPUTS, day, total

HISTORY_QUERY_SQL = """
SELECT txid, vout_n, addr, val, time FROM btc_vout JOIN btc_tx_meta USING (txid)
WHERE time >= 1546473600 AND time < 1561939200 AND val >= 1 AND addr <> 'nonstandard'
"""

CHART_SERIES_SQL = f"""
SELECT (1000 * (time::HUGEINT - lo) // (hi::HUGEINT - lo + 1))::INT AS bucket, count(*) AS outputs,
       min(time) AS first_time, max(time) AS last_time,
       first(val ORDER BY time, txid, vout_n) AS first_val, last(val ORDER BY time, txid, vout_n) AS last_val,
       min(val) AS min_val, max(val) AS max_val, {total('val')} AS total_val
FROM (SELECT *, min(time) OVER () AS lo, max(time) OVER () AS hi FROM btc_vout JOIN btc_tx_meta USING (txid))
GROUP BY bucket
"""

TRANSACTION_DETAILS_SQL = """
SELECT txid, blockhash, time, (SELECT height FROM btc_block WHERE hash = m.blockhash) AS height,
       coalesce((SELECT list({'vin_txid': vin_txid, 'vin_n': vin_n, 'addr': addr, 'val': val} ORDER BY vin_txid, vin_n)
                 FROM btc_vin i LEFT JOIN btc_vout o ON o.txid = vin_txid AND vout_n = vin_n
                 WHERE i.txid = m.txid), []) AS inputs,
       coalesce((SELECT list({'vout_n': vout_n, 'addr': addr, 'val': val} ORDER BY vout_n)
                 FROM btc_vout WHERE txid = m.txid), []) AS outputs
FROM btc_tx_meta m
"""

LARGEST_TRANSACTIONS_SQL = f"""
SELECT day, row_number() OVER (PARTITION BY day ORDER BY moved DESC, txid) AS place, * EXCLUDE (day)
FROM (SELECT {day()} AS day, txid, blockhash, {total('val')} AS moved, count(*) AS outputs,
             first(addr ORDER BY val DESC, vout_n) AS top_addr, max(val) AS top_val
      FROM btc_tx_meta JOIN btc_vout USING (txid) GROUP BY ALL)
QUALIFY place <= 10
"""

BLOCK_SUMMARY_SQL = f"""
SELECT *, CASE WHEN height IS NULL THEN 'no_block_row' WHEN transactions = ntx THEN 'complete'
               WHEN transactions < ntx THEN 'short' ELSE 'over' END AS status
FROM (SELECT hash, height, miner, ntx,
             (SELECT count(*) FROM btc_tx_meta WHERE blockhash = h.hash) AS transactions,
             (SELECT count(*) FROM btc_tx_meta JOIN btc_vin USING (txid) WHERE blockhash = h.hash) AS inputs,
             (SELECT count(*) FROM btc_tx_meta JOIN btc_vout USING (txid) WHERE blockhash = h.hash) AS outputs,
             (SELECT {total('val')} FROM btc_tx_meta JOIN btc_vout USING (txid) WHERE blockhash = h.hash) AS moved
      FROM (SELECT hash FROM btc_block UNION SELECT blockhash FROM btc_tx_meta) h LEFT JOIN btc_block USING (hash))
"""

DAILY_CHAIN_ACTIVITY_SQL = f"""
WITH mined AS (SELECT {day()} AS day, rewards FROM btc_block),
dated AS (SELECT {day()} AS day, txid FROM btc_tx_meta),
paid AS (SELECT *, min(day) OVER (PARTITION BY addr) AS debut FROM btc_vout JOIN dated USING (txid))
SELECT day,
       (SELECT count(*) FROM mined WHERE day = d.day) AS blocks,
       (SELECT {total('rewards')} FROM mined WHERE day = d.day) AS total_rewards,
       (SELECT count(*) FROM dated WHERE day = d.day) AS transactions,
       (SELECT count(*) FROM btc_vin JOIN dated USING (txid) WHERE day = d.day) AS inputs,
       (SELECT count(*) FROM paid WHERE day = d.day) AS outputs,
       (SELECT {total('val')} FROM paid WHERE day = d.day) AS moved,
       (SELECT count(*) FROM paid WHERE day = d.day AND addr = 'nonstandard') AS nonstandard_outputs,
       (SELECT count(DISTINCT addr) FROM paid WHERE day = d.day AND addr <> 'nonstandard') AS paid_addresses,
       (SELECT count(DISTINCT addr) FROM paid WHERE debut = d.day AND addr <> 'nonstandard') AS new_addresses
FROM (SELECT day FROM mined UNION SELECT day FROM dated) d
"""

BLOCK_INTERVALS_SQL = f"""
SELECT {day()} AS day, count(*) AS intervals, avg(gap) AS mean_seconds, median(gap) AS median_seconds,
       min(gap) AS min_seconds, max(gap) AS max_seconds,
       count(*) FILTER (gap < 0) AS backwards, count(*) FILTER (gap > 600) AS over_ten_minutes
FROM (SELECT time, time - lag(time) OVER (ORDER BY height) AS gap
      FROM (SELECT height, min(time) AS time FROM btc_block GROUP BY height)
      QUALIFY lag(height) OVER (ORDER BY height) = height - 1)
GROUP BY day
"""

ADDRESS_SUMMARY_SQL = f"""
SELECT addr, count(rewards) AS blocks_mined, {total('rewards')} AS mined, count(val) AS outputs,
       {total('val')} AS received, {total('if(is_spent, val, 0)')} AS spent,
       min(time) AS first_time, max(time) AS last_time
FROM (SELECT addr, val, time, {IS_SPENT} AS is_spent FROM btc_vout o LEFT JOIN btc_tx_meta USING (txid)
      UNION ALL BY NAME SELECT miner AS addr, rewards, time FROM btc_block)
WHERE addr <> 'nonstandard' GROUP BY addr
"""

ADDRESS_STATEMENT_SQL = f"""
SELECT addr, txid, time, row_number() OVER history AS entry_no, received, sent,
       (sum(received - sent) OVER history)::DECIMAL(26,8) AS running_net
FROM (SELECT addr, txid, {total('credit')} AS received, {total('debit')} AS sent
      FROM (SELECT addr, txid, val AS credit FROM btc_vout
            UNION ALL BY NAME SELECT addr, txid, val AS debit FROM {RESOLVED_INPUTS})
      WHERE addr <> 'nonstandard' GROUP BY ALL)
LEFT JOIN btc_tx_meta USING (txid)
WINDOW history AS (PARTITION BY addr ORDER BY time NULLS LAST, txid)
"""

OWNER_FLOWS_SQL = f"""
SELECT day, coalesce(sender, 'unknown') AS from_owner, coalesce(receiver, 'unknown') AS to_owner,
       count(DISTINCT txid) AS transactions, count(*) AS outputs, {total('val')} AS moved
FROM (SELECT {day()} AS day, txid, val,
             (SELECT min(owner) FROM {RESOLVED_INPUTS} r JOIN known_addresses USING (addr) WHERE r.txid = o.txid) AS sender,
             (SELECT min(owner) FROM known_addresses WHERE addr = o.addr) AS receiver
      FROM btc_vout o JOIN btc_tx_meta USING (txid))
GROUP BY ALL
"""

MAIN_CHAIN_HISTORY_SQL = """
WITH changes AS (SELECT DISTINCT change_id, changed_at, height, if(connected, hash, NULL) AS hash FROM index_changes),
turns AS (FROM changes QUALIFY hash IS DISTINCT FROM lag(hash) OVER (PARTITION BY height ORDER BY change_id)),
spells AS (
    SELECT *, lead(change_id) OVER onward AS end_id, lead(changed_at) OVER onward AS ended_at,
           lead(hash IGNORE NULLS) OVER onward AS replaced_by
    FROM turns WINDOW onward AS (PARTITION BY height ORDER BY change_id))
SELECT change_id, height, hash, changed_at::TIMESTAMP AS valid_from, ended_at::TIMESTAMP AS valid_to,
       (SELECT max(c.height) FROM changes c
        WHERE c.hash IS NOT NULL AND c.change_id >= s.change_id AND c.change_id < s.end_id)
           - height + 1 AS confirmations,
       replaced_by
FROM spells s WHERE hash IS NOT NULL
"""
