"""DuckDB SQL reference queries for the spending reports."""

from ledgerloom.plans.sql import (
    CONFIRMED_TRANSACTIONS,
    DOCUMENTS,
    IS_COINBASE,
    IS_SPENT,
    MINER,
    day,
    total,
)

RESOLVED_INPUTS_SQL = """
SELECT i.txid, vin_txid, vin_n,
       CASE WHEN o.txid IS NOT NULL THEN 'resolved' WHEN made.txid IS NOT NULL THEN 'no_output' ELSE 'unknown' END
           AS status,
       addr, val, spent.time - made.time AS age_seconds, val::DOUBLE * age_seconds / 86400 AS coin_days
FROM btc_vin i
LEFT JOIN btc_vout o ON o.txid = vin_txid AND vout_n = vin_n
LEFT JOIN btc_tx_meta made ON made.txid = vin_txid
LEFT JOIN btc_tx_meta spent ON spent.txid = i.txid
"""

DOUBLE_SPENDS_SQL = """
SELECT vin_txid, vin_n, i.txid, count(*) OVER (PARTITION BY vin_txid, vin_n) AS spenders,
       row_number() OVER (PARTITION BY vin_txid, vin_n ORDER BY m.time NULLS LAST, i.txid) AS spend_no,
       val, blockhash, m.time, height, miner
FROM btc_vin i
LEFT JOIN btc_vout o ON o.txid = vin_txid AND vout_n = vin_n
LEFT JOIN btc_tx_meta m ON m.txid = i.txid
LEFT JOIN btc_block ON hash = blockhash
QUALIFY spenders > 1
"""

UNSPENT_OUTPUTS_SQL = f"""
WITH exported AS (
    SELECT txid, (place - 1)::INT AS vout_n, coalesce(item.scriptpubkey.addresses[1], 'nonstandard') AS addr,
           item.value AS val, 'export' AS source
    FROM (SELECT txid, unnest(vout) AS item, generate_subscripts(vout, 1) AS place FROM {CONFIRMED_TRANSACTIONS})
    WHERE val IS NOT NULL),
export_inputs AS (SELECT unnest(vin) AS item FROM {CONFIRMED_TRANSACTIONS})
SELECT * FROM (
    SELECT txid, vout_n, addr, val, 'stored' AS source FROM btc_vout
    UNION ALL FROM exported ANTI JOIN btc_vout USING (txid, vout_n)) o
WHERE NOT {IS_SPENT} AND NOT EXISTS (FROM export_inputs WHERE item.txid = o.txid AND item.vout = o.vout_n)
"""

HOLDER_CONCENTRATION_SQL = f"""
WITH holdings AS (
    SELECT addr, sum(val) AS x FROM btc_vout o WHERE addr <> 'nonstandard' AND NOT {IS_SPENT}
    GROUP BY addr HAVING x > 0)
SELECT count(*) AS holders, {total('x')} AS held,
       sum((n + 1 - 2 * place) * x)::DOUBLE / sum(x) / count(*) AS gini_index, max(x)::DOUBLE / sum(x) AS top_share,
       (sum(x) FILTER (place <= ceil(n / 100)))::DOUBLE / sum(x) AS top_percent_share,
       min(place) FILTER (100 * so_far > 51 * whole) AS control_holders
FROM (SELECT x, row_number() OVER downwards AS place, sum(x) OVER downwards AS so_far,
             count(*) OVER () AS n, sum(x) OVER () AS whole
      FROM holdings WINDOW downwards AS (ORDER BY x DESC, addr))
"""

TRANSACTION_FEES_SQL = f"""
WITH transfers AS (FROM {CONFIRMED_TRANSACTIONS} WHERE NOT {IS_COINBASE}),
amounts AS (
    SELECT i.txid, coalesce(CASE WHEN item.vout >= 0 THEN d.vout[item.vout::BIGINT + 1].value END, o.val) AS amount
    FROM (SELECT txid, unnest(vin) AS item FROM transfers) i
    LEFT JOIN {DOCUMENTS} d ON d.txid = item.txid
    LEFT JOIN btc_vout o ON o.txid = item.txid AND o.vout_n = item.vout)
SELECT txid, len(vin) AS inputs, len(vin) - coalesce(found, 0) AS unresolved,
       CASE WHEN unresolved = 0 THEN put_in END AS input_value,
       CASE WHEN list_count([item.value FOR item IN vout]) = len(vout)
            THEN coalesce(list_sum([item.value FOR item IN vout]), 0)::DECIMAL(26,8) END AS output_value,
       (input_value - output_value)::DECIMAL(26,8) AS fee,
       CASE WHEN vsize > 0 THEN fee::DOUBLE * 1e8 / vsize END AS fee_rate
FROM transfers
LEFT JOIN (SELECT txid, count(amount) AS found, {total('amount')} AS put_in FROM amounts GROUP BY txid) USING (txid)
"""

REWARD_SPENDING_SQL = f"""
WITH dated AS (FROM {CONFIRMED_TRANSACTIONS} WHERE time IS NOT NULL),
spends AS (SELECT txid, time, unnest(vin) AS item FROM dated),
recipients AS (
    SELECT txid,
           first(coalesce(item.scriptpubkey.addresses[1], 'nonstandard') ORDER BY item.value DESC, place) AS paid_to
    FROM (SELECT txid, unnest(vout) AS item, generate_subscripts(vout, 1) AS place FROM dated)
    WHERE item.value IS NOT NULL GROUP BY txid)
SELECT c.txid, c.time, miner, rewards, s.txid AS spent_by, s.time - c.time AS wait_seconds, paid_to
FROM (SELECT txid, time, {MINER} AS miner, vout[1].value AS rewards FROM dated WHERE {IS_COINBASE}) c
LEFT JOIN spends s ON item.txid = c.txid AND item.vout = 0
LEFT JOIN recipients r ON r.txid = s.txid
WHERE miner IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.txid ORDER BY s.time, s.txid) = 1
"""

COIN_AGE_BANDS_SQL = f"""
WITH days AS (SELECT txid, {day()} AS day FROM btc_tx_meta),
lives AS (
    SELECT val, day AS created,
           (SELECT min(day) FROM btc_vin JOIN days USING (txid) WHERE vin_txid = o.txid AND vin_n = o.vout_n) AS spent
    FROM btc_vout o JOIN days USING (txid))
SELECT day, list_max([start FOR start IN [0, 1, 7, 30, 90, 180, 365] IF start <= day - created]) AS min_age,
       count(*) AS outputs, {total('val')} AS held
FROM lives JOIN (SELECT DISTINCT day FROM days) ON day >= created AND (spent IS NULL OR day < spent) GROUP BY 1, 2
"""
