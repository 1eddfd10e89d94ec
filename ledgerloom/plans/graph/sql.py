"""DuckDB SQL versions of the graph reports, using recursive CTEs for fixed-point iteration."""

from __future__ import annotations

from ledgerloom.plans.sql import (
    CONFIRMED_TRANSACTIONS,
    IS_COINBASE,
    MINER,
    RESOLVED_INPUTS,
    day,
    select_concentration_metrics,
    total,
)

_IS_THEFT_ADDRESS = (
    "addr IN (SELECT addr FROM known_addresses WHERE category = 'theft')"
)

# Map each address to the minimum address in its connected component. Requires a `spent_from` (txid, addr) CTE.
_ADDRESS_CLUSTER_CTES = """
linked AS (SELECT DISTINCT a.addr, b.addr AS other FROM spent_from a JOIN spent_from b USING (txid)),
owned(addr, owner) USING KEY (addr) AS (
    SELECT DISTINCT addr, addr FROM spent_from
    UNION ALL
    SELECT l.other, min(o.owner)
    FROM owned o JOIN linked l USING (addr) JOIN recurring.owned known ON known.addr = l.other
    WHERE o.owner < known.owner GROUP BY l.other)
"""

ADDRESS_CLUSTERS_SQL = f"""
WITH RECURSIVE spent_from AS (SELECT txid, addr FROM {RESOLVED_INPUTS} WHERE addr <> 'nonstandard'), {_ADDRESS_CLUSTER_CTES}
SELECT addr, coalesce(owner, addr) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT DISTINCT addr FROM btc_vout WHERE addr <> 'nonstandard') LEFT JOIN owned USING (addr)
"""

MINER_ENTITY_CONCENTRATION_SQL = f"""
WITH RECURSIVE spent_from AS (
    SELECT i.txid, d.vout[item.vout::BIGINT + 1].scriptpubkey.addresses[1] AS addr
    FROM (SELECT txid, unnest(vin) AS item FROM {CONFIRMED_TRANSACTIONS}) i JOIN {CONFIRMED_TRANSACTIONS} d ON d.txid = item.txid
    WHERE item.vout >= 0 AND addr IS NOT NULL),
{_ADDRESS_CLUSTER_CTES},
paid AS (SELECT {day()} AS day, {MINER} AS addr, vout[1].value AS rewards FROM {CONFIRMED_TRANSACTIONS} WHERE {IS_COINBASE}),
totals AS (
    SELECT day, coalesce(owner, addr) AS entity, sum(rewards) AS x, count(DISTINCT addr) AS addresses
    FROM paid LEFT JOIN owned USING (addr)
    WHERE day IS NOT NULL AND addr IS NOT NULL AND rewards IS NOT NULL GROUP BY ALL)
SELECT day, (SELECT sum(addresses)::BIGINT FROM totals WHERE day = s.day) AS addresses, n AS entities,
       gini_index, max_hash_rate
FROM {select_concentration_metrics('totals', 'day')} s
"""

ADDRESS_RANK_SQL = f"""
WITH RECURSIVE edges AS (
    SELECT DISTINCT r.addr AS src, o.addr AS dst FROM {RESOLVED_INPUTS} r JOIN btc_vout o USING (txid)
    WHERE src <> dst AND 'nonstandard' NOT IN (src, dst)),
nodes AS (
    SELECT addr, count(*) OVER () AS n, (SELECT count(*) FROM edges WHERE dst = a.addr) AS payers,
           (SELECT count(*) FROM edges WHERE src = a.addr) AS payees
    FROM (SELECT DISTINCT addr FROM btc_vout WHERE addr <> 'nonstandard') a),
ranks(step, addr, payees, score) AS (
    SELECT 0, addr, payees, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, r.addr, r.payees,
           0.15 / n + 0.85 * (coalesce(handed, 0) + sum(if(r.payees = 0, score, 0)) OVER () / n)
    FROM ranks r JOIN nodes USING (addr)
    LEFT JOIN (SELECT dst, sum(score / payees) AS handed FROM ranks JOIN edges ON src = addr GROUP BY dst)
        ON dst = r.addr
    WHERE step < 20)
SELECT addr, score, payers, nodes.payees FROM ranks JOIN nodes USING (addr) WHERE step = 20
"""

FUND_TRACE_SQL = f"""
WITH RECURSIVE reached(txid, hops, source_addr) USING KEY (txid) AS (
    SELECT txid, 1::BIGINT, min(addr) FROM {RESOLVED_INPUTS} WHERE {_IS_THEFT_ADDRESS} GROUP BY txid
    UNION ALL
    SELECT i.txid, min(hops) + 1, min(source_addr) FROM reached r JOIN btc_vin i ON i.vin_txid = r.txid
    WHERE i.txid NOT IN (SELECT txid FROM recurring.reached) GROUP BY i.txid)
SELECT * FROM reached
"""

TAINT_SHARE_SQL = f"""
WITH RECURSIVE outputs(step, txid, vout_n, addr, val, is_source, taint) AS (
    SELECT 0, txid, vout_n, addr, val, {_IS_THEFT_ADDRESS}, ({_IS_THEFT_ADDRESS})::DOUBLE FROM btc_vout
    UNION ALL
    SELECT step + 1, txid, vout_n, addr, val, is_source, if(is_source, 1, coalesce(mean, 0))
    FROM outputs LEFT JOIN (
        SELECT i.txid, sum(taint * val::DOUBLE) / sum(val::DOUBLE) AS mean
        FROM btc_vin i JOIN outputs o ON o.txid = vin_txid AND vout_n = vin_n
        WHERE val > 0 GROUP BY i.txid) USING (txid)
    WHERE step < 10)
SELECT txid, vout_n, addr, val, taint FROM outputs WHERE step = 10 AND taint > 0
"""

STALE_BRANCHES_SQL = """
WITH RECURSIVE stale AS (
    SELECT DISTINCT hash, height, previousblockhash AS parent FROM raw_blocks
    WHERE height IN (SELECT height FROM block_index) AND hash NOT IN (SELECT hash FROM block_index)),
walked(hash, height, branch_root, root_height, parent, depth) AS (
    SELECT hash, height, hash, height, parent, 1::BIGINT FROM stale
    UNION ALL
    SELECT w.hash, w.height, s.hash, s.height, s.parent, depth + 1
    FROM walked w JOIN stale s ON s.hash = w.parent AND s.height < root_height)
SELECT hash, height, branch_root, depth, if(parent IN (SELECT hash FROM block_index), parent, NULL) AS fork_hash,
       max(depth) OVER (PARTITION BY branch_root) AS branch_length
FROM (FROM walked QUALIFY depth = max(depth) OVER (PARTITION BY hash))
"""

IN_BLOCK_SPEND_DEPTH_SQL = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT vin_txid AS parent, i.txid
    FROM btc_vin i JOIN btc_tx_meta a USING (txid)
    JOIN btc_tx_meta b ON b.txid = vin_txid AND b.blockhash = a.blockhash),
settled(txid, depth) USING KEY (txid) AS (
    SELECT txid, 0::BIGINT FROM btc_tx_meta ANTI JOIN edges USING (txid)
    UNION ALL
    SELECT e.txid, max(known.depth) + 1 FROM edges e LEFT JOIN recurring.settled known ON known.txid = parent
    WHERE e.txid IN (SELECT below.txid FROM settled s JOIN edges below ON below.parent = s.txid)
    GROUP BY e.txid HAVING count(known.depth) = count(*))
SELECT txid, blockhash, (SELECT count(*) FROM edges WHERE txid = m.txid) AS parents, depth
FROM btc_tx_meta m LEFT JOIN settled USING (txid)
"""

PEEL_CHAINS_SQL = f"""
WITH RECURSIVE peels AS (
    SELECT txid, vin_txid, vin_n, a.val AS smaller, b.val AS larger, b.vout_n AS larger_n,
           (SELECT count(*) FROM btc_vin WHERE vin_txid = i.vin_txid AND vin_n = i.vin_n) AS spenders
    FROM (FROM btc_vin QUALIFY count(*) OVER (PARTITION BY txid) = 1) i
    JOIN (FROM btc_vout QUALIFY count(*) OVER (PARTITION BY txid) = 2) a USING (txid) JOIN btc_vout b USING (txid)
    WHERE a.val < b.val),
links AS (
    SELECT p.txid, q.txid AS parent FROM peels p JOIN peels q ON q.txid = p.vin_txid AND q.larger_n = p.vin_n
    WHERE p.spenders = 1),
walked(first_txid, txid, place) AS (
    SELECT txid, txid, 1 FROM peels ANTI JOIN links USING (txid)
    UNION ALL
    SELECT first_txid, l.txid, place + 1 FROM walked w JOIN links l ON parent = w.txid)
SELECT first_txid, last(txid ORDER BY place) AS last_txid, count(*) AS peels, {total('smaller')} AS peeled,
       last(larger ORDER BY place) AS remainder
FROM walked JOIN peels USING (txid) GROUP BY first_txid HAVING count(*) >= 3
"""
