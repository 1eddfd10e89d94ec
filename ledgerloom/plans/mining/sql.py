"""DuckDB SQL equivalents of the mining reports."""

from ledgerloom.plans.sql import (
    CONFIRMED_TRANSACTIONS,
    DOCUMENTS,
    ENTITY,
    IS_COINBASE,
    MAIN_BLOCKS,
    MINER,
    day,
    floor_to,
    monitor,
    select_concentration_metrics,
    total,
    assign_windows,
)

_DAILY_TOTALS = f"""(
    SELECT {day()} AS day, miner, count(*) AS blocks, {total('rewards')} AS total_rewards
    FROM btc_block GROUP BY ALL)"""

MONITOR_BACKFILL_SQL = f"SELECT * FROM {monitor(assign_windows('btc_block'))}"

MONITOR_SQL = f"SELECT window_start, window_end, time, gini_index, max_hash_rate FROM ({MONITOR_BACKFILL_SQL})"

MONITOR_MULTI_RESOLUTION_SQL = " UNION ALL ".join(
    f"""SELECT {seconds}::BIGINT AS window_seconds, window_start, time, gini_index, max_hash_rate, blocks, miners
        FROM {monitor(assign_windows('btc_block', seconds))}"""
    for seconds in (3600, 21600, 86400, 604800, 2592000)
)

SEEN_MINER_GINI_SQL = f"""
WITH active AS (
    SELECT window_start, window_end, miner, sum(rewards) AS x FROM {assign_windows('btc_block', 3600, 600)} GROUP BY ALL),
seen AS (
    SELECT w.window_start, coalesce(x, 0) AS x
    FROM (SELECT DISTINCT window_start, window_end FROM active) w
    JOIN (SELECT miner, min(time) AS debut FROM btc_block GROUP BY miner) m ON debut < w.window_end
    LEFT JOIN active a ON a.window_start = w.window_start AND a.miner = m.miner)
SELECT window_start, window_end, a.n AS active_miners, s.n AS seen_miners,
       a.gini_index AS active_gini, s.gini_index AS seen_gini
FROM {select_concentration_metrics('active', 'window_start, window_end')} a JOIN {select_concentration_metrics('seen', 'window_start')} s USING (window_start)
"""

ROLLING_BLOCK_CONCENTRATION_SQL = f"""
WITH totals AS (
    SELECT h.height, miner, sum(rewards) AS x, count(*) AS blocks
    FROM (SELECT DISTINCT height FROM btc_block) h JOIN btc_block b ON b.height BETWEEN h.height - 143 AND h.height
    GROUP BY ALL)
SELECT height, (SELECT sum(blocks)::BIGINT FROM totals WHERE height = s.height) AS blocks, n AS miners,
       gini_index, max_hash_rate
FROM {select_concentration_metrics('totals', 'height')} s
"""

MINER_LORENZ_CURVE_SQL = f"""
SELECT day, miner, total_rewards, row_number() OVER upwards AS position,
       row_number() OVER upwards / count(*) OVER whole_day AS miner_fraction,
       (sum(total_rewards) OVER upwards)::DOUBLE / nullif(sum(total_rewards) OVER whole_day, 0) AS reward_fraction
FROM {_DAILY_TOTALS} WINDOW whole_day AS (PARTITION BY day), upwards AS (PARTITION BY day ORDER BY total_rewards, miner)
"""

MINER_LEADERBOARD_SQL = f"""
WITH placed AS (
    SELECT day, row_number() OVER (PARTITION BY day ORDER BY total_rewards DESC, miner) AS place, miner, blocks,
           total_rewards, total_rewards::DOUBLE / nullif(sum(total_rewards) OVER (PARTITION BY day), 0) AS share
    FROM {_DAILY_TOTALS})
SELECT *, (SELECT place FROM placed WHERE miner = p.miner AND day = p.day - 1) AS previous_place
FROM placed p WHERE place <= 10
"""

DECENTRALIZATION_INDEXES_SQL = f"""
SELECT day, count(*) AS miners, min(place) FILTER (100 * so_far > 51 * whole) AS control_miners,
       sum(share) FILTER (place <= 4) AS top4_share, sum(share * share) AS hhi,
       0 - sum(share * log2(share)) AS entropy_bits
FROM (SELECT day, row_number() OVER downwards AS place, sum(total_rewards) OVER downwards AS so_far,
             sum(total_rewards) OVER (PARTITION BY day) AS whole, total_rewards::DOUBLE / whole AS share
      FROM {_DAILY_TOTALS} WHERE total_rewards > 0 WINDOW downwards AS (PARTITION BY day ORDER BY total_rewards DESC, miner))
GROUP BY day
"""

POOL_CONCENTRATION_SQL = f"""
WITH named AS (SELECT *, {ENTITY} AS entity FROM {_DAILY_TOTALS}),
totals AS (SELECT day, entity, sum(total_rewards) AS x FROM named GROUP BY ALL)
SELECT day, (SELECT count(*) FROM named WHERE day = s.day) AS addresses, n AS entities, gini_index, max_hash_rate,
       (SELECT first(entity ORDER BY x DESC, entity) FROM totals WHERE day = s.day) AS top_entity
FROM {select_concentration_metrics('totals', 'day')} s
"""

MINER_CHURN_SQL = f"""
WITH daily AS (FROM {_DAILY_TOTALS}),
marked AS (
    SELECT *, NOT EXISTS (FROM daily WHERE miner = d.miner AND day < d.day) AS enters,
           EXISTS (FROM daily WHERE miner = d.miner AND day = d.day - 1) AS stays,
           NOT EXISTS (FROM daily WHERE miner = d.miner AND day = d.day + 1) AS will_leave
    FROM daily d)
SELECT day, count(*) AS active, count(*) FILTER (enters) AS entering, count(*) FILTER (stays) AS staying,
       count(*) FILTER (NOT enters AND NOT stays) AS resuming,
       (SELECT count(*) FROM marked WHERE day = m.day - 1 AND will_leave) AS leaving,
       sum(if(enters, total_rewards, 0))::DOUBLE / nullif(sum(total_rewards), 0) AS entering_share
FROM marked m GROUP BY day
"""

MAJORITY_EPISODES_SQL = f"""
WITH hours AS (
    SELECT window_start, miner, count(*) AS blocks, sum(rewards) AS x,
           sum(count(*)) OVER whole_hour AS all_blocks, sum(sum(rewards)) OVER whole_hour AS whole
    FROM {assign_windows('btc_block')} GROUP BY window_start, miner WINDOW whole_hour AS (PARTITION BY window_start)),
dominated AS (
    SELECT *, lag(window_start) OVER (PARTITION BY miner ORDER BY window_start) IS DISTINCT FROM window_start - 3600
              AS opens
    FROM hours WHERE whole > 0 AND 100 * x > 51 * whole)
SELECT miner, episode_start, max(window_start) + 3600 AS episode_end, sum(blocks)::BIGINT AS miner_blocks,
       sum(all_blocks)::BIGINT AS all_blocks, max(x::DOUBLE / whole) AS peak_share
FROM (SELECT *, max(window_start) FILTER (opens) OVER (PARTITION BY miner ORDER BY window_start) AS episode_start
      FROM dominated)
GROUP BY miner, episode_start
"""

MINER_STREAKS_SQL = f"""
WITH starts AS (
    SELECT miner, height FROM btc_block b
    WHERE NOT EXISTS (FROM btc_block WHERE miner = b.miner AND height = b.height - 1))
SELECT miner, first_height, max(height) AS last_height, count(DISTINCT height) AS heights,
       {total('rewards')} AS total_rewards, max(time) - min(time) AS seconds
FROM (SELECT *, (SELECT max(height) FROM starts WHERE miner = b.miner AND height <= b.height) AS first_height
      FROM btc_block b)
GROUP BY miner, first_height HAVING heights > 1
"""

FULL_REWARD_CONCENTRATION_SQL = f"""
WITH coinbases AS (
    SELECT {day()} AS day, vout, {MINER} AS miner FROM {CONFIRMED_TRANSACTIONS} WHERE {IS_COINBASE} AND time IS NOT NULL),
totals AS (
    SELECT day, item.scriptpubkey.addresses[1] AS addr, {total('item.value')} AS x
    FROM (SELECT day, unnest(vout) AS item FROM coinbases) WHERE addr IS NOT NULL GROUP BY ALL)
SELECT days.*, coalesce(n, 0) AS recipients, gini_index, max_hash_rate
FROM (SELECT day, count(*) AS coinbases, count(*) - count(miner) AS unrecorded,
             {total('list_sum([item.value FOR item IN vout])')} AS paid,
             {total('if(miner IS NULL, 0, vout[1].value)')} AS recorded
      FROM coinbases GROUP BY day) days
LEFT JOIN {select_concentration_metrics('totals', 'day')} USING (day)
"""

MINER_HASH_RATE_SQL = f"""
SELECT day, miner, count(*) AS blocks, sum(difficulty) * 4294967296 / 86400 AS hashes_per_second,
       sum(difficulty) / sum(sum(difficulty)) OVER (PARTITION BY day) AS work_share
FROM (SELECT {day('b.time')} AS day, coalesce({MINER}, 'unknown') AS miner, difficulty
      FROM {MAIN_BLOCKS} b LEFT JOIN (FROM {DOCUMENTS} WHERE {IS_COINBASE}) ON txid = tx[1]
      WHERE difficulty > 0 AND isfinite(difficulty))
GROUP BY day, miner
"""

# Being first to mine six blocks is equivalent to mining at least six of the first eleven.
REVERSAL_RISK_SQL = f"""
SELECT *, least(1, 2 * list_sum([
           factorial(11) / factorial(k::INT) / factorial(11 - k::INT) * share ** k * (1 - share) ** (11 - k)
           FOR k IN range(6, 12)])) AS reversal_chance
FROM (SELECT day, sum(found)::BIGINT AS blocks, first(entity ORDER BY found DESC, entity) AS top_entity,
             max(found) / sum(found) AS share
      FROM (SELECT day, entity, count(*) AS found
            FROM (SELECT {day()} AS day, {ENTITY} AS entity FROM btc_block) GROUP BY ALL)
      GROUP BY day)
"""

# The z-score of a 2x2 contingency table with n observations is its correlation (phi) times sqrt(n - 1).
WITHHOLDING_SIGNAL_SQL = f"""
WITH winners AS (
    SELECT height, time, {ENTITY} AS entity FROM btc_block QUALIFY count(*) OVER (PARTITION BY height) = 1),
steps AS (
    SELECT {floor_to('b.time', 604800)} AS period_start, a.entity AS earlier, b.entity AS later
    FROM winners a JOIN winners b ON b.height = a.height + 1),
counted AS (
    SELECT period_start, entity, count(*) AS pairs, count(*) FILTER (earlier = entity AND later = entity) AS repeats,
           count(*) FILTER (earlier = entity) AS a, count(*) FILTER (later = entity) AS b
    FROM steps JOIN (SELECT DISTINCT period_start, unnest([earlier, later]) AS entity FROM steps) USING (period_start)
    GROUP BY ALL)
SELECT period_start, entity, pairs, repeats, a * b / pairs AS expected_repeats,
       sqrt(pairs - 1) * (pairs * repeats - a * b) / nullif(sqrt(a * b * (pairs - a) * (pairs - b)), 0) AS z_score
FROM counted
"""

STALE_RATE_BY_POOL_SQL = f"""
WITH coinbases AS (SELECT txid, {MINER} AS miner FROM {DOCUMENTS} WHERE {IS_COINBASE}),
blocks AS (
    SELECT DISTINCT hash, height, coalesce({ENTITY}, 'unknown') AS entity
    FROM raw_blocks LEFT JOIN coinbases ON txid = tx[1]),
races AS (
    SELECT b.entity, count(*) AS blocks,
           CASE WHEN b.hash NOT IN (SELECT hash FROM block_index) THEN coalesce(w.entity, 'unknown') END AS winner
    FROM blocks b JOIN block_index i USING (height) LEFT JOIN blocks w ON w.hash = i.hash GROUP BY 1, 3)
SELECT entity, sum(blocks)::BIGINT AS blocks, sum(if(winner IS NULL, 0, blocks))::BIGINT AS stale_blocks,
       sum(if(winner IS NULL, 0, blocks)) / sum(blocks) AS stale_rate,
       coalesce(list(struct_pack(winner, losses := blocks) ORDER BY blocks DESC, winner)
                FILTER (winner IS NOT NULL), [])
           AS lost_to
FROM races GROUP BY entity
"""
