"""DuckDB reference queries for the audits."""

from __future__ import annotations

from ledgerloom.plans.sql import (
    ARRIVAL_SECONDS,
    MAIN_BLOCKS,
    MESSAGES,
    union_ledger_tables,
    floor_to,
    json_value,
    valid,
)
from ledgerloom.schemas import BTC_BLOCK, TableSpec, json_name

EXPORT_VALIDATION_SQL = f"""
WITH main AS (FROM {MAIN_BLOCKS}), listed AS (SELECT hash, unnest(tx) AS txid FROM main)
SELECT 'no_transaction' AS problem, hash, txid FROM listed ANTI JOIN raw_transactions USING (txid)
UNION SELECT 'wrong_block', hash, txid FROM listed JOIN raw_transactions USING (txid)
      WHERE blockhash IS DISTINCT FROM hash
UNION SELECT 'unlisted', NULL, txid FROM raw_transactions ANTI JOIN listed USING (txid)
UNION SELECT 'no_block', hash, NULL FROM block_index ANTI JOIN raw_blocks USING (hash)
UNION SELECT 'height_mismatch', hash, NULL FROM main JOIN block_index i USING (hash) WHERE main.height <> i.height
UNION SELECT 'count_mismatch', hash, NULL FROM main WHERE NOT coalesce(ntx = len(tx), false)
UNION SELECT 'parent_mismatch', main.hash, NULL FROM main JOIN block_index i ON i.height = main.height - 1
      WHERE previousblockhash IS DISTINCT FROM i.hash
"""

HEIGHT_GAPS_SQL = """
WITH stored AS (SELECT height, count(*) AS blocks FROM btc_block GROUP BY height)
SELECT first_height, last_height, kind, last_height - first_height + 1 AS heights, blocks::BIGINT AS blocks FROM (
    SELECT height + 1 AS first_height, lead(height) OVER (ORDER BY height) - 1 AS last_height, 'missing' AS kind,
           0 AS blocks
    FROM stored QUALIFY last_height >= first_height
    UNION ALL
    SELECT min(height), max(height), 'contested', sum(blocks)
    FROM (SELECT *, height - row_number() OVER (ORDER BY height) AS run FROM stored WHERE blocks > 1) GROUP BY run)
"""


def _validation_sql(spec: TableSpec) -> str:
    fields = {json_name(column): sql_type for column, sql_type in spec.types.items()}
    missing_cases = " ".join(
        f"WHEN coalesce(json_type(doc, '$.{name}'), 'NULL') = 'NULL' THEN '{name}'"
        for name in fields
    )
    wrong_type_cases = " ".join(
        f"WHEN {json_value('doc', f'$.{name}', fields[name])} IS NULL THEN '{name}'"
        for name in fields
    )
    return f"""(
    SELECT message_id, doc, CASE {missing_cases} END AS absent, CASE {wrong_type_cases} END AS wrong
    FROM {MESSAGES} WHERE topic = '{spec.name}')"""


MESSAGE_REJECTS_SQL = f"""
SELECT message_id, topic,
       CASE WHEN table_name IS NULL THEN 'unknown_topic' WHEN doc IS NULL THEN 'unreadable'
            WHEN absent IS NOT NULL THEN 'missing_field' WHEN wrong IS NOT NULL THEN 'wrong_type' END AS reason,
       CASE WHEN doc IS NOT NULL THEN coalesce(absent, wrong) END AS field, octet_length(value) AS value_bytes
FROM topic_messages LEFT JOIN {union_ledger_tables(_validation_sql)} USING (message_id)
WHERE reason IS NOT NULL
"""


def _reconciliation_sql(spec: TableSpec) -> str:
    join_key = ", ".join(spec.key)
    match_condition = " AND ".join(
        f"m.{column} = s.{column}" for column in spec.columns
    )
    return f"""(
    SELECT count(message_id) AS messages,
           CASE WHEN count(message_id) = 0 THEN 'table_only' WHEN count(s.{spec.key[0]}) = 0 THEN 'topic_only'
                WHEN bool_and({match_condition}) THEN 'matching' ELSE 'differing' END AS status
    FROM {valid(spec)} m FULL JOIN {spec.name} s USING ({join_key}) GROUP BY {join_key})"""


TOPIC_LEDGER_RECONCILIATION_SQL = f"""
SELECT table_name, status, count(*) AS records, sum(messages)::BIGINT AS messages,
       count(*) FILTER (messages > 1) AS replayed
FROM {union_ledger_tables(_reconciliation_sql)} GROUP BY ALL
"""

FEED_LATENCY_SQL = f"""
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY hash ORDER BY timestamp, message_id) = 1 AS is_first
    FROM {valid(BTC_BLOCK, ['hash', 'time'])})
SELECT {floor_to(ARRIVAL_SECONDS, 3600)} AS hour_start, count(*) FILTER (is_first) AS firsts,
       count(*) FILTER (NOT is_first) AS replays, count(*) FILTER (is_first AND newest > time) AS out_of_order,
       count(*) FILTER (delay > 7200) AS late, min(delay) AS min_lag, median(delay) AS median_lag, max(delay) AS max_lag
FROM (SELECT *, CASE WHEN is_first THEN {ARRIVAL_SECONDS} - time END AS delay,
             max(time) FILTER (is_first) OVER (ORDER BY timestamp, message_id) AS newest
      FROM marked)
GROUP BY hour_start
"""
