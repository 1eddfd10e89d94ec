"""DuckDB SQL fragments shared by the `sql` modules.

Those modules provide a reference query for each job, written for clarity rather than scale and, where
possible, with a different algorithm from the Spark code. The tests compare the two results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from ledgerloom.schemas import LEDGER_TABLES, LEDGER_TYPES, TableSpec, json_name

IS_COINBASE = "(len(vin) = 1 AND vin[1].coinbase IS NOT NULL)"
MINER = "vout[1].scriptpubkey.addresses[1]"
DOCUMENTS = "(SELECT DISTINCT * FROM raw_transactions)"
CONFIRMED_TRANSACTIONS = "(SELECT DISTINCT * FROM raw_transactions WHERE blockhash IN (SELECT hash FROM block_index))"
MAIN_BLOCKS = (
    "(SELECT DISTINCT * FROM raw_blocks WHERE hash IN (SELECT hash FROM block_index))"
)
RESOLVED_INPUTS = """(
    SELECT i.txid, i.vin_txid, i.vin_n, o.addr, o.val
    FROM btc_vin i JOIN btc_vout o ON o.txid = i.vin_txid AND o.vout_n = i.vin_n)"""
IS_SPENT = (
    "EXISTS (SELECT 1 FROM btc_vin i WHERE i.vin_txid = o.txid AND i.vin_n = o.vout_n)"
)
ENTITY = """coalesce(
    'pool:' || (SELECT min(owner) FROM known_addresses WHERE addr = miner AND category = 'pool'), 'addr:' || miner)"""
LEDGER_COLUMNS = ", ".join(LEDGER_TYPES)


def floor_to(value: str, step: int | str) -> str:
    """Round `value` down to a multiple of `step`."""
    return f"(({value}) - ((({value}) % {step}) + {step}) % {step})"


def day(unix_seconds: str = "time") -> str:
    """Convert Unix seconds to a UTC date."""
    return f"(DATE '1970-01-01' + ({floor_to(unix_seconds, 86400)} // 86400)::INT)"


ARRIVAL_SECONDS = f"({floor_to('epoch_us(timestamp)', 1000000)} // 1000000)"


def total(amount: str) -> str:
    """Sum amounts, returning 0 if there are none."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(26,8)"


def units(amount: str) -> str:
    """Convert an amount to integer base units (satoshis)."""
    return f"(({amount})::DECIMAL(28,8) * 100000000)::HUGEINT"


def divide_half_even(numerator: str, denominator: str) -> str:
    """Divide two integers, rounding half to even at two decimal places."""
    dividend = f"abs(100 * ({numerator}))"
    divisor = f"nullif(abs({denominator}), 0)"
    quotient = f"({dividend} // {divisor})"
    round_up = f"(2 * ({dividend} % {divisor}) + {quotient} % 2 > {divisor})::INT"
    return f"((sign({numerator}) * sign({denominator}) * ({quotient} + {round_up}))::DOUBLE / 100)"


def select_concentration_metrics(holdings: str, keys: str) -> str:
    """Select the count `n`, Gini index (from pairwise differences) and top share of each group's amounts `x`."""
    return f"""(
    WITH tied AS (SELECT {keys}, x, count(*) AS times FROM {holdings} GROUP BY ALL)
    SELECT {keys}, n, {divide_half_even('differences', '2 * n * whole')} AS gini_index,
           {divide_half_even('top', 'whole')} AS max_hash_rate
    FROM (SELECT {keys}, count(*) AS n, {units('sum(x)')} AS whole, {units('max(x)')} AS top
          FROM {holdings} GROUP BY ALL)
    JOIN (SELECT {keys}, sum({units('abs(a.x - b.x)')} * a.times * b.times) AS differences
          FROM tied a JOIN tied b USING ({keys}) GROUP BY ALL) USING ({keys}))"""


def assign_windows(
    blocks: str,
    window_seconds: int = 3600,
    slide: int | None = None,
    clock: str = "time",
) -> str:
    """Assign blocks to tumbling or sliding windows, with one row per block and window."""
    slide = slide or window_seconds
    return f"""(
    SELECT *, window_start + {window_seconds} AS window_end FROM (
        SELECT *, {floor_to(clock, slide)} - unnest(range(0, {window_seconds}, {slide})) AS window_start FROM {blocks})
    WHERE {clock} < window_start + {window_seconds})"""


def monitor(windowed_blocks: str) -> str:
    """Aggregate windowed blocks into monitor_data rows."""
    return f"""(
    WITH placed AS (FROM {windowed_blocks}),
    totals AS (SELECT window_start, miner, sum(rewards) AS x FROM placed GROUP BY ALL)
    SELECT window_start, window_end, time, gini_index, max_hash_rate, blocks, n AS miners, total_rewards
    FROM (SELECT window_start, window_end, count(*) AS blocks, {total('rewards')} AS total_rewards,
                 ({floor_to('sum(time)', 'count(*)')} // count(*))::BIGINT AS time
          FROM placed GROUP BY window_start, window_end)
    JOIN {select_concentration_metrics('totals', 'window_start')} USING (window_start))"""


def json_object(text: str) -> str:
    """Return the text if it is a JSON object, otherwise null."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def json_value(document: str, path: str, sql_type: str) -> str:
    """Extract a JSON value as `sql_type`, or null if its JSON type doesn't match or the cast fails."""
    int_types = "'BIGINT', 'UBIGINT'"
    json_types = {"string": "'VARCHAR'", "int": int_types, "bigint": int_types}.get(
        sql_type, f"{int_types}, 'DOUBLE'"
    )
    value = f"try_cast(json_extract_string({document}, '{path}') AS {sql_type})"
    return (
        f"CASE WHEN json_type({document}, '{path}') IN ({json_types}) THEN {value} END"
    )


MESSAGES = f"(SELECT *, {json_object('try(decode(value))')} AS doc FROM topic_messages)"


def decoded(spec: TableSpec) -> str:
    """Parse the messages on a table's topic into its columns, with null for missing or invalid fields."""
    fields = [
        f"{json_value('doc', f'$.{json_name(name)}', sql_type)} AS {name}"
        for name, sql_type in spec.types.items()
    ]
    return f"(SELECT message_id, topic, timestamp, {', '.join(fields)} FROM {MESSAGES} WHERE topic = '{spec.name}')"


def valid(spec: TableSpec, required: Sequence[str] | None = None) -> str:
    """Select decoded messages whose required columns (all by default) are non-null."""
    return f"(FROM {decoded(spec)} WHERE {all_not_null(required or spec.columns)})"


def first_records(
    spec: TableSpec, required: Sequence[str] | None = None, order_by: str = "message_id"
) -> str:
    """Select the first valid message per table key."""
    return least(valid(spec, required), spec, order_by)


def least(relation: str, spec: TableSpec, order_by: str) -> str:
    """Deduplicate by table key, keeping the first row according to `order_by`."""
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {', '.join(spec.key)} ORDER BY {order_by}) = 1)"


def select_new_rows(relation: str, spec: TableSpec) -> str:
    """Select the rows whose key is not in the stored table."""
    return f"(FROM {relation} ANTI JOIN {spec.name} USING ({', '.join(spec.key)}))"


def all_not_null(columns: Sequence[str]) -> str:
    """Build a predicate that checks all the columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def union_ledger_tables(build_query: Callable[[TableSpec], str]) -> str:
    """Union one relation per ledger table by column name, adding a `table_name` column."""
    queries = [
        f"SELECT '{spec.name}' AS table_name, * FROM {build_query(spec)}"
        for spec in LEDGER_TABLES
    ]
    return f"({' UNION ALL BY NAME '.join(queries)})"
