"""Test helpers for creating small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DataType

from ledgerloom import schemas
from ledgerloom.schemas import TableSpec
from ledgerloom.sources.keyed_table import Changes, KeyedTable

INPUT_TABLES = (
    *schemas.LEDGER_TABLES,
    schemas.BLOCK_INDEX,
    schemas.RAW_BLOCKS,
    schemas.RAW_TRANSACTIONS,
    schemas.INDEX_CHANGES,
    schemas.NODE_REPLIES,
    schemas.TOPIC_MESSAGES,
    schemas.KNOWN_ADDRESSES,
)


def create_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(DataType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, schema: TableSpec | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples whose values follow the schema's column order."""
    return spark.createDataFrame(
        create_arrow_table(schema if isinstance(schema, str) else schema.ddl, rows)
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `folder`, creating empty tables for any not provided."""
    folder.mkdir(parents=True, exist_ok=True)
    for spec in INPUT_TABLES:
        add_file(folder, spec, tables.pop(spec.name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def add_file(folder: Path | str, spec: TableSpec, rows: Iterable[Sequence]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(folder) / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(spec.ddl, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )


def run_sql(sql: str, folder: Path | str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a result to a sorted list of tuples of native Python values."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return sorted(
        map(
            _normalize_value,
            result.to_pylist() if isinstance(result, pa.Table) else result,
        ),
        key=_sort_key,
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | pa.Table | Iterable[Sequence],
) -> None:
    """Assert that rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    mismatch = next(
        ((a, b) for a, b in zip(actual_rows, expected_rows) if not _values_match(a, b)),
        None,
    )
    assert mismatch is None, f"found {mismatch[0]}, expected {mismatch[1]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, folder: Path | str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    expected = run_sql(sql, folder)
    assert actual.schema.simpleString() == from_arrow_schema(
        expected.schema
    ).simpleString().replace("_ntz", "")
    assert_rows_equal(actual, expected)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(table_name: str, committed: bool = False) -> Iterator[None]:
    """Inject and expect a crash just before the first commit to `table_name`, or just after if `committed`."""
    original_commit = KeyedTable.commit_marked

    def commit_with_crash(table: KeyedTable, label: str, df: DataFrame) -> Changes:
        if not table.path.endswith(f"/{table_name}"):
            return original_commit(table, label, df)
        if committed:
            original_commit(table, label, df)
        raise SimulatedCrash(f"stopped at {table_name}")

    with patch.object(KeyedTable, "commit_marked", commit_with_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match=f"stopped at {table_name}"
        ):
            yield


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the Spark stages run inside the block."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    stages = []
    sc.addJobTag(job_tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    # In long sessions Spark evicts skipped stages from the status store first. They never ran, so no metrics are lost.
    retained_stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    stages += map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids)


def count_input_rows(stages: Iterable) -> int:
    """Return the number of rows read from files by the stages captured with `stages_run`."""
    return sum(stage.inputRecords() for stage in stages)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. This is the final plan if the DataFrame has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple):
        return 2, tuple(map(_sort_key, value))
    if value is None or value != value:
        return (value is not None,)
    return 2, Decimal(f"{value:.6e}") if isinstance(value, float) else value


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    return a == b
