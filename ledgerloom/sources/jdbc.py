"""JDBC sink for ledger and monitor tables, for downstream services that read from a SQL database."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.operators.keyed import build_key_filter, deduplicate_by_key
from ledgerloom.schemas import TableSpec
from ledgerloom.scratch import scratch_scope, stage


class JdbcTable:
    """An existing database table matching `spec`, accessed through at most `connections` JDBC connections."""

    def __init__(
        self,
        url: str,
        spec: TableSpec,
        properties: Mapping[str, str] | None = None,
        connections: int = 16,
    ) -> None:
        self.url = url
        self.spec = spec
        self.connections = connections
        self.properties = {
            "fetchsize": "10000",
            "batchsize": "10000",
            **(properties or {}),
        }

    def insert_absent(self, df: DataFrame) -> None:
        """Insert rows whose key is not yet in the table. Retrying after a failure inserts the remaining rows."""
        key_columns = self.spec.key
        with scratch_scope():
            df = stage(deduplicate_by_key(df.select(*self.spec.columns), key_columns))
            min_key, max_key = df.agg(
                F.min(key_columns[0]), F.max(key_columns[0])
            ).first()
            if min_key is None:
                return
            existing_rows = df.sparkSession.read.jdbc(
                self.url,
                self.spec.name,
                predicates=self._key_ranges(min_key, max_key),
                properties=self.properties,
            )
            existing_keys = build_key_filter(df, key_columns)(
                existing_rows.filter(
                    col(key_columns[0]).between(min_key, max_key)
                ).select(*key_columns)
            )
            # Materialize before the first insert so that a retried task never reads the job's own writes.
            new_rows = stage(
                df.join(existing_keys, key_columns, "left_anti").select(
                    *self.spec.columns
                )
            )
            writer = new_rows.coalesce(self.connections).write
            writer.jdbc(
                self.url, self.spec.name, mode="append", properties=self.properties
            )

    def _key_ranges(self, min_key: int | str, max_key: int | str) -> list[str]:
        """Build predicates that range-partition all leading key values (integers or hex IDs) across the connections."""
        split_indices = range(1, self.connections)
        if isinstance(min_key, int):
            boundaries = sorted(
                {
                    min_key + (max_key - min_key) * i // self.connections
                    for i in split_indices
                }
            )
        else:
            boundaries = sorted(
                {f"'{0x10000 * i // self.connections:04x}'" for i in split_indices}
            )
        if not boundaries:
            return ["1 = 1"]
        column = self.spec.key[0]
        range_predicates = [
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(boundaries)
        ]
        return [
            f"{column} < {boundaries[0]}",
            *range_predicates,
            f"{column} >= {boundaries[-1]}",
        ]
