"""Replicate a ledger or monitor table to a SQL database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources.jdbc import JdbcTable
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.streaming.monitor import ClosingMonitor, WatermarkMonitor
from ledgerloom.streaming.runner import start_foreach_batch, read_pinned_settings

_APPEND_ONLY_JOBS = (None, ClosingMonitor.__name__, WatermarkMonitor.__name__)


def start_mirror(
    source: KeyedTable, target: JdbcTable, checkpoint: str, live: bool = True
) -> StreamingQuery:
    """Stream new source rows into the database, skipping keys that already exist.

    The database keeps the first row written for each key, so the source must be append-only. Monitors that
    update their rows are rejected, and the query fails if a source row is deleted, for example by a rollback.
    """

    def require_append_only() -> None:
        if (
            job := read_pinned_settings(source.spark, source.folder).get("job")
        ) not in _APPEND_ONLY_JOBS:
            raise ValueError(
                f"the rows of a {job} are provisional; mirror a closing or a watermark monitor"
            )
        if source.has_retractions():
            raise ValueError(
                f"rows of {source.path} were changed or removed, which a mirror can't pass on"
            )

    def insert_batch(batch: DataFrame, label: str) -> None:
        require_append_only()
        target.insert_absent(batch)

    require_append_only()
    return start_foreach_batch(source.additions(), checkpoint, live, insert_batch)
