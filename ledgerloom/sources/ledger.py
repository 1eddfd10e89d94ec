"""Store the four ledger tables in one directory and publish each to its topic."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.messages import encode
from ledgerloom.operators.records import union_ledger_tables
from ledgerloom.schemas import LEDGER_TABLES, TableSpec
from ledgerloom.session import run_concurrently
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.keyed_table import Commit, KeyedTable
from ledgerloom.sources.topics import Topics

_OUTGOING_PREFIX = "outgoing-"


def outgoing(label: str) -> str:
    """Prefix a commit label so that `Ledger.publish` publishes the commit's added rows."""
    return _OUTGOING_PREFIX + label


def parse_table_versions(label: str) -> dict[TableSpec, int]:
    """Parse a label from `Ledger.versions` into the version of each ledger table."""
    return dict(zip(LEDGER_TABLES, map(int, label.split("-"))))


class Ledger:
    """A directory of keyed tables: the four ledger tables plus ingestion metadata."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._tables: dict[TableSpec, KeyedTable] = {}

    @classmethod
    def copy_of(
        cls,
        dataset: Dataset,
        folder: str,
        tables: tuple[TableSpec, ...] = LEDGER_TABLES,
    ) -> Ledger:
        """Create a writable ledger seeded from `dataset`. Tables that were already copied are left unchanged."""
        ledger = cls(dataset.spark, folder)
        run_concurrently(
            dataset.spark,
            [partial(ledger[spec].seed, dataset.read(spec)) for spec in tables],
        )
        return ledger

    def __getitem__(self, spec: TableSpec) -> KeyedTable:
        if spec not in self._tables:
            self._tables[spec] = KeyedTable(self.spark, self.folder, spec)
        return self._tables[spec]

    def versions(self) -> str:
        """Return the current versions of the four tables as a label readable by `parse_table_versions`."""
        return "-".join(str(self[spec].version()) for spec in LEDGER_TABLES)

    def skipping(self, is_skipped: Callable[[TableSpec, Commit], bool]) -> Ledger:
        """Return a view that skips matching commits in the four tables. Only merge keys absent from those commits."""
        pruned_ledger = Ledger(self.spark, self.folder)
        pruned_ledger._tables = self._tables | {
            s: self[s].skipping(partial(is_skipped, s)) for s in LEDGER_TABLES
        }
        return pruned_ledger

    def rows(self) -> DataFrame:
        """Return the union of the current rows of all four tables, tagged with `table_name`."""
        return union_ledger_tables({spec: self[spec].read() for spec in LEDGER_TABLES})

    def publish(self, topics: Topics) -> None:
        """Publish the added rows of each unpublished outgoing commit to its table's topic.

        The tables act as an outbox, so rows committed just before an interruption are published on the next call.
        """

        def publish_pending_commits(table: KeyedTable) -> None:
            published_labels = topics.published(table.spec.name)
            for label in table.labels():
                if label.startswith(_OUTGOING_PREFIX) and label not in published_labels:
                    topics.publish(
                        table.spec.name,
                        encode(table.changes(label).added, table.spec.name),
                        label,
                    )

        run_concurrently(
            self.spark,
            [partial(publish_pending_commits, self[spec]) for spec in LEDGER_TABLES],
        )
