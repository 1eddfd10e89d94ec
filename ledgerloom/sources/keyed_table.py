"""Parquet tables with one current row per key, for sinks that need idempotent writes.

Parquet files can't be updated in place, so every write appends an immutable commit directory:

    <table>/commit=0000000007-<label>/change=added/*.parquet
    <table>/commit=0000000007-<label>/change=removed/*.parquet

A commit becomes visible through a single rename, and each label is committed only once, so replaying
a micro-batch has no further effect. Like Spark's streaming checkpoints, this requires a file system with
atomic renames and a single writer per table. A commit with no changes creates no directory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerloom.files import BATCH_BYTES, Folder, ManagedFolder, escape_glob
from ledgerloom.operators.keyed import build_key_filter, union_by_name
from ledgerloom.schemas import TableSpec
from ledgerloom.scratch import allocate_scoped_folder

ADDED = "added"
REMOVED = "removed"

_COMMIT_NAME_PATTERN = re.compile(r"commit=(\d+)-([\w.-]+)")
# An overwrite commit supersedes all earlier commits. Compaction is an overwrite that leaves the data unchanged.
_OVERWRITE_PREFIX = "since0-"
_COMPACTION_PREFIX = f"{_OVERWRITE_PREFIX}compact"


def generate_commit_label(purpose: str) -> str:
    """Generate a commit label that is unique across runs."""
    return f"{purpose}-{uuid4().hex}"


@dataclass(frozen=True)
class Changes:
    """The rows added and removed by a commit; falsy if there are none. An updated row appears in both."""

    added: DataFrame
    removed: DataFrame
    any_rows: bool
    is_first: bool

    def __bool__(self) -> bool:
        return self.any_rows

    def signed(self) -> DataFrame:
        """Return all changed rows with a `sign` column: 1 for added, -1 for removed."""
        return self.added.withColumn("sign", lit(1)).unionByName(
            self.removed.withColumn("sign", lit(-1))
        )


class Commit(NamedTuple):
    """A single write to a table. Commits are numbered sequentially from 1."""

    number: int
    label: str
    path: str


@dataclass(frozen=True)
class PreparedCommits:
    """Data that is written but not yet committed: one directory per commit under `path`, keyed by number."""

    folders: dict[int, Folder]
    path: str
    ddl: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the change rows of all prepared commits. Consume the result before committing any of them."""
        reader = spark.read.schema(self.ddl).option("basePath", self.path)
        return reader.parquet(*[folder.path for folder in self.folders.values()])


class KeyedTable:
    """A keyed Parquet table defined by `spec` and stored at `<folder>/<spec.name>`."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.folder = folder
        self.path = f"{folder}/{spec.name}"
        self._folder = Folder(spark, self.path)
        self._contents: dict[Commit, list[str]] = {}
        self._is_skipped: Callable[[Commit], bool] = lambda commit: False

    def labels(self) -> list[str]:
        """Return all commit labels, oldest first."""
        return list(self._commits())

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max((commit.number for commit in self._commits().values()), default=0)

    def has_retractions(self) -> bool:
        """Return whether any commit has deleted or updated a row."""
        return bool(self._paths(list(self._commits().values()), REMOVED))

    def skipping(self, is_skipped: Callable[[Commit], bool]) -> KeyedTable:
        """Return a view that skips matching commits. Only look up or merge keys known to be absent from them."""
        pruned_table = copy(self)
        pruned_table._is_skipped = is_skipped
        return pruned_table

    def is_blank(self) -> bool:
        """Return whether there are no data files to read. Uses a directory listing, not a Spark job."""
        return not self._paths(self._live_commits(), ADDED)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later commits."""
        live_commits = self._live_commits()
        return self._surviving(
            self._scan(self._paths(live_commits, ADDED)),
            self._paths(live_commits, REMOVED),
        )

    def lookup(self, keys_df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return current rows matching the distinct keys in `keys_df`. `on` defaults to the table's key."""
        live_commits = self._live_commits()
        on = on or self.spec.key
        if not (added_paths := self._paths(live_commits, ADDED)):
            return self._no_rows.drop("commit")
        key_filter = build_key_filter(keys_df, on)
        # Deletes apply by key alone, so they must not be filtered on non-key columns.
        delete_filter = key_filter if set(on) <= set(self.spec.key) else lambda df: df
        return self._surviving(
            key_filter(self._scan(added_paths)),
            self._paths(live_commits, REMOVED),
            delete_filter,
        )

    def changes(self, label: str) -> Changes:
        """Return the changes made by the commit with this label."""
        return self._changes([self._commits()[label]])

    def changes_between(self, after: int, through: int) -> Changes:
        """Return the changes in versions (`after`, `through`]. A row may be added by one and removed by the next."""
        commits = [
            commit
            for commit in self._commits().values()
            if after < commit.number <= through
        ]
        if after == 0:
            return self._changes(self._since_replacement(commits))
        return self._changes(
            [
                commit
                for commit in commits
                if not commit.label.startswith(_COMPACTION_PREFIX)
            ]
        )

    def additions(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Return a stream of added rows. Compacting the table re-emits all rows."""
        reader = self.spark.readStream.schema(self.spec.ddl).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(f"{escape_glob(self.path)}/commit=*/change={ADDED}")

    def seed(self, df: DataFrame, label: str = "seed") -> None:
        """Initialize a new table from `df`, even if it is empty. No-op if the table already has commits."""
        if not self._commits():
            self._write(1, label, self._marked(df, None), even_if_empty=True)

    def commit(
        self,
        label: str,
        added: DataFrame | None = None,
        removed: DataFrame | None = None,
    ) -> Changes:
        """Atomically delete `removed` and insert `added`. Inserted keys must be absent once the deletes apply."""
        return self.commit_marked(label, self._marked(added, removed))

    def prepare(self, df: DataFrame, by: str) -> PreparedCommits:
        """Write the change rows of multiple commits in one job, partitioned by the extra integer column `by`.

        Each stays invisible to readers until its directory is passed to `commit_marked`, which renames it
        without running a Spark job. Uncommitted directories are deleted when the current `scratch_scope` exits.
        """
        staging_dir = allocate_scoped_folder(self.spark, f"{self.path}/_pending")
        # Rebalance so that a small commit gets a single file and a large one is split across tasks.
        self._save(df.hint("rebalance", col(by)), staging_dir, by)
        numbers = [
            int(name.removeprefix(f"{by}="))
            for name in staging_dir.names()
            if name.startswith(f"{by}=")
        ]
        folders = {
            number: Folder(self.spark, f"{staging_dir.path}/{by}={number}")
            for number in numbers
        }
        return PreparedCommits(
            folders, staging_dir.path, f"{self.spec.ddl}, `{by}` bigint, change string"
        )

    def commit_marked(self, label: str, source: DataFrame | Folder) -> Changes:
        """Commit rows whose `change` column is 'added' or 'removed', or a directory written by `prepare`.

        If the label is already committed, return its existing changes without recomputing anything.
        """
        commits = self._commits()
        if label in commits:
            return self._changes([commits[label]])
        version = 1 + max((commit.number for commit in commits.values()), default=0)
        new_commits = self._write(
            version, label, source, even_if_empty=label.startswith(_OVERWRITE_PREFIX)
        )
        return replace(self._changes(new_commits), is_first=version == 1)

    def replace(self, label: str, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self.commit(_OVERWRITE_PREFIX + label, added=df)

    def compact(self) -> None:
        """Rewrite the whole table in key order so that reads open fewer files."""
        self.commit(
            generate_commit_label(_COMPACTION_PREFIX),
            added=self.read().repartitionByRange(*self.spec.key),
        )

    def superseded(self) -> list[str]:
        """Return the paths of superseded commits. They can be deleted once the writer has stopped cleanly."""
        return [
            commit.path
            for commit in sorted({*self._commits().values()} - {*self._live_commits()})
        ]

    def _changes(self, commits: list[Commit]) -> Changes:
        paths = [self._paths(commits, change_type) for change_type in (ADDED, REMOVED)]
        added, removed = (
            self._scan(change_paths).drop("commit") for change_paths in paths
        )
        return Changes(
            added,
            removed,
            any_rows=any(paths),
            is_first=[commit.number for commit in commits] == [1],
        )

    def _marked(self, added: DataFrame | None, removed: DataFrame | None) -> DataFrame:
        dfs = {
            change_type: df
            for change_type, df in ((ADDED, added), (REMOVED, removed))
            if df is not None
        }
        return union_by_name(
            df.select(*self.spec.columns, lit(change_type).alias("change"))
            for change_type, df in dfs.items()
        )

    def _write(
        self, version: int, label: str, source: DataFrame | Folder, even_if_empty: bool
    ) -> list[Commit]:
        dir_name = f"commit={version:010d}-{label}"
        if not _COMMIT_NAME_PATTERN.fullmatch(dir_name):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-', got {label!r}"
            )
        commit = Commit(version, label, f"{self.path}/{dir_name}")
        if isinstance(source, Folder):
            source.rename(Folder(self.spark, commit.path))
            return [commit]
        staging_dir = ManagedFolder(self.spark, f"{self.path}/_pending")
        self._save(source, staging_dir)
        contents = staging_dir.names()
        if not (
            even_if_empty or any(entry.startswith("change=") for entry in contents)
        ):
            staging_dir.remove()
            return []
        staging_dir.rename(Folder(self.spark, commit.path))
        self._contents[commit] = contents
        return [commit]

    def _save(self, df: DataFrame, folder: Folder, *partition_cols: str) -> None:
        casts = [
            f"cast(`{column}` as {sql_type}) as `{column}`"
            for column, sql_type in self.spec.types.items()
        ]
        df = df.selectExpr(*casts, *partition_cols, "change").sortWithinPartitions(
            *partition_cols, "change", *self.spec.key
        )
        df.write.partitionBy(*partition_cols, "change").parquet(folder.path)

    def _surviving(
        self,
        df: DataFrame,
        removed_paths: list[str],
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Filter out rows whose key was deleted by a later commit. Skips the join if there are no deletes."""
        if removed_paths:
            deletes_df = (
                key_filter(self._scan(removed_paths))
                .groupBy(*self.spec.key)
                .agg(F.max("commit").alias("removed_in"))
            )
            key_conditions = [
                col(f"kept.{column}") == col(f"gone.{column}")
                for column in self.spec.key
            ]
            added_before_delete = col("commit") < col("removed_in")
            df = df.alias("kept").join(
                deletes_df.alias("gone"),
                [*key_conditions, added_before_delete],
                "left_anti",
            )
        return df.select(*self.spec.columns)

    def _commits(self) -> dict[str, Commit]:
        matches = filter(
            None, map(_COMMIT_NAME_PATTERN.fullmatch, self._folder.names())
        )
        return {
            match[2]: Commit(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
        }

    def _live_commits(self) -> list[Commit]:
        live_commits = self._since_replacement(list(self._commits().values()))
        return [commit for commit in live_commits if not self._is_skipped(commit)]

    @staticmethod
    def _since_replacement(commits: list[Commit]) -> list[Commit]:
        overwrite_indices = [
            i
            for i, commit in enumerate(commits)
            if commit.label.startswith(_OVERWRITE_PREFIX)
        ]
        return commits[max(overwrite_indices, default=0) :]

    def _paths(self, commits: list[Commit], change_type: str) -> list[str]:
        for commit in commits:
            if commit not in self._contents:
                self._contents[commit] = Folder(self.spark, commit.path).names()
        partition_dir = f"change={change_type}"
        return [
            f"{commit.path}/{partition_dir}"
            for commit in commits
            if partition_dir in self._contents[commit]
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        """Read the given directories, including the `commit` partition column."""
        if not paths:
            return self._no_rows
        reader = self.spark.read.schema(f"{self.spec.ddl}, commit string").option(
            "basePath", self.path
        )
        return reader.parquet(*paths).drop("change")

    @cached_property
    def _no_rows(self) -> DataFrame:
        null_exprs = [
            f"cast(null as {sql_type}) as `{column}`"
            for column, sql_type in self.spec.types.items()
        ]
        return self.spark.sql(
            f"select {', '.join(null_exprs)}, '' as commit where false"
        )
