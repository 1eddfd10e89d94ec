"""Intermediate tables in the cluster's shared checkpoint folder.

A staged table survives executor loss, truncates the lineage of an iterative job, and gives the planner
accurate size statistics, so Spark broadcasts it only if it is actually small.
"""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.files import ManagedFolder
from ledgerloom.session import configured

# Keeping a writer open per output partition lets a task skip sorting by the partition columns.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may do without one."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return spark_context.getCheckpointDir()


_tables_folder: ContextVar[str | None] = ContextVar("tables_home", default=None)


def allocate_job_folder(spark: SparkSession, purpose: str) -> str:
    """Return a path for a named job's tables: a unique path in the shared folder, unless overridden by `tables_in`."""
    if base_folder := _tables_folder.get():
        return f"{base_folder}/{purpose}"
    return f"{get_shared_folder(spark)}/ledgerloom/{purpose}-{uuid4().hex}"


@contextmanager
def tables_in(folder: str | None) -> Iterator[None]:
    """Store a named job's tables and checkpoints in `folder` so that a rerun resumes from them."""
    token = _tables_folder.set(folder)
    try:
        yield
    finally:
        _tables_folder.reset(token)


_exit_cleanup_folders: list[ManagedFolder] = []
_scope_folders: ContextVar[list[ManagedFolder]] = ContextVar("scratch_scope")
_staged_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def allocate_scoped_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Allocate a unique path starting with `prefix`, to be removed when the current `scratch_scope` exits."""
    folder = ManagedFolder(spark, prefix)
    _scope_folders.get(_exit_cleanup_folders).append(folder)
    return folder


def _allocate_scratch_folder(spark: SparkSession) -> ManagedFolder:
    return allocate_scoped_folder(
        spark, f"{get_shared_folder(spark)}/ledgerloom/staged"
    )


def stage(
    df: DataFrame, replacing: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Materialize `df` as Parquet in the shared folder and return a DataFrame that reads it back.

    `replacing` is an earlier result of `stage` whose files are deleted once the write completes.
    `by` lists low-cardinality partition columns, which must not contain empty strings. They come last in
    the result, and filters on them benefit from partition pruning.
    """
    spark = df.sparkSession
    folder = _allocate_scratch_folder(spark)
    if by:
        with configured(spark, _CONCURRENT_WRITER_SETTINGS):
            df.write.partitionBy(*by).parquet(folder.path)
    else:
        df.write.parquet(folder.path)
    staged = spark.read.schema(df.schema).parquet(folder.path)
    _staged_folders[staged] = folder
    if replacing is not None and replacing in _staged_folders:
        _staged_folders.pop(replacing).remove()
    return staged


class AppendOnlyStagingTable:
    """A staging table that iterative jobs can append to without rewriting existing rows."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = _allocate_scratch_folder(spark)
        self._parts = 0
        self._folder.create()

    def add(self, df: DataFrame) -> DataFrame:
        """Eagerly append `df` and return a DataFrame that reads only the appended rows."""
        self._parts += 1
        path = f"{self._folder.path}/{self._parts}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def read(self, schema: StructType) -> DataFrame:
        """Read all rows appended so far."""
        return self._spark.read.schema(schema).parquet(
            self._folder.path, recursiveFileLookup=True
        )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove tables staged in this scope when it exits. Tables staged outside any scope last until process exit."""
    folders: list[ManagedFolder] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            folder.remove()


def run_with_scratch_cleanup(job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job that returns a `stage` result, remove its intermediate tables and move the result to the caller's scope."""
    with scratch_scope():
        result = job()
        _scope_folders.get().remove(_staged_folders[result])
    _scope_folders.get(_exit_cleanup_folders).append(_staged_folders[result])
    return result


@atexit.register
def _clean_up_at_exit() -> None:
    # The JVM may have shut down already; any remaining files are left to the checkpoint folder's retention policy.
    with suppress(Py4JError, OSError):
        for folder in _exit_cleanup_folders:
            folder.remove()
