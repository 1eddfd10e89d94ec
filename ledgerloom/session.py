"""Helpers for configuring Spark sessions and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SQL_DEFAULTS = {
    # Split skewed join partitions even if it adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Treat a partition as skewed if it exceeds twice the median size and is large enough to split.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # The JVM interprets generated methods above this size instead of JIT-compiling them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # JSON allows duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches reuse a few hundred plans, which should be compiled only once.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def build_session(
    app_name: str = "ledgerloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_sql_defaults(builder.getOrCreate())


def apply_sql_defaults(spark: SparkSession) -> SparkSession:
    """Apply the SQL defaults the jobs rely on without overriding existing session settings."""
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that straggler tasks in one write don't leave the cluster idle.

    Wait for all actions to finish, then return their results in order or raise the first failure.
    """
    with_thread_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, with_thread_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
