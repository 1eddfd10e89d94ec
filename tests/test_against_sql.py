"""Check that jobs match their reference SQL exactly on sample, fuzz and empty tables."""

from __future__ import annotations

import inspect
from importlib import import_module

import pytest

from ledgerloom.catalog import JOBS
from tests.support import assert_matches_sql, write_tables

# These are checked by round trips, error bounds or held-out accuracy in their own test modules.
WITHOUT_SQL = {
    "topic_publish",
    "encoded_records",
    "address_communities",
    "approx_active_addresses",
    "approx_heavy_addresses",
    "approx_output_quantiles",
    "approx_receipt_gini",
    "address_segments",
    "concentration_forecast",
    "mining_anomalies",
    "pool_attribution",
}
WITH_SQL = [name for name in JOBS if name not in WITHOUT_SQL]


def get_reference_sql(job_name: str) -> str:
    package = inspect.getmodule(JOBS[job_name]).__package__
    return getattr(import_module(f"{package}.sql"), f"{job_name.upper()}_SQL")


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, samples, name):
    data_dir = str(samples / "sf0.01")
    assert_matches_sql(JOBS[name](spark, data_dir), get_reference_sql(name), data_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql_on_fuzz_tables(spark, tangled, as_on_a_cluster, name):
    assert_matches_sql(JOBS[name](spark, tangled), get_reference_sql(name), tangled)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty, name):
    result_df = JOBS[name](spark, empty)
    if name in WITHOUT_SQL:
        assert result_df.collect() == []
    else:
        assert_matches_sql(result_df, get_reference_sql(name), empty)
