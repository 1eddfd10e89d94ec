"""End-to-end tests that run the CLI commands in the order an operator would."""

from __future__ import annotations

import pytest

from ledgerloom.cli import main
from ledgerloom.schemas import LEDGER_TABLES, MONITOR_DATA, MONITOR_SERIES_COLUMNS
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.streaming.alerts import MAJORITY_ALERTS
from tests.support import assert_rows_equal, write_tables
from tests.worked_chain import EXPECTED_LEDGER, EXPECTED_SERIES, T, write_export


def test_pipeline_from_export_through_topics_to_reports(spark, tmp_path, capsys):
    def run_cli(*arguments):
        main([str(argument) for argument in arguments], spark)

    export_dir = write_export(tmp_path / "export")
    replica_dir = tmp_path / "replica"
    broker_args = ["--topics", tmp_path / "topics"]

    run_cli("ingest", export_dir, tmp_path / "ledger", *broker_args, "--limit", 101)
    assert "last height 101, 4 transactions" in capsys.readouterr().out
    run_cli(
        "follow",
        export_dir,
        tmp_path / "ledger",
        *broker_args,
        "--after",
        101,
        "--once",
    )
    run_cli("consume", replica_dir, *broker_args, "--once")
    run_cli("compact", replica_dir, "btc_vout")
    for spec in LEDGER_TABLES:
        assert_rows_equal(
            Dataset(spark, str(replica_dir)).read(spec), EXPECTED_LEDGER[spec.name]
        )

    run_cli("feed", tmp_path / "display", *broker_args, "--once")
    assert spark.read.parquet(str(tmp_path / "display/feed")).count() == sum(
        map(len, EXPECTED_LEDGER.values())
    )

    run_cli("monitor", tmp_path / "monitor", *broker_args, "--once")
    run_cli(
        "history",
        tmp_path / "monitor",
        "monitor_data",
        T,
        T + 3600,
        "--output",
        tmp_path / "live",
    )
    run_cli("report", replica_dir, "monitor", "--output", tmp_path / "batch")
    for output in ("live", "batch"):
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / output)).select(*MONITOR_SERIES_COLUMNS),
            EXPECTED_SERIES,
        )


def test_alert_job_resumes_in_custom_directory(spark, tmp_path):
    export_dir = write_export(tmp_path / "export")
    broker_args = ["--topics", str(tmp_path / "topics")]
    alerts_table = KeyedTable(spark, str(tmp_path / "alerts"), MAJORITY_ALERTS)
    for limit, expected_share in (("100", 1.0), ("102", 0.625)):
        main(
            [
                "ingest",
                export_dir,
                str(tmp_path / "ledger"),
                *broker_args,
                "--limit",
                limit,
            ],
            spark,
        )
        lookup_dir = write_tables(tmp_path / "lists")
        main(
            [
                "watch",
                alerts_table.folder,
                "majority",
                *broker_args,
                "--tables",
                lookup_dir,
                "--once",
            ],
            spark,
        )
        assert_rows_equal(
            alerts_table.read().select("entity", "share"), [("addr:A", expected_share)]
        )
    assert alerts_table.version() == 2


def test_report_with_state_directory_skips_completed_work(spark, tmp_path):
    for _ in range(2):
        main(
            [
                "report",
                write_tables(tmp_path / "in", **EXPECTED_LEDGER),
                "monitor_backfill",
                "--state",
                str(tmp_path),
            ],
            spark,
        )
    monitor_table = KeyedTable(
        spark, str(tmp_path / "monitor_backfill/monitor"), MONITOR_DATA
    )
    assert monitor_table.version() == 1
    assert_rows_equal(
        monitor_table.read().select(*MONITOR_SERIES_COLUMNS), EXPECTED_SERIES
    )


@pytest.mark.parametrize(
    "arguments", [["monitor", "out"], ["report", "in", "no_such_job"], []]
)
def test_rejects_invalid_arguments_before_starting_spark(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
