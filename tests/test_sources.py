"""Tests for keyed tables, scratch storage and connectors."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from ledgerloom.operators.keyed import union_by_name
from ledgerloom.schemas import table
from ledgerloom.scratch import scratch_scope, get_shared_folder, stage
from ledgerloom.session import configured
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.jdbc import JdbcTable
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.merging import accumulate, insert_absent, upsert
from ledgerloom.sources.topics import KafkaTopics
from ledgerloom.streaming.mirror import start_mirror
from ledgerloom.streaming.monitor import ClosingMonitor, Monitor
from tests.support import assert_rows_equal, create_df
from tests.tangled import EPOCH

COUNTS = table("counts", ["name"], name="string", count="bigint")


@pytest.fixture
def counts(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "a folder, oddly named"), COUNTS)


@pytest.fixture
def rows(spark):
    return lambda **values: create_df(spark, COUNTS, values.items())


def test_commit_is_idempotent_per_label(counts, rows):
    counts.commit("first", added=rows(a=1))
    assert_rows_equal(counts.commit("first", added=rows(b=2)).added, [("a", 1)])
    assert_rows_equal(counts.read(), [("a", 1)])


def test_failed_commit_leaves_table_unchanged(spark, counts, rows):
    ids_df = spark.range(8, numPartitions=8)
    failing_df = ids_df.selectExpr(
        "string(id) as name", "if(id = 7, raise_error('lost'), id) as count"
    )
    with pytest.raises(Exception, match="lost"):
        counts.commit("first", added=failing_df)
    assert counts.is_blank()
    assert_rows_equal(counts.commit("first", added=rows(a=1)).added, [("a", 1)])


def test_merges_write_only_changed_rows(counts, rows):
    insert_absent(counts, rows(a=1, b=2), "one")
    snapshot_df = counts.read()
    assert_rows_equal(
        insert_absent(counts, rows(a=9, c=3), "two").signed(), [("c", 3, 1)]
    )
    assert_rows_equal(
        upsert(counts, rows(a=1, b=5), "three").signed(), [("b", 2, -1), ("b", 5, 1)]
    )
    assert not accumulate(counts, rows(a=0), "four", count="count")
    accumulate(counts, rows(a=-1, b=1, d=4), "five", count="count")
    assert_rows_equal(counts.read(), [("b", 6), ("c", 3), ("d", 4)])
    assert_rows_equal(snapshot_df, [("a", 1), ("b", 2)])


def test_deleted_key_can_be_reinserted_and_survives_compaction(counts, rows):
    counts.commit("one", added=rows(a=1, b=2))
    counts.commit("two", removed=rows(a=1, b=2))
    counts.commit("three", added=rows(a=3))
    assert_rows_equal(counts.read(), [("a", 3)])
    counts.compact()
    superseded_dirs = counts.superseded()
    assert len(superseded_dirs) == 3 and all(
        Path(path).exists() for path in superseded_dirs
    )
    assert len(counts.read().inputFiles()) == 1
    assert_rows_equal(counts.read(), [("a", 3)])


def test_lookup_by_non_key_column_excludes_superseded_rows(counts, rows):
    counts.seed(rows(t=1, other=1))
    counts.commit("moved", added=rows(t=2), removed=rows(t=99))
    upsert(counts, rows(t=3), "moved-again")
    assert_rows_equal(counts.lookup(rows(a=1, b=2), ["count"]), [("other", 1)])
    assert_rows_equal(counts.lookup(rows(a=3), ["count"]), [("t", 3)])


def test_noop_commit_leaves_no_directory(counts, rows):
    counts.commit("first", added=rows(a=1))
    assert not upsert(counts, rows(a=1), "same") and not counts.commit(
        "empty", added=rows()
    )
    assert [entry.name for entry in Path(counts.path).iterdir()] == [
        "commit=0000000001-first"
    ]


@pytest.mark.parametrize("wanted", [0, 1, 300])
@pytest.mark.parametrize("column", COUNTS.columns)
def test_lookup_handles_small_and_large_key_sets(counts, rows, wanted, column):
    counts.commit("all", added=rows(**{f"n{i}": i for i in range(500)}))
    keys = {f"n{i}": i for i in range(wanted)}
    assert_rows_equal(counts.lookup(rows(**keys), [column]), keys.items())


def test_staged_files_use_shared_directory_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "not ours").touch()
    session = spark.newSession()
    with configured(
        session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with scratch_scope():
        files = [
            Path(urlparse(uri).path) for uri in stage(session.range(3)).inputFiles()
        ]
        assert files and all(
            file.exists() and file.is_relative_to(tmp_path) for file in files
        )
    assert not any(file.exists() for file in files)
    assert (tmp_path / "not ours").exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="btc_block"):
        Dataset(spark, str(tmp_path)).blocks.count()


def test_kafka_publish_is_idempotent_per_label(spark, tmp_path, monkeypatch):
    # Record calls to Spark's Kafka connector instead of using a real broker.
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer, **options: save_calls.append(options)
    )
    topics = KafkaTopics(spark, "broker.invalid:9092", receipts=str(tmp_path))
    for _ in range(2):
        topics.publish(
            "btc_vin",
            create_df(spark, "key binary, value binary", [(None, b"{}")]),
            "first",
        )
    broker_options = {"kafka.bootstrap.servers": "broker.invalid:9092"}
    assert save_calls == [
        {"format": "kafka", "mode": "append", "topic": "btc_vin", **broker_options}
    ]
    assert (topics.published("btc_vin"), topics.published("btc_vout")) == (
        {"first"},
        set(),
    )


def test_kafka_message_ids_follow_offset_order(spark, tmp_path, monkeypatch):
    # Synthetic rows with the columns of Spark's Kafka source.
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    partition_offsets = {
        b"first": (7, 0),
        b"second": (0, 1),
        b"third": (1, 1),
        b"fourth": (0, 2**40),
    }
    records_df = create_df(
        spark,
        schema,
        [
            (None, value, "btc_vin", *position, EPOCH)
            for value, position in partition_offsets.items()
        ],
    )
    load_options = {}
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda reader, **options: load_options.update(options) or records_df,
    )
    messages_df = KafkaTopics(spark, "broker.invalid:9092", str(tmp_path)).subscribe(
        "btc_vin", "btc_vout"
    )
    assert (load_options["subscribe"], load_options["startingOffsets"]) == (
        "btc_vin,btc_vout",
        "earliest",
    )
    assert [
        message.value for message in messages_df.orderBy("message_id").collect()
    ] == list(partition_offsets)


@pytest.fixture
def database(spark, tmp_path, monkeypatch):
    """Redirect JDBC reads and writes to a Parquet directory instead of a real database."""
    database_dir = str(tmp_path / "database")

    def fake_read_jdbc(reader, url, table_name, predicates, properties):
        return union_by_name(
            spark.read.parquet(database_dir).filter(predicate)
            for predicate in predicates
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_read_jdbc)
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, *_, mode, properties: writer.parquet(database_dir, mode),
    )
    return database_dir


@pytest.mark.parametrize("key", ["name", "count"])
def test_jdbc_inserts_only_missing_keys(spark, database, rows, key):
    existing = {"": 0, "4000": 10, "zz": 40}
    rows(**existing).write.parquet(database)
    target = JdbcTable(
        "jdbc:none", table("counts", [key], **COUNTS.types), connections=4
    )
    for _ in range(2):
        target.insert_absent(rows(**existing, c1=25).union(rows(c1=25)))
    assert_rows_equal(spark.read.parquet(database), [*existing.items(), ("c1", 25)])


def test_mirror_replicates_table_across_restarts(
    spark, tmp_path, database, counts, rows
):
    rows(a=0).write.parquet(database)
    for batch_id, batch_df in enumerate([rows(a=1, b=2), rows(c=3)]):
        counts.commit(f"batch{batch_id}", added=batch_df)
        start_mirror(
            counts,
            JdbcTable("jdbc:none", COUNTS),
            str(tmp_path / "progress"),
            live=False,
        ).awaitTermination()
    assert_rows_equal(spark.read.parquet(database), [("a", 0), ("b", 2), ("c", 3)])


def test_mirror_requires_append_only_source(spark, tmp_path, counts, rows):
    def run_mirror(source):
        target = JdbcTable("jdbc:none", source.spec)
        start_mirror(
            source, target, str(tmp_path / "progress"), live=False
        ).awaitTermination()

    run_mirror(ClosingMonitor(spark, str(tmp_path / "closing")).monitor_data)
    with pytest.raises(ValueError, match="provisional"):
        run_mirror(Monitor(spark, str(tmp_path / "correcting")).monitor_data)
    for batch_id in range(2):
        upsert(counts, rows(a=batch_id), f"batch{batch_id}")
    with pytest.raises(ValueError, match="changed or removed"):
        run_mirror(counts)
