"""The command line: `python -m ledgerloom --help`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.catalog import JOBS
from ledgerloom.functions.calendar import SECONDS_PER_HOUR, Windows
from ledgerloom.operators.chain import DEFAULT_HEIGHT_LIMIT
from ledgerloom.plans.history.extract import extract
from ledgerloom.plans.ingest.exports import resume
from ledgerloom.plans.ingest.rollback import roll_back_stale_blocks
from ledgerloom.schemas import INDEX_CHANGES, LEDGER_TABLES, MONITOR_DATA
from ledgerloom.scratch import tables_in
from ledgerloom.session import build_session
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.jdbc import JdbcTable
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.topics import FolderTopics, KafkaTopics, Topics
from ledgerloom.streaming import alerts, totals
from ledgerloom.streaming.follower import ChainFollower, arrivals
from ledgerloom.streaming.ledger import LedgerWriter, LiveFeed
from ledgerloom.streaming.mirror import start_mirror
from ledgerloom.streaming.monitor import (
    ArrivalMonitor,
    ClosingMonitor,
    MinerTotals,
    Monitor,
    WatermarkMonitor,
)
from ledgerloom.streaming.reorgs import ReorgRollbackJob

_TABLES = {spec.name: spec for spec in (*LEDGER_TABLES, MONITOR_DATA)}
_LEDGER_TOPICS = [spec.name for spec in LEDGER_TABLES]
_MONITORS = {
    "block": Monitor,
    "closing": ClosingMonitor,
    "arrival": ArrivalMonitor,
    "watermark": WatermarkMonitor,
}
# Each job's class, and the stored table that it also needs, if any.
_WATCH_JOBS = {
    "majority": (alerts.MajorityAlerts, "known_addresses"),
    "forks": (alerts.ForkAlerts, None),
    "double-spends": (alerts.DoubleSpendAlerts, "inputs"),
    "watchlist": (alerts.Watchlist, "known_addresses"),
    "miner-totals": (MinerTotals, None),
    "hourly-volume": (totals.HourlyVolume, None),
    "block-completeness": (totals.BlockCompleteness, None),
    "address-totals": (totals.AddressTotals, "outputs"),
    "heavy-addresses": (totals.HeavyAddresses, None),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    args.run(spark or build_session(f"ledgerloom {args.command}"), args)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load an export into a ledger, from where the ledger ends."""
    topics = _create_topics(spark, args, args.ledger)
    progress = resume(
        Dataset(spark, args.export),
        Ledger(spark, args.ledger),
        topics,
        args.after,
        args.limit,
    )
    print(
        f"last height {progress.last_height}, {progress.transactions} transactions, {progress.seconds:.1f} s"
    )
    if progress.beyond_limit:
        print(
            f"stopped short of the tip: {progress.beyond_limit} heights lie above --limit {args.limit}"
        )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep loading the index entries, blocks and transactions that arrive in an export."""
    follower = ChainFollower(
        Ledger(spark, args.ledger),
        _create_topics(spark, args, args.ledger),
        args.after,
        args.limit,
    )
    follower.start(arrivals(Dataset(spark, args.export)), args.live).awaitTermination()


def _reorgs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a copy of a folder's ledger free of stale blocks as its index_changes arrive."""
    data = Dataset(spark, args.folder)
    ReorgRollbackJob(data, args.output).start(
        data.stream(INDEX_CHANGES), args.live
    ).awaitTermination()


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the blocks that an export shows to be stale out of a ledger."""
    export = Dataset(spark, args.export)
    changed = roll_back_stale_blocks(
        Ledger(spark, args.ledger), export.block_index, export.raw_transactions
    )
    changed.groupBy("table_name", "action").count().show()


def _consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the four topics' records into a ledger."""
    messages = _create_topics(spark, args, args.ledger).subscribe(*_LEDGER_TOPICS)
    LedgerWriter(Ledger(spark, args.ledger)).start(
        messages, args.live
    ).awaitTermination()


def _feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pass the four topics' records on as typed Parquet, as they arrive."""
    messages = _create_topics(spark, args, args.output).subscribe(*_LEDGER_TOPICS)
    LiveFeed(spark, args.output).start(messages, args.live).awaitTermination()


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep monitor_data current from the block topic."""
    job = _MONITORS[args.kind](
        spark, args.output, Windows(args.window, args.slide), topic=args.topic
    )
    job.start(
        _create_topics(spark, args, args.output).subscribe(args.topic), args.live
    ).awaitTermination()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one kind of alerts or totals current from the topics."""
    kind, needed = _WATCH_JOBS[args.kind]
    if needed and not args.tables:
        raise SystemExit(
            f"watching {args.kind} needs --tables, a folder with the stored {needed}"
        )
    job = kind(
        spark,
        args.output,
        *([getattr(Dataset(spark, args.tables), needed)] if needed else []),
    )
    job.start(
        _create_topics(spark, args, args.output).subscribe(*_LEDGER_TOPICS), args.live
    ).awaitTermination()


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract a time range of a stored table."""
    _write_or_show(
        extract(
            Dataset(spark, args.folder),
            args.table,
            args.start,
            args.end,
            args.columns,
            args.where,
        ),
        args,
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any job by name over a folder of tables."""
    with tables_in(args.state and f"{args.state}/{args.name}"):
        _write_or_show(JOBS[args.name](spark, args.folder), args)


def _mirror(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep inserting a keyed table's new rows into a SQL database, ignoring the keys that it has."""
    spec = _TABLES[args.table]
    source = KeyedTable(spark, args.folder, spec)
    target = JdbcTable(args.url, spec)
    start_mirror(source, target, args.checkpoint, args.live).awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a keyed table in key order, and print the folders that reads no longer need."""
    table = KeyedTable(spark, args.folder, _TABLES[args.table])
    table.compact()
    print(*table.superseded(), sep="\n")


def _create_topics(
    spark: SparkSession, args: argparse.Namespace, home: str
) -> Topics | None:
    if args.kafka:
        return KafkaTopics(spark, args.kafka, receipts=f"{home}/receipts")
    return FolderTopics(spark, args.topics) if args.topics else None


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Ledger ETL and mining monitor on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run, *folders: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(run)
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=summary, description=summary
        )
        sub.set_defaults(run=run)
        for folder in folders:
            sub.add_argument(folder, help="a folder")
        return sub

    ingest = command(_ingest, "export", "ledger")
    follow = command(_follow, "export", "ledger")
    consume = command(_consume, "ledger")
    feed = command(_feed, "output")
    monitor = command(_monitor, "output")
    history = command(_history, "folder")
    report = command(_report, "folder")
    mirror = command(_mirror, "folder")
    compact = command(_compact, "folder")
    watch = command(_watch, "output")
    reorgs = command(_reorgs, "folder", "output")
    command(_rollback, "export", "ledger")

    for sub in (ingest, follow):
        sub.add_argument(
            "--after", type=int, help="the last height that is loaded already"
        )
    ingest.add_argument(
        "--limit",
        type=int,
        default=DEFAULT_HEIGHT_LIMIT,
        help="the last to load (%(default)s)",
    )
    follow.add_argument(
        "--limit",
        type=int,
        help="the last to load for now; higher blocks wait for a later run",
    )
    for sub in (ingest, follow, consume, feed, monitor, watch):
        broker = sub.add_mutually_exclusive_group(required=sub not in (ingest, follow))
        broker.add_argument(
            "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
        )
        broker.add_argument(
            "--topics", metavar="FOLDER", help="a folder that stands for the broker"
        )
    for sub in (follow, consume, feed, monitor, mirror, watch, reorgs):
        sub.add_argument(
            "--once", dest="live", action="store_false", help="stop after catching up"
        )
    for sub in (history, mirror, compact):
        sub.add_argument("table", choices=_TABLES)
    for sub in (history, report):
        sub.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, show the first rows",
        )

    monitor.add_argument(
        "--topic",
        default="btc_block",
        help="the topic that carries the blocks (%(default)s)",
    )
    monitor.add_argument(
        "--window", type=int, default=SECONDS_PER_HOUR, help="seconds (%(default)s)"
    )
    monitor.add_argument("--slide", type=int, help="seconds; by default the window")
    monitor.add_argument(
        "--kind",
        choices=_MONITORS,
        default="block",
        help="which monitor to run (%(default)s)",
    )
    history.add_argument("start", type=int, help="Unix seconds, inclusive")
    history.add_argument("end", type=int, help="Unix seconds, exclusive")
    history.add_argument("--columns", nargs="+", help="by default all")
    history.add_argument("--where", help="a Spark SQL predicate")
    report.add_argument(
        "name", choices=JOBS, metavar="name", help="one of: %(choices)s"
    )
    report.add_argument(
        "--state",
        metavar="FOLDER",
        help="where the job keeps its tables, so that it can resume",
    )
    watch.add_argument("kind", choices=_WATCH_JOBS)
    watch.add_argument(
        "--tables",
        metavar="FOLDER",
        help="the stored ledger and known_addresses, where needed",
    )
    mirror.add_argument("url", help="the database's JDBC URL")
    mirror.add_argument("checkpoint", help="a folder for the mirror's progress")
    return parser
