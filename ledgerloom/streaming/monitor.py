"""Streaming monitors for mining concentration.

Each variant maintains per-window miner totals and scores only the windows affected by a micro-batch.
They differ in which timestamp assigns a block to a window and in whether stored rows can be updated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.arithmetic import total
from ledgerloom.functions.calendar import (
    SECONDS_PER_HOUR,
    HOURLY_WINDOWS,
    Windows,
    arrival_seconds,
)
from ledgerloom.operators.keyed import deduplicate_by_key, union_by_name
from ledgerloom.operators.messages import RecordFormat, decode, filter_by_topic
from ledgerloom.operators.monitor import (
    REWARD_FIELDS,
    TIME_OUT_OF_RANGE,
    WINDOW,
    miner_totals,
    score_windows,
)
from ledgerloom.schemas import (
    BTC_BLOCK,
    MONITOR_DATA,
    REJECTED_MESSAGES,
    TOTAL_TYPE,
    WIDE_INTEGER_TYPE,
    table,
)
from ledgerloom.scratch import scratch_scope, stage
from ledgerloom.session import run_concurrently
from ledgerloom.sources.keyed_table import Changes, KeyedTable, generate_commit_label
from ledgerloom.sources.ledger import Ledger
from ledgerloom.sources.merging import (
    accumulate,
    keep_first,
    replace_groups,
    get_changed_groups,
)
from ledgerloom.streaming.runner import (
    RecordsByTable,
    StreamJob,
    TopicJob,
    start_foreach_batch,
    pin_settings,
)

GRACE_SECONDS = 2 * SECONDS_PER_HOUR

MINER_TOTALS = table(
    "miner_totals",
    [*WINDOW, "miner"],
    window_start="bigint",
    window_end="bigint",
    miner="string",
    total_rewards=TOTAL_TYPE,
    time_sum=WIDE_INTEGER_TYPE,
    blocks="bigint",
)
PARTIAL_BLOCKS = BTC_BLOCK.extended("partial_blocks")
LATE_BLOCKS = BTC_BLOCK.extended(
    "late_blocks", message_id="bigint", timestamp="timestamp"
)
TOPIC_CLOCK = table("topic_clock", ["seconds"], seconds="bigint")


class MinerTotals(TopicJob):
    """Maintain miner totals per block-time window. Each block is counted once, regardless of lateness."""

    required = ["hash", *REWARD_FIELDS]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: Windows = HOURLY_WINDOWS,
        topic: str = "btc_block",
    ) -> None:
        super().__init__(spark, folder, [RecordFormat(BTC_BLOCK, self.required, topic)])
        pin_settings(
            spark,
            folder,
            job=type(self).__name__,
            seconds=windows.seconds,
            slide=windows.slide,
        )
        self.windows = windows
        self.blocks = self.first_records(BTC_BLOCK)
        self.totals = self.table(MINER_TOTALS)

    def objection(self) -> Column:
        return when(~self.windows.can_hold("time"), TIME_OUT_OF_RANGE)

    def apply(self, records: RecordsByTable, label: str) -> None:
        if changes := accumulate(
            self.totals, self.deltas(records[BTC_BLOCK], label), label, count="blocks"
        ):
            self.totals_changed(changes, label)

    def result(self) -> DataFrame:
        return self.totals.read().withColumn(
            "time_sum", col("time_sum").try_cast("bigint")
        )

    def deltas(self, blocks: DataFrame, label: str) -> DataFrame:
        """Return the signed changes to the totals for a batch of blocks, including retractions for replaced records."""
        return miner_totals(
            keep_first(self.blocks, blocks, label).signed(),
            self.windows,
            sign=col("sign"),
        )

    def totals_changed(self, changes: Changes, label: str) -> None:
        """Hook for subclasses to update derived tables after a batch changes the totals."""


class Monitor(MinerTotals):
    """Maintain one current monitor_data row per block-time window, so a replay produces the same series."""

    @property
    def monitor_data(self) -> KeyedTable:
        return self.table(MONITOR_DATA)

    def totals_changed(self, changes: Changes, label: str) -> None:
        windows, totals = get_changed_groups(self.totals, changes, ["window_start"])
        replace_groups(self.monitor_data, windows, score_windows(totals), label)

    def result(self) -> DataFrame:
        return self.monitor_data.read()


class ArrivalMonitor(Monitor):
    """Monitor windowed by arrival time. Messages are not deduplicated, so replays are counted again."""

    required = REWARD_FIELDS

    def objection(self) -> Column:
        return lit(None)

    def deltas(self, blocks: DataFrame, label: str) -> DataFrame:
        return miner_totals(blocks, self.windows, clock=arrival_seconds())


class LedgerMonitor(Monitor):
    """Extend a ledger's monitor series from the block topic, appending new blocks to that ledger.

    Totals are derived from btc_block commits, so they also reflect ingests and rollbacks.
    A new block missing its height or transaction count is written to `partial_blocks` instead.
    """

    _IS_WHOLE = "height is not null and ntx is not null"

    def __init__(
        self,
        ledger: Ledger,
        windows: Windows = HOURLY_WINDOWS,
        topic: str = "btc_block",
    ) -> None:
        super().__init__(ledger.spark, f"{ledger.folder}/monitor", windows, topic)
        self.stored_blocks = ledger[BTC_BLOCK]
        self.partial_blocks = self.table(PARTIAL_BLOCKS)

    def start(self, stream: DataFrame, live: bool = True) -> StreamingQuery:
        with scratch_scope():
            # The previous run may have stopped after committing totals but before scoring them.
            for label in self.totals.labels()[-1:]:
                self.totals_changed(self.totals.changes(label), label)
            self._follow_tables()
        return super().start(stream, live)

    def apply(self, records: RecordsByTable, label: str) -> None:
        deduplicated = stage(
            deduplicate_by_key(records[BTC_BLOCK], ["hash"], ["message_id"])
        )
        appended = self.blocks.lookup(deduplicated).filter(self._IS_WHOLE)
        external_rows = self.stored_blocks.lookup(deduplicated).join(
            appended, "hash", "left_anti"
        )
        if changes := keep_first(
            self.blocks, deduplicated.join(external_rows, "hash", "left_anti"), label
        ):
            is_complete = expr(self._IS_WHOLE)
            for target, predicate in (
                (self.stored_blocks, is_complete),
                (self.partial_blocks, ~is_complete),
            ):
                target.commit(
                    label,
                    changes.added.filter(predicate),
                    target.lookup(changes.removed.filter(predicate)),
                )
        self._follow_tables()

    def result(self) -> DataFrame:
        """Return windows containing new blocks, with the new block count and an 'updated' or 'inserted' action."""
        blocks = union_by_name(
            [self.blocks.read().filter(self._IS_WHOLE), self.partial_blocks.read()]
        )
        new_block_counts = (
            miner_totals(blocks, self.windows)
            .groupBy(*WINDOW)
            .agg(F.sum("blocks").alias("new_blocks"))
        )
        action = when(col("blocks") > col("new_blocks"), "updated").otherwise(
            "inserted"
        )
        return (
            self.monitor_data.read()
            .join(new_block_counts, WINDOW)
            .withColumn("action", action)
        )

    def _follow_tables(self) -> None:
        """Update the totals with changes to both block tables since the versions in the totals' last commit label."""
        if not self.partial_blocks.is_blank():
            partial_rows = self.partial_blocks.read()
            superseded_rows = partial_rows.join(
                self.stored_blocks.lookup(partial_rows), "hash", "left_semi"
            )
            self.partial_blocks.commit(
                generate_commit_label("stored"), removed=superseded_rows
            )
        tables = (self.stored_blocks, self.partial_blocks)
        applied_versions = [
            int(version) for version in ["0-0", *self.totals.labels()][-1].split("-")
        ]
        versions = [source.version() for source in tables]
        if versions != applied_versions:
            signed_rows = union_by_name(
                source.changes_between(*bounds).signed()
                for source, *bounds in zip(tables, applied_versions, versions)
            )
            label = "-".join(map(str, versions))
            deltas = miner_totals(signed_rows, self.windows, sign=col("sign"))
            if changes := accumulate(self.totals, deltas, label, count="blocks"):
                self.totals_changed(changes, label)


class ClosingMonitor(TopicJob):
    """Append one final row per window once stream time passes the window end plus a grace period.

    Stream time (`clock`) is the latest arrival time on the topic. Blocks that arrive after their window
    closes go to `late_blocks`. Lateness is determined from each message's own arrival time, because
    Spark's watermark lags by one batch and would make it depend on batch boundaries.
    Messages must be in arrival order, as on a broker; use `replay_in_order` to process a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: Windows = HOURLY_WINDOWS,
        grace: int = GRACE_SECONDS,
        topic: str = "btc_block",
    ) -> None:
        if not windows.tumbling:
            raise ValueError(
                "a block must have one window to be late for, so the slide must equal the window"
            )
        super().__init__(
            spark, folder, [RecordFormat(BTC_BLOCK, MinerTotals.required, topic)]
        )
        pin_settings(
            spark, folder, job=type(self).__name__, seconds=windows.seconds, grace=grace
        )
        self.windows = windows
        self.grace = grace
        self.blocks = self.first_records(BTC_BLOCK)
        self.totals = self.table(MINER_TOTALS)
        self.late_blocks = self.table(LATE_BLOCKS)
        self.monitor_data = self.table(MONITOR_DATA)
        self.clock = self.table(TOPIC_CLOCK)

    def apply(self, records: RecordsByTable, label: str) -> None:
        if any(clock_label.endswith(label) for clock_label in self.clock.labels()):
            # This batch completed before a restart and advanced stream time, so reprocessing would mark its blocks late.
            return
        changes = keep_first(
            self.blocks, records[BTC_BLOCK], label, order=["timestamp", "message_id"]
        )
        stream_time = greatest(arrival_seconds(), self._clock_reading())
        window_start = when(self.windows.can_hold("time"), self.windows.pane("time"))
        is_late = coalesce(self._closed_by(stream_time, window_start), lit(True))
        deltas = miner_totals(
            changes.signed().filter(~is_late), self.windows, sign=col("sign")
        )
        superseded_rows = self.late_blocks.lookup(changes.removed)
        run_concurrently(
            self.spark,
            [
                partial(
                    self.late_blocks.commit,
                    label,
                    changes.added.filter(is_late),
                    superseded_rows,
                ),
                partial(accumulate, self.totals, deltas, label, count="blocks"),
            ],
        )

    def finish(self, messages: DataFrame, label: str) -> None:
        previous_time = self._clock_reading()
        stream_time = lit(
            messages.agg(greatest(F.max(arrival_seconds()), previous_time)).first()[0]
        ).cast("bigint")
        start = col("window_start")
        is_newly_closed = self._closed_by(stream_time, start) & (
            previous_time.isNull() | ~self._closed_by(previous_time, start)
        )
        self.monitor_data.commit(
            label, added=score_windows(self.totals.read().filter(is_newly_closed))
        )
        # Advance stream time last, so a retry of a partially processed batch reads the same value.
        self.clock.replace(
            label,
            self.spark.range(1, numPartitions=1).select(stream_time.alias("seconds")),
        )

    def result(self) -> DataFrame:
        return self.monitor_data.read()

    def _closed_by(self, stream_time: Column, window_start: Column) -> Column:
        return window_start <= stream_time - self.grace - self.windows.seconds

    def _clock_reading(self) -> Column:
        return lit(
            None if self.clock.is_blank() else self.clock.read().first()[0]
        ).cast("bigint")


class WatermarkMonitor(StreamJob):
    """Arrival-time monitor backed by Spark's state store, for streams that require bounded state.

    Each window is appended once, after the watermark passes its end, and its state is then evicted.
    Spark's watermark starts at the Unix epoch, so earlier timestamps, which no broker assigns, count as late.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: Windows = HOURLY_WINDOWS,
        grace: int = 600,
        topic: str = "btc_block",
    ) -> None:
        pin_settings(
            spark,
            folder,
            job=type(self).__name__,
            seconds=windows.seconds,
            slide=windows.slide,
        )
        self.folder = folder
        self.windows = windows
        self.grace = grace
        self.format = RecordFormat(BTC_BLOCK, REWARD_FIELDS, topic)
        self.monitor_data = KeyedTable(spark, folder, MONITOR_DATA)
        self.rejects = KeyedTable(spark, folder, REJECTED_MESSAGES)

    def start(self, stream: DataFrame, live: bool = True) -> StreamingQuery:
        seconds = self.windows.seconds
        slide = self.windows.slide
        # Spark windows cannot have gaps. If the slide exceeds the duration, widen the window and filter out gap arrivals.
        window = F.window(
            "timestamp", f"{max(seconds, slide)} seconds", f"{slide} seconds"
        )
        decoded = decode(filter_by_topic(stream, [self.format]), [self.format])
        totals = (
            decoded.filter(
                col("reason").isNull()
                & (pmod(arrival_seconds(), lit(slide)) >= self.windows.offset)
            )
            .withWatermark("timestamp", f"{self.grace} seconds")
            .groupBy(window, "miner")
            .agg(
                total("rewards").alias("total_rewards"),
                F.sum(col("time").cast(WIDE_INTEGER_TYPE)).alias("time_sum"),
                count("*").alias("blocks"),
            )
            .withColumn("window_end", unix_seconds("window.end"))
            .withColumn("window_start", col("window_end") - seconds)
        )
        rejects = decoded.filter("reason is not null").select(
            *REJECTED_MESSAGES.columns
        )
        return start_foreach_batch(
            union_by_name([totals.drop("window"), rejects]),
            f"{self.folder}/checkpoint",
            live,
            self._store,
        )

    def result(self) -> DataFrame:
        return self.monitor_data.read()

    def _store(self, batch: DataFrame, label: str) -> None:
        # All totals for a window are emitted in the same batch. Staging them advances the
        # state store even when a retried batch has nothing left to commit.
        batch = stage(batch)
        self.rejects.commit(label, added=batch.filter("reason is not null"))
        self.monitor_data.commit(
            label, added=score_windows(batch.filter("reason is null"))
        )
