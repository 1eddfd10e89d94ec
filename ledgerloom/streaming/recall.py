"""Topic jobs that use a key index to keep micro-batch cost independent of history size.

Hash keys are spread across all files of a table, so a lookup normally requires a full scan. These jobs
track in Spark's state store which micro-batches contained each key, such as a txid. Most keys in a batch
are new and need no lookup. For the rest, only the commits from the matching batches are read.
"""

from __future__ import annotations

import sys
from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    collect_set,
    current_timestamp,
    explode,
    lit,
    unix_millis,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.keyed import union_by_name
from ledgerloom.schemas import table
from ledgerloom.scratch import stage
from ledgerloom.sources.keyed_table import Commit, KeyedTable
from ledgerloom.streaming.runner import TopicJob, start_foreach_batch

# Keys are stored as hashes. A collision only causes extra reads.
STORED_KEY_HASHES = table("stored_subjects", ["subject"], subject="bigint")
# Micro-batches are identified by start time, which Spark preserves on retry. This sentinel marks pre-existing data.
_STORED = 0


class KeyIndexedTopicJob(TopicJob):
    """Topic job that indexes the micro-batches in which each key appeared. Index entries never expire."""

    _query_id: str
    _seen_in: set[int]

    @abstractmethod
    def subject(self) -> Column:
        """Return a record's index key. Only batches containing a key may modify its rows in a table read via `recalled`."""

    def subjects_in(self, messages: DataFrame) -> DataFrame:
        """Return the index key of every valid message as `id`. Additional keys only cause extra reads."""
        return (
            self._decode(messages)
            .filter("reason is null")
            .select(self.subject().alias("id"))
        )

    def note_stored(self, keys: DataFrame, label: str = "seed") -> None:
        """Seed the index from a single-column DataFrame of pre-existing keys. Call before the first start."""
        key_hashes = keys.select(xxhash64(*keys.columns).alias("subject"))
        self.table(STORED_KEY_HASHES).seed(key_hashes.distinct(), label)

    @property
    def touches_stored(self) -> bool:
        """Whether the current micro-batch contains a key from pre-existing data."""
        return _STORED in self._seen_in

    def recalled(self, source: KeyedTable, stored_version: int = 0) -> KeyedTable:
        """Return a view of the table pruned for this batch's keys. Commits up to `stored_version` are pre-existing data."""

        def should_skip(commit: Commit) -> bool:
            if commit.label.startswith(self._query_id):
                return int(commit.label.rpartition(".")[2]) not in self._seen_in
            return commit.number <= stored_version and not self.touches_stored

        return source.skipping(should_skip)

    def start(self, stream: DataFrame, live: bool = True) -> StreamingQuery:
        decoded = self._decode(stream)
        batch_time = unix_millis(current_timestamp())
        key_refs = [
            self.subjects_in(stream).select(
                xxhash64("id").alias("subject"), batch_time.alias("batch")
            ),
            # All pre-existing keys must reach the state store no later than the first message.
            self.table(STORED_KEY_HASHES)
            .additions(sys.maxsize)
            .withColumn("batch", lit(_STORED)),
        ]
        batches_by_key = (
            union_by_name(key_refs)
            .groupBy("subject")
            .agg(collect_set("batch").alias("batches"))
        )
        seen_in = batches_by_key.filter(array_contains("batches", batch_time)).select(
            explode("batches").alias("seen_in")
        )
        combined = union_by_name([decoded, seen_in]).withColumn("batch", batch_time)
        return start_foreach_batch(
            combined,
            f"{self.folder}/checkpoint",
            live,
            self._recall_and_process,
            mode="update",
        )

    def _recall_and_process(self, batch: DataFrame, label: str) -> None:
        # Partition the batch because each topic's records, the rejects and the `seen_in` rows (null topic) are read separately.
        batch = stage(batch, by=["topic", "reason"])
        # Every valid message produces a `seen_in` row, so this is empty only if the batch is empty.
        index_and_reject_rows = batch.filter("topic is null or reason is not null")
        # Collects at most one row per earlier micro-batch.
        if (
            batch_refs := index_and_reject_rows.select("batch", "seen_in")
            .distinct()
            .collect()
        ):
            self._query_id, self._seen_in = label.partition(".")[0], {
                row.seen_in for row in batch_refs
            }
            self._process(
                batch.filter("seen_in is null").drop("batch", "seen_in"),
                f"{label}.{batch_refs[0].batch}",
            )
