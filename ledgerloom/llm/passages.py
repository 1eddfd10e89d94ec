"""Spark stages of duplicate window detection, which group candidate passages into blocks of bounded size.

A window is a fixed number of units (bytes or words). The caller selects anchors such that any two
identical windows share one, and compares the passages within each block. This module does the blocking:

1. Anchors that occur only once are dropped, which filters out most of the corpus.
2. The text around each remaining anchor is partitioned by `home`, the minimum id of the documents
   containing the anchor. Adjacent anchors in a duplicate share a `home`, so it is shuffled as one passage.
3. A skewed `home` key is salted across several blocks. Each of those emits a 128-bit fingerprint
   per distinct window, and a further aggregation finds the duplicates across blocks.

Document pairs are never enumerated, and block size stays bounded regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    inline,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from ledgerloom.llm.documents import DOC_KEY, join_annotations, key_columns, step
from ledgerloom.llm.expressions import bind, map_runs, make_span, merge_spans
from ledgerloom.llm.kernels import changes, offsets, concat_ranges, window_hashes
from ledgerloom.operators.keyed import with_group_totals

# Duplicates with more windows than this are split into passages, which overlap so that no window is lost.
PASSAGE_WINDOWS = 2**14
# Small `home` groups are combined into one block until it reaches this many bytes.
SMALL_BLOCK_SIZE = 2**18
# Blocks for a salted key are split at this many bytes, even if the salt is unevenly distributed.
LARGE_BLOCK_SIZE = 2**20
# A passage shared by many documents is spread over blocks of about this many occurrences, regardless of its length.
BLOCK_OCCURRENCES = 128

_MATCH_SCHEMA = "_id bigint, _content bigint, start int, end int, print_high bigint, print_low bigint"
FINGERPRINT_COLUMNS = ["print_high", "print_low"]


class Passage(NamedTuple):
    """A document excerpt beginning at unit offset `start`. `salted` is true if its `home` key spans several blocks."""

    ident: int
    content: int
    start: int
    home: int
    salted: bool
    body: bytes


class PassageBlock:
    """The concatenated units of a group of passages, with each unit's source document and position."""

    def __init__(
        self,
        passages: list[Passage],
        units: np.ndarray,
        lengths: np.ndarray,
        window: int,
    ) -> None:
        self.units, self.window = units, window
        self._ident, self._content, starts, _, salted = (
            np.array(field) for field in list(zip(*passages))[:-1]
        )
        self._passage = np.repeat(np.arange(len(passages), dtype=np.int32), lengths)
        self.position = concat_ranges(starts, lengths).astype(np.int32)
        self.salted = salted[self._passage]
        self.starts_window = np.zeros(len(units), bool)
        self.starts_window[
            concat_ranges(offsets(lengths)[:-1], np.maximum(lengths - window + 1, 0))
        ] = True

    def places(self) -> np.ndarray:
        """Return an integer sort key per unit that orders by document key and then by position."""
        return (
            np.cumsum(changes(self._ident, self._content))[self._passage] << 32
            | self.position
        )

    def fingerprints(self) -> list[np.ndarray]:
        """Return two independent 64-bit hashes of the window starting at each unit."""
        return [
            window_hashes(self.units, self.window, seed).view(np.int64)
            for seed in (1, 2)
        ]

    def report(
        self, is_duplicate: np.ndarray, is_representative: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the runs of duplicate windows, then the fingerprints needed for cross-block matching."""
        indices = np.flatnonzero(is_duplicate)
        run_starts = np.flatnonzero(
            changes(indices - np.arange(len(indices)), self._passage[indices])
        )
        yield self._rows(
            indices[run_starts],
            np.diff(run_starts, append=len(indices)),
            [pa.nulls(len(run_starts), pa.int64())] * 2,
        )
        if len(indices := np.flatnonzero(is_representative & self.salted)):
            yield self._rows(
                indices, 1, [hashes[indices] for hashes in self.fingerprints()]
            )

    def _rows(
        self, indices: np.ndarray, count: np.ndarray | int, fingerprint: list
    ) -> pa.RecordBatch:
        passage_ids = self._passage[indices]
        starts = self.position[indices]
        columns = [
            self._ident[passage_ids],
            self._content[passage_ids],
            starts,
            (starts + count).astype(np.int32),
            *fingerprint,
        ]
        return pa.record_batch(
            columns, [*DOC_KEY, "start", "end", *FINGERPRINT_COLUMNS]
        )


def route_passages(
    anchors: DataFrame, start: Column, end: Column, anchors_per_block: int
) -> DataFrame:
    """Return the window ranges to shuffle (`stretches`) and their `home` keys, per document with a shared anchor.

    `anchors` holds the document key, the `anchor` and its occurrence count in that document (`hits`). `start` and
    `end` bound the windows the anchor represents. Each `home` gets at least one block per `anchors_per_block` hits.
    """
    shared_anchors = anchors.groupBy("anchor").agg(
        F.min("_id").alias("home"), F.sum("hits").alias("all_hits")
    )
    shared_anchors = step(shared_anchors.filter("all_hits > 1"))
    n_blocks = greatest(
        F.sum("all_hits") / anchors_per_block, F.max("all_hits") / BLOCK_OCCURRENCES
    )
    anchor_routes = with_group_totals(
        shared_anchors, ["home"], blocks=ceil(n_blocks).cast("int")
    )
    window_range = struct("home", "blocks", start.alias("start"), end.alias("end"))
    by_document = (
        anchors.join(anchor_routes, "anchor")
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_set(window_range)).alias("wanted"))
    )

    ranges = col("wanted")

    def is_run_start(i: Column) -> Column:
        current, previous = ranges[i], ranges[i - 1]
        crosses_boundary = floor(current["start"] / PASSAGE_WINDOWS) > floor(
            previous["start"] / PASSAGE_WINDOWS
        )
        return (
            (current["home"] != previous["home"])
            | (current["start"] > previous["end"])
            | crosses_boundary
        )

    merged_ranges = map_runs(
        size(ranges),
        is_run_start,
        lambda first, last: ranges[first].withField("end", ranges[last]["end"]),
    )
    return step(by_document.select(*DOC_KEY, merged_ranges.alias("stretches")))


def extract_passages(
    docs: DataFrame,
    routes: DataFrame,
    units: Column,
    extract_body: Callable[[Column, Column], Column],
) -> DataFrame:
    """Extract the routed passages, repartition them by salted `home` key and sort each partition by `home`.

    `extract_body` returns the bytes of a window range, given the document's `units` and that range.
    """
    routed_docs = docs.select(*key_columns(), "text").join(routes, DOC_KEY)
    passages = bind(
        units,
        lambda u: transform(
            "stretches", lambda s: s.withField("body", extract_body(u, s))
        ),
    )
    salt = pmod(xxhash64(*DOC_KEY, "start"), col("blocks"))
    return (
        routed_docs.select(*DOC_KEY, inline(passages))
        .repartition("home", salt)
        .sortWithinPartitions("home")
        .select(*DOC_KEY, "start", "home", (col("blocks") > 1).alias("salted"), "body")
    )


def find_duplicate_windows(
    passages: DataFrame,
    window: int,
    to_units: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
    mark_duplicates: Callable[[PassageBlock], tuple[np.ndarray, np.ndarray]],
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate window ranges within blocks, and the fingerprinted candidates for cross-block matching.

    `to_units` converts texts to their concatenated units and lengths. `mark_duplicates` returns two masks
    for a block: its duplicate windows, and one representative of each distinct window.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_passages in map(sorted, _iter_blocks(batches)):
            block = PassageBlock(
                block_passages,
                *to_units([passage.body for passage in block_passages]),
                window,
            )
            yield from block.report(*mark_duplicates(block))

    matches = step(passages.mapInArrow(process_partition, _MATCH_SCHEMA))
    return matches.filter("print_high is null"), matches.filter(
        "print_high is not null"
    )


def with_removed_spans(
    docs: DataFrame, window_ranges: DataFrame, window: int
) -> DataFrame:
    """Add `removed`, the merged spans of units covered by `window_ranges`."""
    removed = merge_spans(collect_set(make_span(col("start"), col("end") + window - 1)))
    annotated = join_annotations(
        docs, step(window_ranges.groupBy(*DOC_KEY).agg(removed.alias("removed")))
    )
    return annotated.withColumn("removed", coalesce("removed", array()))


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Passage]]:
    """Group passages sorted by `home` into blocks. Only salted keys are split, since the others fit in one block."""
    block: list[Passage] = []
    block_bytes = 0
    for batch in batches:
        for passage in map(Passage._make, zip(*batch.to_pydict().values())):
            if block_bytes >= SMALL_BLOCK_SIZE and (
                passage.home != block[-1].home
                or (passage.salted and block_bytes >= LARGE_BLOCK_SIZE)
            ):
                yield block
                block, block_bytes = [], 0
            block.append(passage)
            block_bytes += len(passage.body)
    if block:
        yield block
