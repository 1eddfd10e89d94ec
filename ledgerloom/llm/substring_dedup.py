"""Deduplicate long word sequences using difference-cover anchors, keeping the first occurrence.

For any two positions, a difference cover guarantees a shift smaller than its period that maps both into
the cover. Short anchors therefore only need hashing at the cover's positions: two equal windows still
have an anchor at the same offset, wherever they start. Passages around matching anchors are routed to
the same block (see `passages`), where each anchor match is extended in both directions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    flatten,
    greatest,
    lit,
    size,
    struct,
    transform,
)

from ledgerloom.llm import passages
from ledgerloom.llm.documents import (
    DOC_KEY,
    key_columns,
    text_bytes,
    text_or_empty,
    with_struct_fields,
)
from ledgerloom.llm.expressions import bind, gaps_between, find_matches, phrase
from ledgerloom.llm.kernels import (
    changes,
    group_start_indices,
    offsets,
    iter_chunks,
    concat_ranges,
    window_hashes,
    word_hashes,
)
from ledgerloom.llm.passages import FINGERPRINT_COLUMNS, LARGE_BLOCK_SIZE, PassageBlock
from ledgerloom.operators.keyed import skew_join


@dataclass(frozen=True)
class DifferenceCover:
    """A set of residues modulo `period` whose pairwise differences cover every residue."""

    period: int = 13
    members: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self) -> None:
        if (
            len({(a - b) % self.period for a in self.members for b in self.members})
            != self.period
        ):
            raise ValueError(
                f"{self.members} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(self.period), np.mod(self.members, self.period))[
            positions % self.period
        ]

    def anchor_words(self, window: int) -> int:
        """Return the maximum anchor length, in words, that fits in a window at every shift."""
        return window - self.period + 1


def remove_repeated_words(
    docs: DataFrame,
    window: int = 20,
    cover: DifferenceCover = DifferenceCover(),
    block_anchors: int = 2**15,
) -> DataFrame:
    """Remove each sequence of `window` words that also occurs in a document with a smaller id or earlier in the same text.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. Adds `removed` (the
    maximal removed spans), `n_words` and `kept_text` (the remaining words joined by spaces). Windows are matched
    against the original input. Nothing is removed from null, empty or shorter texts. Duplicate rows get the same
    result, since neither precedes the other. `block_anchors` sets the work per task and does not affect the result.
    """
    if window < cover.period:
        raise ValueError(
            f"a window of {window} words is shorter than the cover's period"
        )
    anchors_df = docs.select(*key_columns(), text_bytes()).mapInArrow(
        lambda batches: _generate_anchor_rows(batches, window, cover),
        "_id bigint, _content bigint, anchor bigint, position int",
    )
    first_window = greatest(col("position") - (cover.period - 1), lit(0))
    routes = passages.route_passages(
        anchors_df.withColumn("hits", lit(1)),
        first_window,
        col("position") + 1,
        block_anchors,
    )

    def slice_passage(words: Column, span: Column) -> Column:
        return phrase(
            words, span["start"], span["end"] - span["start"] + window - 1
        ).cast("binary")

    blocks = passages.extract_passages(
        docs, routes, find_matches(text_or_empty()), slice_passage
    )
    duplicates_df, unresolved_df = passages.find_duplicate_windows(
        blocks, window, word_hashes, lambda block: _mark_duplicate_windows(block, cover)
    )

    location = struct(*DOC_KEY, "start")
    earliest_df = unresolved_df.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min(location).alias("earliest"), count("*").alias("blocks")
    )
    cross_block_df = skew_join(
        unresolved_df, earliest_df.filter("blocks > 1"), FINGERPRINT_COLUMNS
    ).filter(location > col("earliest"))
    with_spans_df = passages.with_removed_spans(
        docs,
        duplicates_df.unionByName(cross_block_df.select(*duplicates_df.columns)),
        window,
    )
    return with_struct_fields(
        with_spans_df,
        bind(find_matches(text_or_empty()), _build_kept_text),
        ["n_words", "kept_text"],
    )


def _build_kept_text(words: Column) -> Column:
    gaps = gaps_between(col("removed"), size(words))
    kept_words = flatten(
        transform(
            gaps,
            lambda gap: F.slice(words, gap["start"] + 1, gap["end"] - gap["start"]),
        )
    )
    return struct(
        size(words).cast("bigint").alias("n_words"),
        array_join(kept_words, " ").alias("kept_text"),
    )


def _generate_anchor_rows(
    batches: Iterable[pa.RecordBatch], window: int, cover: DifferenceCover
) -> Iterator[pa.RecordBatch]:
    anchor_length = cover.anchor_words(window)
    for batch in batches:
        for chunk_start, texts in iter_chunks(batch.column(2), LARGE_BLOCK_SIZE):
            words, lengths = word_hashes(texts)
            counts = np.where(lengths >= window, lengths - anchor_length + 1, 0)
            doc_indices, positions = np.repeat(
                np.arange(len(texts)), counts
            ), concat_ranges(np.zeros_like(counts), counts)
            in_cover = cover.holds(positions)
            doc_indices, positions = doc_indices[in_cover], positions[in_cover]
            anchors = window_hashes(words, anchor_length)[
                offsets(lengths)[doc_indices] + positions
            ].view(np.int64)
            keys = [
                batch.column(name).take(chunk_start + doc_indices) for name in DOC_KEY
            ]
            yield pa.record_batch(
                [*keys, anchors, positions.astype(np.int32)],
                [*DOC_KEY, "anchor", "position"],
            )


def _mark_duplicate_windows(
    block: PassageBlock, cover: DifferenceCover
) -> tuple[np.ndarray, np.ndarray]:
    """Mark windows with an earlier occurrence in the block as duplicates, and the rest as representatives.

    Each anchor is extended only against its first occurrence, so the cost is linear in the number of anchors.
    A window that differs from the first occurrence can still equal another such window; these are resolved by sorting.
    """
    words = block.units
    locations = block.places()
    is_window = block.starts_window
    hashes = window_hashes(words, cover.anchor_words(block.window))
    anchors = np.flatnonzero(cover.holds(block.position[: len(hashes)]))
    repeat_indices, first_indices = _pair_with_first_occurrence(
        anchors, [hashes[anchors]], locations
    )
    left_lengths = _match_lengths(
        words, repeat_indices - 1, first_indices - 1, -1, cover.period - 1
    )
    right_lengths = _match_lengths(
        words, repeat_indices, first_indices, 1, block.window
    )

    is_duplicate, is_candidate = np.zeros((2, len(words)), bool)
    for shift in range(cover.period):
        starts = np.maximum(repeat_indices - shift, -1)
        first_starts = np.maximum(first_indices - shift, -1)
        is_equal = (
            (shift <= left_lengths)
            & (block.window - shift <= right_lengths)
            & is_window[starts]
            & is_window[first_starts]
        )
        is_duplicate[
            starts[is_equal & (locations[first_starts] < locations[starts])]
        ] = True
        is_candidate[starts] = True

    unresolved = np.flatnonzero(is_candidate & is_window & ~is_duplicate)
    repeat_indices, first_indices = _pair_with_first_occurrence(
        unresolved, [half[unresolved] for half in block.fingerprints()], locations
    )
    is_duplicate[
        repeat_indices[locations[first_indices] < locations[repeat_indices]]
    ] = True
    return is_duplicate, is_window & ~is_duplicate


def _pair_with_first_occurrence(
    indices: np.ndarray, keys: list[np.ndarray], locations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each key's later occurrences, paired with the index of its first occurrence."""
    order = np.lexsort([locations[indices], *keys])
    indices = indices[order]
    is_group_start = changes(*[key[order] for key in keys])
    return (
        indices[~is_group_start],
        indices[group_start_indices(is_group_start)][~is_group_start],
    )


def _match_lengths(
    words: np.ndarray,
    starts_a: np.ndarray,
    starts_b: np.ndarray,
    direction: int,
    max_length: int,
) -> np.ndarray:
    """Count consecutive matching words from each pair of start indices in `direction`, up to `max_length`."""
    lengths = np.zeros(len(starts_a), np.int32)
    is_match = np.ones(len(starts_a), bool)
    for offset in range(0, max_length * direction, direction):
        is_match &= words.take(starts_a + offset, mode="clip") == words.take(
            starts_b + offset, mode="clip"
        )
        lengths += is_match
    return lengths
