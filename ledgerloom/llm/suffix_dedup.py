"""Remove every occurrence of long repeated byte strings using the Burrows-Wheeler transform (BWT).

The corpus is too large to index on one machine, so minimizers route potentially matching passages to the
same block (see `passages`). Each block's suffixes are sorted, and breadth-first backward extension on the BWT
computes the longest common prefix (LCP) of adjacent suffixes, shortest first, up to the minimum length
(Beller, Gog, Ohlebusch and Schnattinger, 2013). Adjacent suffixes whose LCP reaches that length are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, substring, transform, when

from ledgerloom.llm import passages
from ledgerloom.llm.documents import DOC_KEY, key_columns, step, text_bytes
from ledgerloom.llm.expressions import gaps_between
from ledgerloom.llm.kernels import (
    changes,
    offsets,
    iter_chunks,
    concat_ranges,
    window_hashes,
)
from ledgerloom.llm.passages import (
    FINGERPRINT_COLUMNS,
    LARGE_BLOCK_SIZE,
    PASSAGE_WINDOWS,
    PassageBlock,
)
from ledgerloom.operators.keyed import skew_join

# Compute minimizers for this many windows at a time so that the arrays fit in the CPU cache.
_CHUNK_SIZE = 2**16
_POSITION_MASK = np.uint64(2**17 - 1)


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, block_bytes: int = LARGE_BLOCK_SIZE
) -> DataFrame:
    """Remove each substring of `min_length` bytes that occurs more than once, within or across documents.

    Adds `removed` (the maximal removed spans) and `kept` (the remaining bytes, which may split a character).
    All occurrences are removed, including the first. Matches may overlap but never cross document boundaries.
    Nothing is removed from null, empty or shorter texts. Duplicate rows are separate occurrences, so both are emptied.
    `block_bytes` is the target amount of text per index and does not affect the result.
    """
    if (
        not 2 <= min_length <= PASSAGE_WINDOWS
        or not 0 < block_bytes <= LARGE_BLOCK_SIZE
    ):
        raise ValueError(
            f"min_length must be 2 to {PASSAGE_WINDOWS}, and block_bytes at most {LARGE_BLOCK_SIZE}"
        )
    anchors_df = docs.select(*key_columns(), text_bytes()).mapInArrow(
        lambda batches: _generate_anchor_rows(batches, min_length),
        "_id bigint, _content bigint, anchor bigint, hits bigint, start int, end int",
    )
    # Each minimizer hit covers at most about min_length / 2 windows.
    block_anchors = max(1, block_bytes // (min_length + min_length // 2))
    routes = passages.route_passages(
        step(anchors_df), col("start"), col("end"), block_anchors
    )
    blocks = passages.extract_passages(
        docs,
        routes,
        text_bytes(),
        lambda data, span: _slice_bytes(data, span, min_length - 1),
    )
    duplicates_df, unresolved_df = passages.find_duplicate_windows(
        blocks, min_length, _concatenate, _mark_duplicate_windows
    )

    cross_block_df = (
        unresolved_df.groupBy(*FINGERPRINT_COLUMNS).count().filter("count > 1")
    )
    duplicates_df = duplicates_df.unionByName(
        skew_join(unresolved_df, cross_block_df, FINGERPRINT_COLUMNS, "left_semi")
    )
    gaps = gaps_between(col("removed"), F.length(text_bytes()))
    kept_text = array_join(
        transform(gaps, lambda gap: _slice_bytes(col("kept"), gap).cast("string")), ""
    )
    with_spans_df = passages.with_removed_spans(
        docs, duplicates_df, min_length
    ).withColumn("kept", text_bytes())
    return with_spans_df.withColumn(
        "kept",
        when(F.size("removed") > 0, kept_text.cast("binary")).otherwise(col("kept")),
    )


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a cyclic byte string under 2 MiB, sorted by at least the first `depth` bytes.

    Each pass packs the ranks of consecutive substrings and the suffix position into a single sort key.
    """
    size = len(data)
    position_bits = size.bit_length()
    if 3 * position_bits > 64:
        raise ValueError(f"{size} bytes are too many for one index")
    positions = np.arange(size, dtype=np.uint64)
    rank = data.astype(np.uint64)
    rank_bits = 8
    sorted_depth = 1
    while True:
        ranks_per_key = min(
            (64 - position_bits) // rank_bits, -(-depth // sorted_depth)
        )
        keys = rank
        for i in range(1, ranks_per_key):
            keys = keys << np.uint64(rank_bits) | np.roll(rank, -i * sorted_depth)
        keys = np.sort(keys << np.uint64(position_bits) | positions)
        suffix_array = (keys & np.uint64(2**position_bits - 1)).view(np.int64)
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth:
            return suffix_array
        sorted_ranks = np.cumsum(changes(keys >> np.uint64(position_bits)))
        rank[suffix_array], rank_bits = sorted_ranks, int(sorted_ranks[-1]).bit_length()


def common_prefix_lengths(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Compute the LCP of each sorted rotation with its predecessor, capped at `max_length`, using only the BWT.

    The frontier holds row intervals for prefixes of the current length. Extending a prefix backwards by
    each symbol in its interval gives the intervals for the next length. An interval that ends where no
    shorter prefix's interval did sets the LCP value there, and only those intervals are extended further.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    is_first = changes(bwt[symbol_order])
    lf_mapping, prev_occurrence, next_occurrence = (
        np.empty(size, np.int32) for _ in range(3)
    )
    lf_mapping[symbol_order] = np.arange(size, dtype=np.int32)
    prev_occurrence[symbol_order] = np.where(is_first, -1, np.roll(symbol_order, 1))
    next_occurrence[symbol_order] = np.where(
        np.roll(is_first, -1), size, np.roll(symbol_order, -1)
    )

    lcp = np.full(size + 1, max_length, np.int16)
    lcp[[0, size]] = 0
    low = np.array([0], np.int32)
    high = np.array([size], np.int32)
    for length in range(max_length):
        widths = high - low
        rows = concat_ranges(low, widths)
        # A symbol's first and last rows in an interval bound its extension. Intervals for equal-length prefixes are disjoint.
        low = np.sort(lf_mapping[rows[prev_occurrence[rows] < np.repeat(low, widths)]])
        high = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(high, widths)]])
            + 1
        )
        is_new = lcp[high] == max_length
        low, high = low[is_new], high[is_new]
        if not len(low):
            break
        lcp[high] = length
    return lcp[:size]


def _mark_duplicate_windows(block: PassageBlock) -> tuple[np.ndarray, np.ndarray]:
    suffix_array = build_suffix_array(block.units, block.window)
    interval_ids = np.cumsum(
        common_prefix_lengths(block.units[suffix_array - 1], block.window)
        < block.window
    )
    # Rotations that cross into the next passage are also indexed, but do not count as occurrences.
    is_window = block.starts_window[suffix_array]
    suffix_array = suffix_array[is_window]
    is_group_start = changes(interval_ids[is_window])
    is_duplicate, is_representative = np.zeros((2, len(block.units)), bool)
    is_duplicate[suffix_array] = ~(is_group_start & np.roll(is_group_start, -1))
    is_representative[suffix_array[is_group_start]] = True
    return is_duplicate, is_representative


def _concatenate(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.array(
        [len(text) for text in texts]
    )


def _slice_bytes(data: Column, span: Column, extra_bytes: int = 0) -> Column:
    return substring(data, span["start"] + 1, span["end"] - span["start"] + extra_bytes)


def _generate_anchor_rows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows with the same minimizer; `hits` counts the minimizer's occurrences in the run."""
    for batch in batches:
        for chunk_start, texts in iter_chunks(batch.column(2), LARGE_BLOCK_SIZE):
            data, lengths = _concatenate(texts)
            doc_offsets = offsets(lengths)
            runs = [
                _find_minimizer_runs(data, doc_offsets, offset, window)
                for offset in range(0, len(data) - window + 1, _CHUNK_SIZE)
            ]
            if runs:
                doc_indices, anchors, hits, starts, ends = map(
                    np.concatenate, zip(*runs)
                )
                keys = [
                    batch.column(name).take(chunk_start + doc_indices)
                    for name in DOC_KEY
                ]
                columns = [
                    *keys,
                    anchors.view(np.int64),
                    hits,
                    starts.astype(np.int32),
                    ends.astype(np.int32),
                ]
                yield pa.record_batch(
                    columns, [*DOC_KEY, "anchor", "hits", "start", "end"]
                )


def _find_minimizer_runs(
    data: np.ndarray, doc_offsets: np.ndarray, offset: int, window: int
) -> tuple[np.ndarray, ...]:
    """Find minimizer runs in the chunk of windows starting at `offset`. `doc_offsets` gives the text boundaries in `data`."""
    hashes, minimizer_positions = _compute_minimizers(
        data[offset : offset + _CHUNK_SIZE + window - 1], window
    )
    is_start = changes(minimizer_positions)
    boundaries = np.concatenate((doc_offsets, doc_offsets - window + 1)) - offset
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
    starts = np.flatnonzero(is_start)
    anchors = hashes[minimizer_positions[starts]]
    ends = np.append(starts[1:], len(is_start))
    doc_indices = np.searchsorted(doc_offsets, offset + starts, "right") - 1
    in_bounds = offset + starts + window <= doc_offsets[doc_indices + 1]
    doc_indices = doc_indices[in_bounds]
    anchors = anchors[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    # Merge consecutive runs with the same minimizer, which are common in periodic text.
    run_starts = np.flatnonzero(changes(doc_indices, anchors))
    hits = np.diff(run_starts, append=len(doc_indices))
    shift = offset - doc_offsets[doc_indices[run_starts]]
    return (
        doc_indices[run_starts],
        anchors[run_starts],
        hits,
        starts[run_starts] + shift,
        ends[run_starts + hits - 1] + shift,
    )


def _compute_minimizers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every half window and the position of the leftmost minimum hash in each full window."""
    n_candidates = window // 2 + 1
    hashes = window_hashes(data, window - n_candidates + 1)
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    while n_covered < n_candidates:
        shift = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        n_covered = n_covered + shift
    return hashes, (minima & _POSITION_MASK).view(np.int64)
