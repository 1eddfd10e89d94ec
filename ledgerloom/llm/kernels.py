"""NumPy building blocks for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def chunk_bounds(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """The first index and the number of consecutive whole texts that hold about `size` bytes together."""
    lengths = pc.binary_length(texts).to_numpy()
    _, firsts, counts = np.unique(
        offsets(lengths)[:-1] // size, return_index=True, return_counts=True
    )
    return zip(firsts.tolist(), counts.tolist())


def iter_chunks(texts: pa.Array, size: int) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in portions of about `size` bytes, each with the index of its first."""
    for first, count in chunk_bounds(texts, size):
        yield first, texts.slice(first, count).to_pylist()


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several concatenated sequences starts, followed by their total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, concatenated."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first does."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def group_start_indices(opens: np.ndarray) -> np.ndarray:
    """For each row, the index of the latest one that `opens` a group."""
    return np.flatnonzero(opens)[np.cumsum(opens) - 1]


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word between ASCII white space, and the number of words in each text."""
    hashed = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in texts
    ]
    return np.concatenate(hashed), np.array([len(words) for words in hashed])


def window_hashes(units: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of the `width` units from each position, as far as there are so many.

    Two windows are hashed into one of twice the width, so the passes are logarithmic in the width.
    """
    hashes, reached = units.astype(np.uint64), 1
    while reached < width:
        shift = min(reached, width - reached)
        multiplier = np.uint64(xxhash.xxh64_intdigest(reached.to_bytes(8), seed) | 1)
        wider = hashes[:-shift] * multiplier
        wider += hashes[shift:]
        wider ^= wider >> np.uint64(32)
        hashes, reached = wider, reached + shift
    return hashes
