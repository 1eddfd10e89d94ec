"""Training sequence packing using non-negative least squares (NNLS) on a length histogram (Krell et al., 2021).

A packing strategy is a combination of piece lengths that fills the context window exactly. NNLS fits each
strategy's repeat count to the histogram; the counts are rounded and the remaining pieces are packed greedily.
Only NNLS uses lengths rounded up into a few hundred buckets; the greedy step uses exact lengths. The sizes of
the histogram and plan depend only on the window. Spark counts the pieces and assigns them to their slots.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.documents import step
from ledgerloom.llm.tokens import TOKEN_ID_DTYPE
from ledgerloom.operators.ordered import row_number, with_running_aggregates

# Maximum number of length buckets, which bounds the size of the least-squares problem.
MAX_SIZES = 256

PackingStrategy = tuple[int, ...]


def pack_pieces(pieces: DataFrame, window: int = 2048, depth: int = 3) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within that sequence.

    Every row, including duplicates, is assigned exactly once and never split. A sequence's pieces are contiguous
    from offset 0. NNLS strategies have up to `depth` pieces. Pieces of equal length are assigned to slots in
    order of a hash of their `doc_id` and `start`, which also randomises the document order.

    Raises ValueError if any `length` is null or outside the range 1 to `window`.
    """
    pieces = pieces.drop("sequence_id", "offset")
    sort_hash = xxhash64("doc_id", "start", "length")
    row_id = monotonically_increasing_id()
    indexed = step(
        pieces.select(
            struct("*").alias("piece"), sort_hash.alias("draw"), row_id.alias("number")
        )
    )
    length = col("piece.length")
    piece_lengths = indexed.select(
        "draw", "number", when(length.between(1, window), length).alias("length")
    )

    counts = dict(piece_lengths.groupBy("length").count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {window}")
    histogram = np.array([counts.get(length, 0) for length in range(window + 1)])
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, depth))
    )

    ranked = with_running_aggregates(
        piece_lengths, ["length"], ["draw", "number"], rank=row_number()
    )
    candidates = ranked.join(broadcast(slots), "length").withColumn(
        "nth", expr("rank - taken - 1")
    )
    assignments = candidates.filter("nth >= 0 and nth < repeats * times").selectExpr(
        "number",
        "first_sequence + nth div times as sequence_id",
        "first_offset + nth % times * length as offset",
    )
    return indexed.join(assignments, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with its piece `offsets`, `n_tokens` and binary-encoded token `ids`.

    Sequences are padded to `window`, except those with a power-of-two length, which can be batched as is.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("members"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate("members", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    padded = rpad(
        ids,
        window * TOKEN_ID_DTYPE.itemsize,
        lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes()),
    )
    ids = when(bit_count("n_tokens") == 1, ids).otherwise(padded)
    return sequences.select(
        "sequence_id",
        col("members.offset").alias("offsets"),
        "n_tokens",
        ids.alias("ids"),
    )


def plan_sequences(
    histogram: np.ndarray, depth: int, max_sizes: int = MAX_SIZES
) -> Counter[PackingStrategy]:
    """Return the sequence count per packing strategy, using exactly `histogram[length]` pieces of each length.

    The histogram's last index is the window size.
    """
    window = len(histogram) - 1
    bucket_width = next(
        width
        for width in range(-(-window // max_sizes), window + 1)
        if window % width == 0
    )
    n_buckets = window // bucket_width
    strategies = list(_enumerate_strategies(n_buckets, n_buckets, depth))
    packing_matrix = np.array(
        [np.bincount(strategy, minlength=n_buckets + 1)[1:] for strategy in strategies],
        float,
    )
    repeats = nonnegative_least_squares(
        packing_matrix.T,
        histogram[1:].reshape(n_buckets, bucket_width).sum(axis=1, dtype=float),
    )

    plan: Counter[PackingStrategy] = Counter()
    remaining = histogram.tolist()
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        n_pending = round(repeats[index])
        # NNLS can allocate more pieces than exist, and those extra slots would only hold padding.
        while n_pending and (
            lengths := _select_longest_remaining(
                strategies[index], bucket_width, remaining
            )
        ):
            required = Counter(lengths)
            count = min(
                n_pending,
                *(
                    remaining[length] // per_sequence
                    for length, per_sequence in required.items()
                ),
            )
            plan[lengths] += count
            n_pending -= count
            for length, per_sequence in required.items():
                remaining[length] -= count * per_sequence
    return _best_fit_decreasing(plan, remaining)


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimises ||matrix @ x - target||, using the Lawson-Hanson active-set method.

    The solution has at most as many positive entries as the matrix has rows, so rounding adds little error.
    """
    support, coeffs = np.empty(0, int), np.empty(0)
    residual = target
    tolerance = 1e-9 * max(np.abs(target).max(), 1)
    while (neg_gradient := matrix.T @ residual).max() > tolerance:
        support = np.append(support, neg_gradient.argmax())
        coeffs = np.append(coeffs, 0.0)
        while True:
            columns = matrix[:, support]
            unconstrained = np.linalg.solve(columns.T @ columns, columns.T @ target)
            if (unconstrained > 0).all():
                break
            # Step towards the unconstrained solution until a coefficient reaches zero, then drop it.
            step_sizes = np.where(
                unconstrained <= 0,
                coeffs / (coeffs + np.abs(unconstrained) + np.finfo(float).tiny),
                np.inf,
            )
            coeffs = np.delete(
                coeffs + step_sizes.min() * (unconstrained - coeffs),
                step_sizes.argmin(),
            ).clip(min=0)
            support = np.delete(support, step_sizes.argmin())
        coeffs = unconstrained
        prev_residual = residual
        residual = target - columns @ unconstrained
        if residual @ residual >= prev_residual @ prev_residual:
            break
    solution = np.zeros(matrix.shape[1])
    solution[support] = coeffs
    return solution


def _enumerate_strategies(
    total: int, max_size: int, depth: int
) -> Iterator[PackingStrategy]:
    """Yield the integer partitions of `total` into at most `depth` descending parts, each at most `max_size`."""
    if total == 0:
        yield ()
    elif depth:
        for size in range(min(total, max_size), -(-total // depth) - 1, -1):
            yield from (
                (size, *rest)
                for rest in _enumerate_strategies(total - size, size, depth - 1)
            )


def _select_longest_remaining(
    buckets: PackingStrategy, bucket_width: int, remaining: list[int]
) -> PackingStrategy:
    """Return the longest remaining piece length for each bucket, or an empty tuple if any bucket is exhausted."""
    selected: PackingStrategy = ()
    for bucket in buckets:
        lengths = range(bucket * bucket_width, (bucket - 1) * bucket_width, -1)
        if not (
            longest := next(
                (
                    length
                    for length in lengths
                    if remaining[length] > selected.count(length)
                ),
                0,
            )
        ):
            return ()
        selected += (longest,)
    return selected


def _best_fit_decreasing(
    plan: Counter[PackingStrategy], histogram: list[int]
) -> Counter[PackingStrategy]:
    """Add pieces to a plan using best-fit-decreasing bin packing. Identical sequences are filled in bulk."""
    window = len(histogram) - 1
    bins = sorted(
        (window - sum(strategy), strategy, count) for strategy, count in plan.items()
    )
    for length in range(window, 0, -1):
        remaining = histogram[length]
        while remaining:
            index = bisect_left(bins, (length,))
            free_space, strategy, count = (
                bins.pop(index) if index < len(bins) else (window, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    strategy + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if strategy and n_filled < count:
                insort(bins, (free_space, strategy, count - n_filled))
            remaining -= n_filled * per_sequence
    final_plan: Counter[PackingStrategy] = Counter()
    for _, strategy, count in bins:
        final_plan[strategy] += count
    return final_plan


def _build_slot_table(plan: Counter[PackingStrategy]) -> pa.Table:
    """Build the slot lookup table, with one row per strategy and distinct piece length.

    Each row skips the first `taken` pieces of its length, then assigns `times` pieces to each of `repeats` sequences.
    """
    rows = []
    assigned = Counter()
    next_sequence_id = 0
    for strategy, repeats in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(strategy).items():
            rows.append(
                (
                    length,
                    assigned[length],
                    repeats,
                    per_sequence,
                    next_sequence_id,
                    offset,
                )
            )
            assigned[length] += repeats * per_sequence
            offset += length * per_sequence
        next_sequence_id += repeats
    column_names = [
        "length",
        "taken",
        "repeats",
        "times",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
