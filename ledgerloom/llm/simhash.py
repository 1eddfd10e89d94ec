"""SimHash near-duplicate detection using an inverted index over fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. The index maps each
(position, byte) to a posting list of fingerprints. Only pairs that share at least 8 - d posting lists
become candidates, so few need an exact distance check.

A corpus-wide posting list would hold 1/256 of the corpus, so the index is sharded. At least half of the
guaranteed matching bytes fall in one half of the fingerprint, and each such byte combination is a shard key.
Oversized shards are split on their remaining bits, such that every near-duplicate pair still shares at
least one shard. Each shard emits a spanning forest of its edges rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    nullif,
)

from ledgerloom.llm.documents import (
    DOC_KEY,
    MAX_DOC_ID,
    join_annotations,
    key_columns,
    with_doc_key,
    positional_aliases,
    step,
    text_bytes,
)
from ledgerloom.llm.kernels import changes, group_start_indices, offsets, concat_ranges
from ledgerloom.operators.graphs.merging import connected_components
from ledgerloom.operators.keyed import (
    skew_join,
    deduplicate_by_key,
    union_by_name,
    with_group_totals,
)

SEED = 42
_SHARD_KEY = ["mask", "shared"]
# Shards are indexed in batches of roughly this many potential pairs.
_PAIR_BATCH_SIZE = 2**17


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 256,
) -> DataFrame:
    """Add `fingerprint` and `component_id`, the minimum id reachable via edges of Hamming distance <= `max_distance`.

    Texts with no words, including nulls, get fingerprint 0 and are matched like any other. Duplicate rows
    share a group. A group with only null ids has a null `component_id`. `shard_size` limits the number of
    fingerprints per shard and does not affect the result.
    """
    members_df = _assign_groups(docs, shingle_words, max_distance, shard_size)
    components_df = with_group_totals(
        members_df, ["group"], component_id=nullif(F.min("_id"), lit(MAX_DOC_ID))
    )
    return join_annotations(
        docs, components_df.select(*DOC_KEY, "fingerprint", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 256,
) -> DataFrame:
    """Keep the row with the minimum id in each `near_duplicate_groups` group, dropping any duplicates of that row."""
    members_df = _assign_groups(docs, shingle_words, max_distance, shard_size)
    representatives_df = step(
        deduplicate_by_key(members_df.select("group", *DOC_KEY), ["group"]).select(
            *DOC_KEY
        )
    )
    return (
        with_doc_key(docs)
        .join(representatives_df, DOC_KEY, "left_semi")
        .dropDuplicates(DOC_KEY)
        .select(*positional_aliases(docs))
        .toDF(*docs.columns)
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of UTF-8 text, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Only A-Z are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts.
    A text with fewer than `shingle_words` words is treated as a single shingle.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_simhash(value.as_py(), shingle_words) for value in texts),
            pa.int64(),
        )

    return simhash(text)


def link_near_duplicates(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges (`group`, `node`) over distinct fingerprints, with the same connectivity as all pairs within `max_distance`."""
    if not 0 <= max_distance < 8 or shard_size < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 7, and shard_size at least 2 ** max_distance"
        )
    pending_df = fingerprints.select(
        "fingerprint", explode(_mask_array(_initial_masks(max_distance))).alias("mask")
    )
    final_shard_dfs = []
    # The loop terminates because each split adds bits to the mask and the fingerprints are distinct.
    while True:
        sharded_df = pending_df.withColumn(
            "shared", col("fingerprint").bitwiseAND(col("mask"))
        )
        sizes_df = (
            sharded_df.groupBy(*_SHARD_KEY)
            .agg(count("*").alias("size"))
            .filter("size > 1")
        )
        sharded_df = step(skew_join(sharded_df, sizes_df, _SHARD_KEY))
        final_shard_dfs.append(sharded_df.filter(col("size") <= shard_size))
        oversized_df = sharded_df.filter(col("size") > shard_size)
        # Safe to collect: the possible masks depend only on the parameters (at most a few hundred at the default distance).
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if not masks:
            break
        splits = [
            (mask, _to_int64(refined_mask))
            for mask in masks
            for refined_mask in _refine_mask(mask, max_distance)
        ]
        splits = fingerprints.sparkSession.createDataFrame(
            pa.table(list(zip(*splits)), ["mask", "finer"])
        )
        pending_df = (
            oversized_df.join(splits, "mask")
            .selectExpr("fingerprint", "finer as mask")
            .distinct()
        )
    shards_df = (
        union_by_name(final_shard_dfs)
        .groupBy(*_SHARD_KEY)
        .agg(collect_set("fingerprint").alias("members"))
        .select("members")
    )
    return shards_df.mapInArrow(
        lambda batches: _link_shards(batches, max_distance), "group bigint, node bigint"
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return the key, fingerprint and `group` of each distinct document."""
    fingerprints_df = docs.select(
        *key_columns(), fingerprint(text_bytes(), shingle_words).alias("fingerprint")
    )
    fingerprints_df = step(fingerprints_df.distinct())
    edges_df = link_near_duplicates(
        step(fingerprints_df.select("fingerprint").distinct()), max_distance, shard_size
    )
    labels_df = connected_components(edges_df.distinct()).withColumnRenamed(
        "node", "fingerprint"
    )
    labelled_df = fingerprints_df.join(labels_df, "fingerprint", "left")
    return step(
        labelled_df.select(
            *DOC_KEY, "fingerprint", coalesce("label", "fingerprint").alias("group")
        )
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def _initial_masks(max_distance: int) -> list[int]:
    bytes_per_mask = -(-(8 - max_distance) // 2)
    byte_combinations = [
        positions
        for half in (range(4), range(4, 8))
        for positions in combinations(half, bytes_per_mask)
    ]
    return [
        sum(0xFF << 8 * position for position in positions)
        for positions in byte_combinations
    ]


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Extend `mask` with each of `max_distance + 1` disjoint sets of unmasked bits, so near-duplicates match on at least one."""
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [
        mask | sum(unmasked_bits[band :: max_distance + 1])
        for band in range(max_distance + 1)
    ]


def _to_int64(mask: int) -> int:
    return (mask + 2**63) % 2**64 - 2**63


def _mask_array(masks: list[int]) -> Column:
    return array(*[lit(_to_int64(mask)).cast("bigint") for mask in masks])


def _link_shards(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards = batch.column("members")
        sizes = shards.value_lengths().to_numpy().astype(np.int64)
        chunk_starts = np.flatnonzero(
            changes(offsets(sizes * sizes // 2)[:-1] // _PAIR_BATCH_SIZE)
        )
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(sizes)]):
            fingerprints = shards[start:end].flatten().to_numpy().view(np.uint64)
            shard_ids = np.repeat(np.arange(end - start), sizes[start:end])
            left, right = _find_candidate_pairs(
                8 - max_distance, fingerprints, shard_ids
            )
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            nodes, roots = _find_component_roots(
                left[is_match], right[is_match], len(fingerprints)
            )
            yield pa.record_batch(
                [
                    fingerprints[roots].view(np.int64),
                    fingerprints[nodes].view(np.int64),
                ],
                ["group", "node"],
            )


def _find_candidate_pairs(
    min_shared_bytes: int, fingerprints: np.ndarray, shard_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs within each shard that share at least `min_shared_bytes` (position, byte) posting lists."""
    posting_keys = (
        shard_ids[:, None] << 11
        | np.arange(8) << 8
        | fingerprints.view(np.uint8).reshape(-1, 8)
    ).ravel()
    order = np.argsort(posting_keys, kind="stable")
    postings = order // 8
    list_starts = group_start_indices(changes(posting_keys[order]))
    n_preceding = np.arange(len(order)) - list_starts
    pairs, counts = np.unique(
        postings[concat_ranges(list_starts, n_preceding)] << 32
        | np.repeat(postings, n_preceding),
        return_counts=True,
    )
    return np.divmod(pairs[counts >= min_shared_bytes], 2**32)


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes that have an edge and, for each, the minimum node in its connected component."""
    root = np.arange(n_nodes)
    while (is_unmerged := root[src] != root[dst]).any():
        src_roots = root[src[is_unmerged]]
        dst_roots = root[dst[is_unmerged]]
        np.minimum.at(
            root, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (root[root] != root).any():
            root = root[root]
    nodes = np.union1d(src, dst)
    return nodes, root[nodes]
