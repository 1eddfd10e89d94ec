"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest
import xxhash

from ledgerloom.llm.queries import near_duplicates
from ledgerloom.llm.simhash import link_near_duplicates, drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    words,
    write_corpus,
)
from tests.support import assert_rows_equal, create_df


def simhash(text):
    tokens = (text or "").encode().lower().split()
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_report(rows):
    fingerprints = [simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints))
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids = [
            other_id
            for (other_id, _), other in zip(rows, fingerprints)
            if other in components[fingerprint] and other_id is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(ids, default=None)


@pytest.mark.parametrize(("distance", "shard_size"), [(3, 256), (3, 8), (5, 64)])
def test_connected_components_match_brute_force(spark, distance, shard_size):
    rng = random.Random(distance)
    fingerprints = {0, 7, 2**63, 2**64 - 1}
    for bits in (range(64), range(64), range(0, 64, 4), range(40, 64)):
        fingerprint = rng.getrandbits(64)
        for _ in range(200):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(bits, rng.randint(distance - 1, distance + 1))
            )
            fingerprints.add(fingerprint)
    signed = [value - 2**64 * (value >> 63) for value in fingerprints]
    edges = link_near_duplicates(
        create_df(spark, "fingerprint bigint", zip(signed)), distance, shard_size
    ).collect()
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_near_duplicate_pairs(signed, distance)
    )


def test_handles_edge_case_rows_and_near_duplicates(spark, tmp_path):
    base_words = words(1, 900)
    edited_texts = [
        " ".join([*base_words[:i], "changed", *base_words[i + 1 :]])
        for i in range(0, 900, 30)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *edited_texts,
                "two WORDS",
                "a b c d",
                generate_text(2, 20_000),
            ],
            5,
        )
    )
    rows += [
        (None, "one"),
        (None, "only under a null id"),
        (8, "one"),
        (8, "another text"),
    ]
    assert_rows_equal(
        near_duplicates(spark, write_corpus(tmp_path, rows)), expected_report(rows)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, "Same text"),
        *[(2, "same  text")] * 2,
        (None, "same text"),
        (5, None),
        (6, ""),
        (7, "other"),
    ]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, rows)),
        [(2, "same  text"), (5, None), (7, "other")],
    )


def test_report_on_sample_data(spark, samples):
    rows = read_rows(samples / "sf0.001", "documents", "doc_id", "text")
    assert_rows_equal(
        near_duplicates(spark, samples / "sf0.001"), expected_report(rows)
    )
