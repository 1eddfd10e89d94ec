"""Tests for byte-level suffix array deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm.queries import repeated_bytes
from ledgerloom.llm.suffix_dedup import (
    common_prefix_lengths,
    remove_repeated_bytes,
    build_suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_overlapping_texts,
    generate_text,
    read_rows,
    sha256,
    positions_to_spans,
)
from tests.support import assert_rows_equal


def brute_force_dedup(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        is_duplicate = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if counts[text[i : i + min_length]] > 1:
                is_duplicate[i : i + min_length] = True
        yield doc_id, positions_to_spans(
            np.flatnonzero(is_duplicate).tolist()
        ), np.frombuffer(text, np.uint8)[~is_duplicate].tobytes()


def assert_matches_brute_force(spark, rows, min_length, **options):
    result_df = remove_repeated_bytes(documents(spark, rows), min_length, **options)
    assert_rows_equal(
        result_df.select("doc_id", "removed", "kept"),
        brute_force_dedup(rows, min_length),
    )


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=90), st.integers(1, 40)
)
def test_lcp_array_matches_brute_force(symbols, limit):
    data = np.array(symbols, np.uint8)
    suffix_array = build_suffix_array(data, limit)
    prefixes = [
        (bytes(symbols) * (limit + 1))[start : start + limit] for start in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert common_prefix_lengths(data[suffix_array - 1], limit).tolist() == expected


def test_removes_all_occurrences_of_repeated_substrings(spark):
    rows = [
        (1, "xabcdey"),
        (2, "abcdz"),
        (3, "ab"),
        (4, "cd"),
        (5, "ooooo"),
        (6, "uuuu"),
        (7, "bcdé"),
        (8, "bcdè"),
    ]
    result_df = remove_repeated_bytes(documents(spark, rows), 4).select(
        "doc_id", "kept"
    )
    expected = [b"xey", b"z", b"ab", b"cd", b"", b"uuuu", b"\xa9", b"\xa8"]
    assert_rows_equal(result_df, enumerate(expected, 1))


@pytest.mark.parametrize("block_bytes", [2**20, 600])
def test_deduplicates_overlaps_of_varying_length(spark, as_on_a_cluster, block_bytes):
    rows = list(
        enumerate(
            [
                *generate_overlapping_texts(1, 40, 70),
                *EDGE_CASE_TEXTS,
                "ab" * 101,
                "cd" * 100,
                "z" * 201,
            ]
        )
    )
    duplicate_text = generate_text(5, 80)
    rows += [
        (None, rows[3][1]),
        (7, generate_text(6, 90)),
        (900, duplicate_text),
        (900, duplicate_text),
    ]
    assert_matches_brute_force(spark, rows, 200, block_bytes=block_bytes)


def test_handles_long_texts_and_skewed_groups(spark):
    long_text = generate_text(1, 60_000)
    shared = generate_text(2, 250)
    edited_texts = [
        f"{generate_text(n, 9)} {shared[: 2 * n]}#{shared[2 * n :]}" for n in range(600)
    ]
    rows = list(
        enumerate(
            [
                long_text,
                long_text[1000:150_000] + "!" + long_text[150_000:],
                "a" * 150_000,
                *edited_texts,
                *[shared] * 900,
            ]
        )
    )
    assert_matches_brute_force(spark, rows, 200)


def test_report_on_sample_data(spark, samples):
    rows = read_rows(samples / "sf0.001", "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes),
        )
        for (_, text), (doc_id, spans, deduped_bytes) in zip(
            rows, brute_force_dedup(rows, 200)
        )
    ]
    assert_rows_equal(repeated_bytes(spark, samples / "sf0.001"), expected)
