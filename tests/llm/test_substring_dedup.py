"""Tests for word-level substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import pytest

from ledgerloom.llm.queries import repeated_words
from ledgerloom.llm.sql import REPEATED_WORDS_SQL
from ledgerloom.llm.substring_dedup import DifferenceCover, remove_repeated_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_overlapping_texts,
    generate_text,
    positions_to_spans,
    words,
)
from tests.support import assert_matches_sql, assert_rows_equal


def brute_force_dedup(rows, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        tokens, removed_positions = (text or "").encode().split(), set()
        for i in range(len(tokens) - window_size + 1):
            if (ngram := tuple(tokens[i : i + window_size])) in seen:
                removed_positions.update(range(i, i + window_size))
            seen.add(ngram)
        deduped_text = b" ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        ).decode()
        results[doc_id, text] = (
            doc_id,
            positions_to_spans(removed_positions),
            len(tokens),
            deduped_text,
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(spark, rows, window_size=20, **options):
    result_df = remove_repeated_words(documents(spark, rows), window_size, **options)
    assert_rows_equal(
        result_df.select("doc_id", "removed", "n_words", "kept_text"),
        brute_force_dedup(rows, window_size),
    )


def test_removes_repeated_ngrams_and_keeps_first_occurrence(spark):
    rows = [
        (2, "x a  b\nc d y"),
        (1, "a b c d"),
        (3, "A b c d"),
        (4, "o o o o o o"),
        (5, "a b c"),
    ]
    result_df = remove_repeated_words(
        documents(spark, rows), 4, DifferenceCover(3, (0, 1))
    )
    assert_rows_equal(
        result_df.select("doc_id", "kept_text"),
        enumerate(["a b c d", "x y", "A b c d", "o", "a b c"], 1),
    )


def test_minimum_match_length_holds_at_every_alignment(spark):
    texts = []
    for case in range(2 * 13 * 13):
        shared = words(case, 19 + case // 169)
        texts += [
            " ".join([*["p"] * (case % 13), *shared]),
            " ".join([*["q"] * (case // 13 % 13), *shared, "end"]),
        ]
    assert_matches_brute_force(spark, list(enumerate(texts)))


@pytest.mark.parametrize("block_anchors", [2**15, 20])
def test_deduplicates_overlaps_of_varying_length(spark, as_on_a_cluster, block_anchors):
    rows = list(
        enumerate(
            [
                *generate_overlapping_texts(2, 120, 45),
                *EDGE_CASE_TEXTS,
                "a b " * 11,
                "z " * 21,
                "y " * 20,
            ]
        )
    )
    duplicate_text = generate_text(5, 80)
    rows += [
        (None, rows[3][1]),
        (-4, rows[9][1]),
        (900, duplicate_text),
        (900, duplicate_text),
    ]
    assert_matches_brute_force(spark, rows, block_anchors=block_anchors)


def test_handles_long_texts_and_skewed_groups(spark):
    long_text = generate_text(1, 60_000)
    shared = words(2, 250)
    edited_texts = [
        " ".join([*words(n, n % 7), *shared[: n // 2], "#", *shared[n // 2 :]])
        for n in range(500)
    ]
    texts = [
        long_text,
        long_text[999:],
        "a " * 50_000,
        *edited_texts,
        *[" ".join(shared)] * 500,
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)))


def test_rejects_invalid_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(13, (0, 1, 2, 9))


def test_report_on_sample_data(spark, samples):
    assert_matches_sql(
        repeated_words(spark, samples / "sf0.01"),
        REPEATED_WORDS_SQL,
        samples / "sf0.01",
    )
