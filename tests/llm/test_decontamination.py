"""Test benchmark overlap detection against a brute-force n-gram lookup."""

from __future__ import annotations

import re
from collections import defaultdict

from ledgerloom.llm import decontamination
from ledgerloom.llm.decontamination import drop_contaminated, find_contamination
from ledgerloom.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_overlapping_texts,
    generate_text,
    read_rows,
    sha256,
    write_corpus,
)
from tests.support import assert_rows_equal, create_df


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def expected_report(rows, benchmark):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        tokens = tokenize_words(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            item_ids_by_ngram[tokens[start : start + 10]].add(item_id)
    for doc_id, text in rows:
        tokens = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[tokens[start : start + length]] - {
                        None
                    }
        yield doc_id, len(tokens), len(matched_positions), len(matched_ids), sha256(
            ",".join(sorted(map(str, matched_ids)))
        ), bool(matched_positions)


def test_finds_and_drops_contamination_without_broadcast(spark, as_on_a_cluster):
    benchmark = create_df(
        spark, BENCHMARK_SCHEMA, [(1, "a b c d e"), (2, "X-y"), (3, "Éa")]
    )
    docs = documents(
        spark,
        [(1, "A, b; c d q b c d e"), (2, "b c a d e x"), (3, "x_y éa"), (4, "b c d")],
    )
    actual = find_contamination(docs, benchmark, window=4, shingle_words=2).drop("text")
    assert_rows_equal(
        actual,
        [
            (1, 9, [(0, 4), (5, 9)], [1]),
            (2, 6, [], []),
            (3, 3, [(0, 2)], [2]),
            (4, 3, [], []),
        ],
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark, window=4, broadcast_rows=0).select("doc_id"),
        [(2,), (4,)],
    )


def test_handles_varying_item_lengths_and_edge_cases(spark, tmp_path):
    texts = generate_overlapping_texts(3, 160, 16)
    benchmark = [
        *enumerate([*texts[:30], *EDGE_CASE_TEXTS, "?!", "z " * 12]),
        (4, texts[4]),
        (None, "nameless item"),
    ]
    rows = list(
        enumerate(
            [
                *texts[20:],
                *EDGE_CASE_TEXTS,
                "z " * 5000,
                f"{generate_text(1, 50_000)} {texts[2]}",
                "a NAMELESS item",
            ]
        )
    )
    rows += [(None, texts[5]), rows[1], (2, "one")]
    folder = write_corpus(tmp_path, rows, benchmark=benchmark)
    assert_rows_equal(
        benchmark_overlap(spark, folder), expected_report(rows, benchmark)
    )


def test_report_is_unchanged_without_shingle_prefilter(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(decontamination, "sieve", lambda df, lookup_df, key: df)
    texts = generate_overlapping_texts(5, 80, 16)
    benchmark = list(enumerate(texts[:20]))
    rows = list(enumerate(texts[15:]))
    folder = write_corpus(tmp_path, rows, benchmark=benchmark)
    assert_rows_equal(
        benchmark_overlap(spark, folder), expected_report(rows, benchmark)
    )


def test_empty_benchmark_produces_no_matches(spark, tmp_path):
    assert_rows_equal(
        benchmark_overlap(spark, write_corpus(tmp_path, [(1, "a b")])),
        [(1, 2, 0, 0, sha256(""), False)],
    )


def test_report_matches_reference_on_sample_data(spark, samples):
    folder = samples / "sf0.01"
    rows = read_rows(folder, "documents", "doc_id", "text")
    benchmark = read_rows(folder, "benchmark", "item_id", "text")
    expected = list(expected_report(rows, benchmark))
    assert any(row[-1] for row in expected)
    assert_rows_equal(benchmark_overlap(spark, folder), expected)
