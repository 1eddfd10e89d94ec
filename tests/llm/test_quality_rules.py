"""Tests for quality rules, comparing metrics with a pure Python reference and filter decisions with labels."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from ledgerloom.llm.quality_rules import QualityRule, apply_rules
from ledgerloom.llm.queries import rule_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    words,
    write_corpus,
)
from tests.support import assert_rows_equal, get_physical_plan


def expected_counts(rows):
    for doc_id, text in rows:
        tokens = re.findall(r"[^ \t-\r]+", text or "")
        lines = [line for line in (text or "").split("\n") if line.encode().strip()]
        trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
        counts = Counter(trigrams)
        n_repeated_words = len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        )
        n_symbols = sum(char in "#*$%&|<>" for char in text or "")
        failed = len(tokens) < 50 or 100 * n_repeated_words > 50 * len(tokens)
        yield doc_id, len(tokens), sum(map(len, tokens)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeated_words, failed


def test_counts_match_reference_on_edge_cases(spark, tmp_path):
    half_repeated = " ".join(words(1, 15) + words(2, 30) + words(1, 15) + words(3, 0))
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n \n \nx\nx \nx\r\n<#>",
        half_repeated,
        half_repeated + " z",
        generate_text(4, 49),
        generate_text(4, 50),
    ]
    rows = [
        *enumerate([*texts, generate_text(5, 100_000, 60)]),
        (None, "a"),
        (3, "one"),
    ]
    assert_rows_equal(
        rule_verdicts(spark, write_corpus(tmp_path, rows)).drop("kept", "failed_rules"),
        expected_counts(rows),
    )


def test_reports_failed_rules_by_name(spark):
    valid_words = [
        word for pair in zip(words(1, 40, 10**6), ["the", "of"] * 20) for word in pair
    ]
    texts_by_rule = {
        "": " ".join(valid_words),
        "words": " ".join(valid_words[:48]),
        "symbol_ratio": " ".join([*valid_words, "#" * 9]),
        "stop_word_ratio": generate_text(2, 80),
        "capital_word_ratio": " ".join(valid_words).upper(),
        "repeat_word_ratio": " ".join(valid_words * 2),
        "mean_word_length": " ".join([*valid_words, "x" * 900]),
        "words_per_line": "\n".join(valid_words),
        "duplicate_line_ratio": " ".join(valid_words) + "\nagain" * 6,
    }
    result_df = apply_rules(documents(spark, enumerate(texts_by_rule.values()))).select(
        "doc_id", "failed_rules", "kept"
    )
    assert_rows_equal(
        result_df,
        [(doc_id, name.split(), not name) for doc_id, name in enumerate(texts_by_rule)],
    )


def test_custom_rule_sets(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "a b c")])
    assert_rows_equal(
        apply_rules(docs_df, [QualityRule("words", most=2)])
        .filter("kept")
        .select("doc_id"),
        [(1,)],
    )
    assert apply_rules(docs_df, []).filter("kept").count() == 2
    with pytest.raises(ValueError, match="unknown metric"):
        QualityRule("beauty")


def test_report_on_sample_data(spark, samples):
    folder = samples / "sf0.01"
    report_df = rule_verdicts(spark, folder)
    assert not re.search("Exchange|Python|Arrow|Generate", get_physical_plan(report_df))
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    assert_rows_equal(
        [row[:7] for row in rows_by_id.values()],
        expected_counts(read_rows(folder, "documents", "doc_id", "text")),
    )
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labels = read_rows(folder, "labels", "doc_id", "quality")
    label_matches = [
        rows_by_id[doc_id].kept == quality
        for doc_id, quality in labels
        if not rows_by_id[doc_id].base_failed
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
