"""Test rank-order language profiles against a pure-Python reference, and check accuracy on held-out documents."""

from __future__ import annotations

import zlib
from collections import Counter

from ledgerloom.llm.language_id import fit_profiles
from ledgerloom.llm.queries import languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, create_df


def build_ngram_profile(text, size):
    counts = Counter()
    for word in "".join(
        c if c.isalpha() else " " for c in (text or "").lower()
    ).split():
        counts.update(
            f" {word} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(word) + 3 - n)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_distances_match_reference_implementation(spark):
    training_texts = {
        "aa": generate_text(1, 300),
        "bb": "Two words, one more. ÄÖ 漢字 then the other words",
        "cc": generate_text(1, 300),
    }
    training_df = create_df(
        spark,
        "lang string, text string",
        [*training_texts.items(), (None, "zzz"), ("dd", "123"), ("ee", None)],
    )
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "12 + 3",
                "zzz",
                generate_text(2, 9),
                generate_text(3, 40_000),
            ]
        )
    )

    def predict_language(text):
        doc_profile = build_ngram_profile(text, 25)
        if not doc_profile:
            return "und", 0.0
        distance, lang = min(
            (
                sum(
                    (
                        abs(lang_profile.index(ngram) - rank)
                        if ngram in lang_profile
                        else 60
                    )
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, lang_profile in (
                (lang, build_ngram_profile(sample, 60))
                for lang, sample in training_texts.items()
            )
        )
        return lang, 1 - distance / (60 * len(doc_profile))

    actual = (
        fit_profiles(training_df, size=60)
        .identify(documents(spark, rows), document_grams=25)
        .drop("text")
    )
    assert_rows_equal(
        actual, [(doc_id, *predict_language(text)) for doc_id, text in rows]
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    rows = [(doc_id, "some words", "xx") for doc_id in range(20) if is_held_out(doc_id)]
    assert_rows_equal(
        languages(spark, write_corpus(tmp_path, rows)),
        [(row[0], True, "und", 0.0) for row in rows],
    )


def test_held_out_accuracy(spark, samples):
    true_labels = dict(read_rows(samples / "sf0.01", "documents", "doc_id", "lang"))
    rows = languages(spark, samples / "sf0.01").collect()
    assert len(rows) == len(true_labels) and all(
        row.held_out == is_held_out(row.doc_id) for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
