"""Tests for the Bradley-Terry quality ranker: fitting, threshold selection and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from ledgerloom.llm.quality_ranker import fit_pairwise_weights, fit_ranker
from ledgerloom.llm.queries import quality_scores
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, create_df

TEXTS = [
    (
        n,
        (
            generate_text(n, 40 + n).upper().replace(" ", "!! ")
            if n % 4 == 0
            else generate_text(n, 40 + n)
        ),
    )
    for n in range(200)
]
LABEL_ROWS = [(n, int(n % 4 != 0), 0) for n in range(200)]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_weights_are_recovered_from_noisy_preferences():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-differences @ weights))
    winner_minus_loser = np.where(first_wins[:, None], differences, -differences)
    assert fit_pairwise_weights(winner_minus_loser, 1e-6) == pytest.approx(
        weights, abs=0.06
    )


def test_held_out_accuracy(spark, samples):
    rows_by_id = {
        row.doc_id: row for row in quality_scores(spark, samples / "sf0.1").collect()
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows_by_id.values()
    )
    assert all(
        row.held_out == is_held_out(doc_id) for doc_id, row in rows_by_id.items()
    )
    for quality in (0, 1):
        labels = read_rows(samples / "sf0.1", "labels", "doc_id", "quality")
        predictions = [
            rows_by_id[doc_id].predicted
            for doc_id, label in labels
            if label == quality and is_held_out(doc_id)
        ]
        assert predictions.count(quality) >= 0.97 * len(predictions) > 0


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    flipped = [
        (doc_id, quality ^ is_held_out(doc_id), toxic)
        for doc_id, quality, toxic in LABEL_ROWS
    ]
    original_dir, flipped_dir = (
        write_corpus(tmp_path_factory.mktemp("corpus"), TEXTS, labels)
        for labels in (LABEL_ROWS, flipped)
    )
    assert_rows_equal(
        quality_scores(spark, original_dir), quality_scores(spark, flipped_dir)
    )


def test_threshold_is_quantile_of_all_document_scores(spark):
    docs_df = documents(spark, TEXTS)
    labels_df = create_df(spark, LABELS_SCHEMA, LABEL_ROWS[:60])
    ranker = fit_ranker(docs_df, labels_df, max_rows_per_label=10)
    assert ranker.rejected_share == 0.25
    assert_rows_equal(
        ranker.score(docs_df).select("doc_id", "predicted"),
        [row[:2] for row in LABEL_ROWS],
    )
    strict_ranker = fit_ranker(docs_df, labels_df, rejected_share=0.6)
    assert 0.55 <= strict_ranker.rejected_share <= 0.6
    assert strict_ranker.keep(docs_df).count() == round(
        200 * (1 - strict_ranker.rejected_share)
    )


def test_handles_edge_case_texts_and_labels(spark):
    rows = [
        *TEXTS,
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)], 300),
        (None, "one"),
        TEXTS[1],
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [*LABEL_ROWS, (None, 1, 0), (300, None, None), (4, 1, 0), (999, 0, 0)],
    )
    docs_df = documents(spark, rows)
    scored = fit_ranker(docs_df, labels_df).score(docs_df).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {text or "" for _, text in rows}
    )


def test_keeps_all_documents_when_no_preference_pairs_exist(spark):
    docs_df = documents(spark, TEXTS[:8])
    ranker = fit_ranker(docs_df, create_df(spark, LABELS_SCHEMA, [(1, 1, 0)]))
    assert (
        ranker.keep(docs_df).count()
        == ranker.score(docs_df).filter("predicted = 1").count()
        == 8
    )
