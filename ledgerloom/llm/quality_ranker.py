"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's raw score is a weighted sum of its text features, and the probability that it is preferred to
another is the logistic function of their score difference. Positive examples are paired with negative ones,
and the weights minimise the pairwise logistic loss. Differences only determine scores up to a constant, so
the rejection threshold is calibrated afterwards, at a quantile of all documents' raw scores.
"""

from __future__ import annotations

import math
import operator
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    pmod,
    rint,
    xxhash64,
    zip_with,
)

from ledgerloom.llm.documents import step, text_bytes

# Each class yields one feature, based on the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>@^~=_+\\/{}[]",
    " \t",
    "\n",
)
_N_FEATURES = len(_BYTE_CLASSES) + 8
# Features are in [0, 1]. Each is expanded into this many ramp basis functions (a piecewise-linear encoding),
# so the model can penalise both high and low values.
_N_RAMPS = 6
# Raw scores are quantised to multiples of this step, which bounds the size of their exact histogram.
_SCORE_STEP = 1 / 256


@dataclass(frozen=True)
class QualityRanker:
    """A fitted model: feature weights and the raw score `threshold` that rejects `rejected_share` of the corpus."""

    weights: tuple[float, ...]
    threshold: float
    rejected_share: float

    def score(self, docs: DataFrame, cutoff: float = 0.3) -> DataFrame:
        """Add `score` (0 to 1, equal to `cutoff` at the threshold) and `predicted` (1 if `score` >= `cutoff`, else 0).

        The score depends only on the text, so identical texts get the same score. Null text is treated as empty.
        """
        margin = _raw_score(text_features(text_bytes()), self.weights) - self.threshold
        scored = docs.withColumn(
            "score", 1 / (1 + exp(-margin) * (1 - cutoff) / cutoff)
        )
        return scored.withColumn("predicted", (col("score") >= cutoff).cast("int"))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the documents that `score` predicts to be high quality, without adding columns."""
        return docs.filter(
            _raw_score(text_features(text_bytes()), self.weights) > self.threshold
        )


def fit_ranker(
    docs: DataFrame,
    labels: DataFrame,
    rejected_share: float | None = None,
    max_rows_per_label: int = 10_000,
    pairs_per_row: int = 5,
    l2_penalty: float = 1e-4,
) -> QualityRanker:
    """Fit a model that ranks documents with `quality` 1 in `labels` above those with `quality` 0.

    The weights are fitted on a hash-based sample of at most `max_rows_per_label` documents per class. The
    threshold is the `rejected_share` quantile over all documents; tied scores always fall on the same side.
    By default, `rejected_share` is chosen to minimise misclassifications across all labelled documents.

    Null labels and values other than 0 or 1 are ignored. If a document has several labels, the minimum is used.
    If either class is missing, no pairs can be formed, so all documents get the same score and are kept.
    """
    doc_labels = (
        labels.filter("quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    doc_features = docs.select("doc_id", text_features(text_bytes()).alias("features"))
    doc_features = step(doc_features.join(doc_labels, "doc_id", "left"))
    label_counts = dict(doc_features.groupBy("quality").count().collect())
    if not (label_counts.get(0) and label_counts.get(1)):
        return QualityRanker((0.0,) * (_N_FEATURES * _N_RAMPS), -_SCORE_STEP / 2, 0.0)

    negatives, positives = (
        _sample_features(
            doc_features.filter(col("quality") == q),
            label_counts[q],
            max_rows_per_label,
        )
        for q in (0, 1)
    )
    weights = tuple(
        fit_pairwise_weights(
            _pair_differences(positives, negatives, pairs_per_row), l2_penalty
        ).tolist()
    )
    histogram = doc_features.groupBy(
        _raw_score(col("features"), weights).alias("strength")
    ).agg(F.count("*"), count_if(col("quality") == 0), count_if(col("quality") == 1))
    return QualityRanker(
        weights, *_find_threshold(np.array(sorted(histogram.collect())), rejected_share)
    )


def fit_pairwise_weights(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Fit weights that minimise the L2-regularised mean logistic loss, using Newton's method.

    Each row of `differences` is the preferred document's features minus the other document's.
    """

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + l2_penalty / 2 * weights @ weights
        )

    n_pairs, n_weights = differences.shape
    weights = np.zeros(n_weights)
    while True:
        misrank_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_penalty * weights - differences.T @ misrank_prob / n_pairs
        hessian = differences.T * (
            misrank_prob * (1 - misrank_prob)
        ) @ differences / n_pairs + l2_penalty * np.eye(n_weights)
        newton_step = np.linalg.solve(hessian, gradient)
        if gradient @ newton_step < 1e-10:
            return weights
        while compute_loss(weights - newton_step) > compute_loss(weights):
            newton_step /= 2
        weights -= newton_step


def text_features(text: Column) -> Column:
    """Compute character class, word length and repetition features over a full UTF-8 text, each in [0, 1]."""

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        class_masks = np.array(
            [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES],
            float,
        )
        return pa.array(
            [_compute_features(value.as_py(), class_masks) for value in texts],
            pa.list_(pa.float32()),
        )

    return extract_features(text)


def _compute_features(text: bytes, class_masks: np.ndarray) -> list[float]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    distinct_lines = set(lines)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    class_fractions = (
        class_masks
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes
    )
    return [
        *np.sqrt(class_fractions),
        min(math.log1p(len(words)) / 10, 1),
        min(word_lengths.sum() / n_words / 16, 1),
        np.count_nonzero(word_lengths <= 3) / n_words,
        (len(words) - len(set(words))) / n_words,
        (len(words[2:]) - len(set(zip(words, words[1:], words[2:])))) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(lines) - len(distinct_lines)) / max(len(lines), 1),
        (sum(map(len, lines)) - sum(map(len, distinct_lines))) / n_bytes,
    ]


def _raw_score(features: Column, weights: tuple[float, ...]) -> Column:
    weights_by_feature = array(
        *[lit(row) for row in np.reshape(weights, (_N_FEATURES, _N_RAMPS))]
    )

    def score_feature(value: Column, ramp_weights: Column) -> Column:
        return sum(
            ramp_weights[k] * least(greatest(value * _N_RAMPS - k, lit(0)), lit(1))
            for k in range(_N_RAMPS)
        )

    total = aggregate(
        zip_with(features, weights_by_feature, score_feature),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    return rint(total / _SCORE_STEP) * _SCORE_STEP


def _sample_features(doc_features: DataFrame, count: int, max_rows: int) -> np.ndarray:
    """Sample at most `max_rows` rows by hash and return their ramp-encoded features.

    Filtering before the limit avoids every task sending `max_rows` rows.
    """
    sample_key = pmod(xxhash64("doc_id", "features"), lit(2**53)) / 2**53
    rows = (
        doc_features.filter(sample_key < 2 * max_rows / count)
        .orderBy(sample_key)
        .limit(max_rows)
        .select("features")
        .collect()
    )
    features = np.array([row.features for row in rows])
    return np.clip(features[:, :, None] * _N_RAMPS - np.arange(_N_RAMPS), 0, 1).reshape(
        len(rows), -1
    )


def _pair_differences(
    positives: np.ndarray, negatives: np.ndarray, pairs_per_row: int
) -> np.ndarray:
    """Pair positive and negative examples and return their feature differences.

    Each majority-class row appears in `pairs_per_row` pairs, and minority-class rows are reused evenly.
    """
    n_pairs = pairs_per_row * max(len(positives), len(negatives))
    return (
        positives[np.arange(n_pairs) % len(positives)]
        - negatives[np.random.default_rng(0).permutation(n_pairs) % len(negatives)]
    )


def _find_threshold(
    histogram: np.ndarray, rejected_share: float | None
) -> tuple[float, float]:
    """Return the threshold and the fraction of documents below it.

    `histogram` has rows of (raw score, document count, negative count, positive count), sorted by score.
    """
    scores = histogram[:, 0]
    docs_below, negatives_below, positives_below = (
        np.cumsum(counts) - counts for counts in histogram[:, 1:].T
    )
    share_below = docs_below / histogram[:, 1].sum()
    prev_scores = np.concatenate(([scores[0] - _SCORE_STEP], scores[:-1]))
    if rejected_share is None:
        # If several quantiles tie on error, take the one in the middle of their score range to maximise the margin.
        best_indices = np.flatnonzero(
            positives_below - negatives_below
            == (positives_below - negatives_below).min()
        )
        mid_score = (prev_scores[best_indices[0]] + scores[best_indices[-1]]) / 2
        rejected_share = share_below[
            best_indices[np.searchsorted(scores[best_indices], mid_score)]
        ]
    split_index = np.searchsorted(share_below, rejected_share, "right") - 1
    threshold_bin = math.floor(
        (prev_scores[split_index] + scores[split_index]) / 2 / _SCORE_STEP
    )
    return (threshold_bin + 0.5) * _SCORE_STEP, float(share_below[split_index])
