"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, most frequent first. The distance between
a document and a language is the out-of-place measure: the sum of the rank differences of the document's n-grams.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from ledgerloom.llm.documents import text_bytes, with_struct_fields
from ledgerloom.llm.kernels import iter_chunks
from ledgerloom.operators.ordered import top_n_per_group

UNDETERMINED = "und"
# Profiles are sent to every task, so reject a `lang` column with too many distinct values to be languages.
MAX_LANGUAGES = 1000

# An n-gram is encoded by bit-packing its code points into one integer.
_CODE_BITS = 21
_WORD_BOUNDARY = ord(" ")
# Number of characters whose n-grams are sorted at a time.
_CHUNK_SIZE = 2**17

NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to `size` n-grams per language, in descending order of frequency."""

    grams: Mapping[str, tuple[int, ...]]
    size: int

    def identify(self, docs: DataFrame, document_grams: int = 300) -> DataFrame:
        """Add `lang_pred` (the nearest language) and `score` (1 - distance / maximum possible distance).

        A document's profile is the `document_grams` most frequent n-grams of its full text. Ties between
        languages are broken alphabetically. Null texts and texts without letters get `und` with score 0,
        as do all texts if no profiles were fitted.
        """
        languages, size = sorted(self.grams), self.size
        vocabulary = np.unique(
            np.array(
                [gram for lang in languages for gram in self.grams[lang]], np.int64
            )
        )
        vocab_indices = [
            np.searchsorted(vocabulary, self.grams[lang]) for lang in languages
        ]

        @arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            # N-grams missing from a profile default to a rank large enough to incur the maximum penalty.
            ranks = np.full(
                (len(vocabulary), len(languages)), size + document_grams, np.int32
            )
            for lang_index, indices in enumerate(vocab_indices):
                ranks[indices, lang_index] = np.arange(len(indices))
            matches = [
                _find_nearest_language(
                    _build_profile(text.as_py(), document_grams),
                    vocabulary,
                    ranks,
                    size,
                )
                for text in texts
            ]
            predictions = pa.array(
                [
                    UNDETERMINED if best is None else languages[best]
                    for best, _ in matches
                ],
                pa.string(),
            )
            scores = pa.array([score for _, score in matches], pa.float64())
            return pa.StructArray.from_arrays(
                [predictions, scores], ["lang_pred", "score"]
            )

        return with_struct_fields(
            docs, predict_language(text_bytes()), ["lang_pred", "score"]
        )


def fit_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Fit an n-gram profile for each `lang`, ignoring rows with a null `lang` or no letters.

    Texts are lower-cased, and non-letters are treated as word boundaries. Frequency ties are broken by
    n-gram length and then by code points.
    """
    labelled = docs.filter("lang is not null").select(
        col("lang").cast("string"), text_bytes().alias("text")
    )
    counts = labelled.mapInArrow(
        _count_ngrams_by_language, "lang string, gram bigint, count bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    top_grams = top_n_per_group(totals, ["lang"], [desc("count"), "gram"], size).select(
        "lang", "place", "gram"
    )
    grams_by_lang = defaultdict(list)
    for lang, _, gram in sorted(top_grams.limit(MAX_LANGUAGES * size + 1).collect()):
        grams_by_lang[lang].append(gram)
    if len(grams_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(
        {lang: tuple(grams) for lang, grams in grams_by_lang.items()}, size
    )


def _count_ngrams_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            grams, counts = _merge_counts(
                [
                    _count_ngrams(b" ".join(chunk))
                    for _, chunk in iter_chunks(texts, _CHUNK_SIZE // 2)
                ]
            )
            yield pa.record_batch(
                [pa.repeat(lang, len(grams)), grams, counts], ["lang", "gram", "count"]
            )


def _count_ngrams(text: bytes) -> NgramCounts:
    """Return a text's distinct n-grams in ascending order, with their counts. N-grams never span two words."""
    code_points = np.frombuffer(
        f" {text.decode(errors='replace').lower()}  ".encode("utf-32-le"), "<u4"
    )
    partial_counts = []
    for start in range(0, len(code_points) - 2, _CHUNK_SIZE):
        chunk = code_points[start : start + _CHUNK_SIZE + 2]
        is_letter = np.strings.isalpha(chunk.view("<U1"))
        unigrams = np.where(is_letter, chunk, _WORD_BOUNDARY).astype(np.int64)
        bigrams = unigrams[:-2] << _CODE_BITS | unigrams[1:-1]
        trigrams = bigrams << _CODE_BITS | unigrams[2:]
        first_is_letter = is_letter[:-2]
        second_is_letter = is_letter[1:-1]
        grams = np.concatenate(
            (
                unigrams[:-2] * first_is_letter,
                bigrams * (first_is_letter | second_is_letter),
                trigrams * second_is_letter,
            )
        )
        grams, counts = np.unique(grams, return_counts=True)
        partial_counts.append((grams[grams > 0], counts[grams > 0]))
    return _merge_counts(partial_counts)


def _merge_counts(partial_counts: list[NgramCounts]) -> NgramCounts:
    if len(partial_counts) == 1:
        return partial_counts[0]
    grams, counts = map(np.concatenate, zip(*partial_counts))
    unique_grams, inverse = np.unique(grams, return_inverse=True)
    return unique_grams, np.bincount(inverse, counts).astype(np.int64)


def _build_profile(text: bytes, size: int) -> np.ndarray:
    grams, counts = _count_ngrams(text)
    return grams[np.sort(-counts << 32 | np.arange(len(grams)))[:size] & 0xFFFFFFFF]


def _find_nearest_language(
    profile: np.ndarray, vocabulary: np.ndarray, ranks: np.ndarray, max_penalty: int
) -> tuple[int | None, float]:
    if not len(profile) or not len(vocabulary):
        return None, 0.0
    indices = np.searchsorted(vocabulary, profile).clip(max=len(vocabulary) - 1)
    rank_diffs = np.abs(ranks[indices] - np.arange(len(profile))[:, None]).clip(
        max=max_penalty
    )
    rank_diffs[vocabulary[indices] != profile] = max_penalty
    distances = rank_diffs.sum(axis=0)
    return int(distances.argmin()), 1 - float(distances.min()) / (
        max_penalty * len(profile)
    )
