"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable, Sequence
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_arrow_table, create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "ÄÖ İx ß nbsp 漢字 😀 é",
    "\x00 a\x00b \x1f",
]


def words(seed: int, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate random alphabetic words, some with non-ASCII letters."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=count)
    return [
        "".join("abcdéfghñk"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    ]


def generate_text(seed: int, count: int, vocab_size: int = 5000) -> str:
    return " ".join(words(seed, count, vocab_size))


def generate_overlapping_texts(
    seed: int, num_documents: int, max_segment_words: int
) -> list[str]:
    """Generate texts that share spans of varying length by concatenating overlapping segments of a few sources."""
    rng = random.Random(seed)
    sources = [words(seed + i, 3 * max_segment_words) for i in range(4)] + [
        words(seed, 3 * max_segment_words, 2)
    ]

    def sample_segment() -> list[str]:
        start = rng.randrange(2 * max_segment_words)
        return rng.choice(sources)[
            start : start + rng.randrange(max_segment_words)
        ] + words(rng.random(), rng.randrange(3))

    return [
        " ".join(word for _ in range(rng.randrange(1, 5)) for word in sample_segment())
        for _ in range(num_documents)
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return create_df(spark, "doc_id bigint, text string", rows).repartition(3)


def write_corpus(
    folder: Path,
    texts: Iterable[tuple],
    labels: Sequence = (),
    benchmark: Sequence = (),
) -> str:
    """Write the corpus tables to `folder` and return its path. Each row of `texts` is (doc_id, text[, lang])."""
    rows = [
        (doc_id, text, *(lang or [None]), None, len(text or ""))
        for doc_id, text, *lang in texts
    ]
    tables = {
        "documents": (DOCUMENTS_SCHEMA, rows),
        "labels": (LABELS_SCHEMA, labels),
        "benchmark": (BENCHMARK_SCHEMA, benchmark),
    }
    for name, (ddl, table_rows) in tables.items():
        pq.write_table(create_arrow_table(ddl, table_rows), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: Path | str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def positions_to_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open (start, end) spans. Positions must be distinct."""
    by_offset = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    runs = [[position for _, position in run] for _, run in by_offset]
    return [(run[0], run[-1] + 1) for run in runs]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()
