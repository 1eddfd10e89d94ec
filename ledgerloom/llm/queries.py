"""Reports that each run one operator on a directory's full `documents` table. Texts and lists are output as digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.documents import in_fold, read_table, text_bytes
from ledgerloom.llm.expressions import total_span_length
from ledgerloom.llm.language_id import fit_profiles
from ledgerloom.llm.packing import pack_pieces
from ledgerloom.llm.personal_data import KINDS, sanitise
from ledgerloom.llm.quality_ranker import QualityRanker, fit_ranker
from ledgerloom.llm.quality_rules import BASE_RULES, apply_rules
from ledgerloom.llm.simhash import near_duplicate_groups
from ledgerloom.llm.substring_dedup import remove_repeated_words
from ledgerloom.llm.suffix_dedup import remove_repeated_bytes
from ledgerloom.llm.tokens import tokenize_into_pieces

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def train_quality_ranker(docs: DataFrame, labels: DataFrame) -> QualityRanker:
    """Train the quality ranker, excluding the labels in the 20% holdout set."""
    return fit_ranker(docs, labels.filter(~_is_quality_holdout()))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence and add `ids_crc32`. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_word=True
    )
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = train_quality_ranker(docs, read_table(spark, data_dir, "labels")).score(
        docs, cutoff=0.3
    )
    return scored_df.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII entity counts by kind, a digest of their spans, and all spans including sensitive terms."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_entities(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda s: s["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *[count_entities(kind.name) for kind in KINDS],
        sha2(format_spans(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing every occurrence of each repeated 200-byte substring."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=200
    ).select(
        "doc_id",
        length(text_bytes()).cast("bigint").alias("n_bytes"),
        total_span_length(col("removed")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all but the first occurrence of each 20-word sequence."""
    return remove_repeated_words(
        read_table(spark, data_dir, "documents"), window=20
    ).select(
        "doc_id",
        "n_words",
        total_span_length(col("removed")).alias("n_removed"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted without the 25% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(4, 2)
    predictions_df = fit_profiles(docs.filter(~is_holdout)).identify(docs)
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_pieces(
        build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are in 10-grams shared with `benchmark`, and which items match."""
    docs = read_table(spark, data_dir, "documents")
    benchmark_df = read_table(spark, data_dir, "benchmark")
    contamination_df = find_contamination(docs, benchmark_df, window=10)
    return contamination_df.select(
        "doc_id",
        "n_words",
        total_span_length(col("hits")).alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (size("hits") > 0).alias("contaminated"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it fails any base rule, and whether it passes all prose rules."""
    return apply_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit([rule.metric for rule in BASE_RULES])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    grouped_df = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return grouped_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _is_quality_holdout() -> Column:
    return in_fold(5, 0)
