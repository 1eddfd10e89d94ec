"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the `labels` and
`benchmark` tables. Every stage except the last returns only the columns of the `documents` table.
See `ledgerloom.llm` for how nulls, empty texts, duplicate rows and empty tables are handled.

    spark-submit corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.documents import read_table, step
from ledgerloom.llm.packing import assemble_sequences, pack_pieces
from ledgerloom.llm.personal_data import sanitise
from ledgerloom.llm.queries import (
    SEQUENCE_TOKENS,
    train_quality_ranker,
    build_training_pieces,
)
from ledgerloom.llm.simhash import drop_near_duplicates
from ledgerloom.scratch import run_with_scratch_cleanup
from ledgerloom.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality ranker. All are kept unless they include both good and bad labels."""
    return train_quality_ranker(docs, read_table(spark, sf_dir, "labels")).keep(
        docs.select(*DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the lowest id per group. Texts with no words form one group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS),
        read_table(spark, sf_dir, "benchmark"),
        window=10,
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, and recompute `n_chars` for masked rows. No rows are dropped."""
    n_chars = when(size("spans") > 0, length("sanitised")).otherwise(col("n_chars"))
    masked = sanitise(docs.select(*DOCUMENT_COLUMNS)).withColumns(
        {"text": col("sanitised"), "n_chars": n_chars}
    )
    return masked.select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and its position in a packed sequence."""
    packed = pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_text),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared scratch directory.

    A completed stage leaves only its output there, so at most two versions of the corpus are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in PIPELINE_STAGES:
        docs = run_with_scratch_cleanup(
            lambda: step(apply_stage(spark, docs, sf_dir), replacing=docs)
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Write a folder's documents as padded training sequences."
    )
    parser.add_argument(
        "folder", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus-pipeline"), args.folder), SEQUENCE_TOKENS
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
