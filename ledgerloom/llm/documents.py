"""Helpers for reading corpus tables, building document keys and joining results back to documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

from ledgerloom.operators.keyed import skew_join
from ledgerloom.scratch import stage
from ledgerloom.session import configured

# Composite key of a document in intermediate tables. Rows with equal keys have the same id and text.
DOC_KEY = ["_id", "_content"]
# Sentinel for a null id.
MAX_DOC_ID = 2**63 - 1

_STEP_SETTINGS = {
    # A step's shuffle files are unused once its table is written, and they can be larger than the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def step(df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Materialize `df` in the shared scratch directory, clean up its shuffle files, and return a scan of it.

    If `replacing` is the result of an earlier step, its table is deleted afterwards.
    """
    with configured(df.sparkSession, _STEP_SETTINGS):
        return stage(df, replacing)


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def key_columns() -> list[Column]:
    """Return the expressions for the two `DOC_KEY` columns. Neither is ever null."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID))
    return [doc_id.alias("_id"), xxhash64(text_or_empty()).alias("_content")]


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo `num_folds`, equals `fold`. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def positional_aliases(docs: DataFrame) -> list[str]:
    """Return positional aliases for the columns of `docs`, to pass them through without name collisions."""
    return [f"_{position}" for position in range(len(docs.columns))]


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Rename the columns to their `positional_aliases` and append the `DOC_KEY` columns."""
    return docs.select("*", *key_columns()).toDF(*positional_aliases(docs), *DOC_KEY)


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the documents to `annotations_df`, which must have at most one row per `DOC_KEY`."""
    added_cols = [name for name in annotations_df.columns if name not in DOC_KEY]
    base_df = docs.drop(*added_cols)
    return (
        skew_join(with_doc_key(base_df), annotations_df, DOC_KEY, how)
        .select(*positional_aliases(base_df), *added_cols)
        .toDF(*base_df.columns, *added_cols)
    )


def with_struct_fields(
    docs: DataFrame, struct_col: Column, fields: Sequence[str]
) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct once per row."""
    temp_name = fields[0]
    return (
        docs.drop(*fields)
        .withColumn(temp_name, struct_col)
        .withColumns({name: col(temp_name)[name] for name in fields})
    )
