"""Contract tests for all document operators: handling of empty input and arbitrarily named extra columns."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from ledgerloom.llm.decontamination import drop_contaminated, find_contamination
from ledgerloom.llm.language_id import fit_profiles
from ledgerloom.llm.personal_data import sanitise
from ledgerloom.llm.quality_ranker import fit_ranker
from ledgerloom.llm.quality_rules import apply_rules
from ledgerloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from ledgerloom.llm.substring_dedup import remove_repeated_words
from ledgerloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import BENCHMARK_SCHEMA, LABELS_SCHEMA, documents, generate_text
from tests.support import assert_rows_equal, create_df


def benchmark(df):
    return create_df(df.sparkSession, BENCHMARK_SCHEMA, [(1, "call me")])


OPERATORS = {
    "ranker": lambda df: fit_ranker(
        df, create_df(df.sparkSession, LABELS_SCHEMA, [(1, 1, 0), (3, 0, 0)])
    ).score(df),
    "sanitise": sanitise,
    "bytes": remove_repeated_bytes,
    "words": remove_repeated_words,
    "language": lambda df: fit_profiles(df.withColumn("lang", lit("xx"))).identify(df),
    "contamination": lambda df: find_contamination(df, benchmark(df)),
    "drop_contaminated": lambda df: drop_contaminated(df, benchmark(df)),
    "rules": apply_rules,
    "groups": near_duplicate_groups,
    "drop_near_duplicates": drop_near_duplicates,
}
# Output and intermediate column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = "_id _content _0 start term quality group features kept removed spans score n_words hits fingerprint a.b"


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_are_preserved_or_overwritten(spark, name):
    # The email address is synthetic.
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 70)),
            (2, generate_text(1, 70)),
            (3, "call me: a@example.com"),
            (None, None),
        ],
    )
    baseline_df = OPERATORS[name](docs_df)
    result_df = OPERATORS[name](
        docs_df.withColumns(
            {column: lit(column) for column in CONFLICTING_COLUMN_NAMES.split()}
        )
    )
    passthrough_columns = [
        column
        for column in CONFLICTING_COLUMN_NAMES.split()
        if column not in baseline_df.columns
    ]
    assert sorted(result_df.columns) == sorted(
        [*baseline_df.columns, *passthrough_columns]
    )
    actual_df = result_df.select(
        *[f"`{column}`" for column in (*baseline_df.columns, *passthrough_columns)]
    )
    assert_rows_equal(
        actual_df, [(*row, *passthrough_columns) for row in baseline_df.collect()]
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    assert OPERATORS[name](documents(spark, [])).collect() == []
