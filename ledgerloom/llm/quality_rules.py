"""Threshold-based quality rules, compiled into a single projection of built-in functions with no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ledgerloom.llm.documents import text_or_empty, with_struct_fields
from ledgerloom.llm.expressions import WORD_PATTERN, below, bind, find_matches

SYMBOLS = "#*$%&|<>"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on are as with be by at this from have not
    der die das und den von zu mit ist des sich im für auf ein eine dem nicht als
    de la le et les un une du en est que qui dans pour pas par sur au avec
    el los las y del se por con no una su para es al lo
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_capital_words",
)


def _ratio(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda counts: counts[numerator] / greatest(counts[denominator], lit(1))


# Metrics available to rules. A ratio is 0 when both counts are 0.
METRICS: dict[str, Callable[[Column], Column]] = {
    "words": lambda counts: counts["n_words"],
    "mean_word_length": _ratio("word_chars", "n_words"),
    "symbol_ratio": _ratio("n_symbols", "n_words"),
    "stop_word_ratio": _ratio("n_stop_words", "n_words"),
    "capital_word_ratio": _ratio("n_capital_words", "n_words"),
    "repeat_word_ratio": _ratio("n_repeat_words", "n_words"),
    "duplicate_line_ratio": _ratio("n_dup_lines", "n_lines"),
    "words_per_line": _ratio("n_words", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive lower (`least`) and upper (`most`) bounds for a metric."""

    metric: str
    least: float = float("-inf")
    most: float = float("inf")

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(
                f"unknown metric {self.metric!r}; choose from {sorted(METRICS)}"
            )


# Language-independent rules that any usable text should pass.
BASE_RULES = (
    QualityRule("words", least=50),
    QualityRule("repeat_word_ratio", most=0.5),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", least=3, most=12),
    QualityRule("symbol_ratio", most=0.1),
    QualityRule("stop_word_ratio", least=0.05),
    QualityRule("capital_word_ratio", most=0.3),
    QualityRule("duplicate_line_ratio", most=0.6),
    QualityRule("words_per_line", least=3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add `COUNT_COLUMNS`, `failed_rules` (the out-of-bounds metrics) and `kept` (true if no rule failed).

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Lines are split on line
    feeds and counted only if they contain a word; a duplicate line equals an earlier one. Repeated words
    belong to a word trigram that occurs more than once. Capital words have only uppercase letters. All counts
    are 0 for null or empty text. Rows are evaluated independently, so duplicate rows get the same result.
    """

    def evaluate_rules(counts: Column) -> Column:
        failures = [
            when(~METRICS[r.metric](counts).between(r.least, r.most), r.metric)
            for r in rules
        ]
        return counts.withField(
            "failed_rules", array_compact(array(*failures)).cast("array<string>")
        )

    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = bind(
        find_matches(text),
        lambda words: bind(
            lines,
            lambda line_array: _compute_counts(text, words, line_array, stop_words),
        ),
    )
    evaluated_df = with_struct_fields(
        docs, bind(counts, evaluate_rules), [*COUNT_COLUMNS, "failed_rules"]
    )
    return evaluated_df.withColumn("kept", size("failed_rules") == 0)


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    counts = (
        size(words),
        length(array_join(words, "")),
        regexp_count(text, lit(f"[{SYMBOLS}]")),
        size(lines),
        size(lines) - size(array_distinct(lines)),
        _count_repeated_words(words),
        size(F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))),
        regexp_count(text, lit(r"(?<!\S)[^\s\p{L}]*+\p{Lu}[^\s\p{Ll}]*+(?!\S)")),
    )
    return struct(
        *[
            count.cast("bigint").alias(name)
            for name, count in zip(COUNT_COLUMNS, counts, strict=True)
        ]
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting the trigrams so that duplicates are adjacent."""

    def trigram_at(i: Column) -> Column:
        return struct(
            concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("run"),
            i.alias("start"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            below(size(trigrams) - 1),
            lambda i: trigrams[i]["run"] == trigrams[i + 1]["run"],
        )
        starts = flatten(
            transform(
                duplicate_indices,
                lambda i: array(trigrams[i]["start"], trigrams[i + 1]["start"]),
            )
        )
        covered_positions = transform(
            starts, lambda start: array(start, start + 1, start + 2)
        )
        return size(array_distinct(flatten(covered_positions)))

    return bind(
        sort_array(transform(below(size(words) - 2), trigram_at)), count_covered_words
    )
