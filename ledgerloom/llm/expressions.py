"""Column expressions over a single text. All run in the JVM, in time roughly linear in the text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inlined in an array function, it would be evaluated per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def find_matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of a regex, by default the words delimited by ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def below(count: Column) -> Column:
    """Return an array of the integers in the range [0, `count`)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def phrase(words: Column, start: Column, length: Column | int) -> Column:
    """Return up to `length` words from the zero-based index `start`, joined by spaces."""
    return array_join(F.slice(words, start + 1, length), " ")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. The stride doubles on each pass, which avoids building arrays by appending."""

    def scan_pass(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return bind(
        values,
        lambda v: aggregate(below(ceil(log2(F.size(v))).cast("int")), v, scan_pass),
    )


def make_span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval [`start`, `end`)."""
    return struct(start.alias("start"), end.alias("end"))


def map_runs(
    count: Column,
    is_run_start: Callable[[Column], Column],
    func: Callable[[Column, Column], Column],
) -> Column:
    """Split [0, `count`) into runs at each `is_run_start` index, and apply `func` to each run's first and last index."""
    run_starts = F.filter(
        below(count), lambda i: when(i == 0, True).otherwise(is_run_start(i))
    )
    return bind(
        run_starts,
        lambda starts: transform(
            starts, lambda i, n: func(i, coalesce(get(starts, n + 1), count) - 1)
        ),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        return map_runs(
            F.size(sorted_spans),
            lambda i: sorted_spans[i]["start"] > max_ends[i - 1],
            lambda first, last: make_span(sorted_spans[first]["start"], max_ends[last]),
        )

    return bind(
        sort_array(spans),
        lambda s: bind(
            prefix_scan(s["end"], greatest), lambda max_ends: merge(s, max_ends)
        ),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def gaps_between(spans: Column, size: Column) -> Column:
    """Return the gaps before, between and after sorted, non-overlapping spans within [0, `size`)."""

    def make_gap(i: Column) -> Column:
        return make_span(
            coalesce(get(spans, i - 1)["end"], lit(0)),
            coalesce(get(spans, i)["start"], size),
        )

    return transform(below(F.size(spans) + 1), make_gap)
