"""Sanitising personal data and the terms that give it away, with built-in functions only.

Patterns find the protected entities: e-mail and IP addresses, card and phone numbers. Masking an entity
doesn't hide it if a word beside it occurs almost nowhere else. Following Sánchez and Batet (2016), a term
discloses the share PMI(entity; term) / IC(entity) of an entity's information, where

    IC = log(N / n(entity))        PMI = log(N * n(entity, term) / (n(entity) * n(term)))

and all counts are documents of the whole corpus. The share is 1 if the term never occurs without the entity.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    forall,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    octet_length,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from ledgerloom.llm.documents import (
    DOC_KEY,
    join_annotations,
    key_columns,
    positional_aliases,
    step,
    text_or_empty,
)
from ledgerloom.llm.expressions import below, bind, find_matches, prefix_scan
from ledgerloom.operators.keyed import skew_join

TERM = r"[\p{L}\p{M}\p{N}]+"

_SPANS = "array<struct<kind: string, start: int, end: int>>"


class EntityType(NamedTuple):
    """Leftmost non-overlapping matches of `pattern` are entities if they are `valid`.

    Every match holds one of `clue`, which is much quicker to search for.
    """

    name: str
    pattern: str
    clue: str
    valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: part.rlike(r"^0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card_number(value: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return when(doubled > 9, doubled - 9).otherwise(doubled)

    checksum = aggregate(
        transform(find_matches(reverse(value), "[0-9]"), weighted),
        lit(0),
        lambda a, b: a + b,
    )
    return (length(_extract_digits(value)) <= 19) & (checksum % 10 == 0)


# The look-behinds and possessive quantifiers change no match. They keep long runs of letters or digits
# from taking quadratic time or overflowing the stack.
KINDS = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"@[A-Za-z0-9-]++\.",
        lambda value: lit(True),
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]++\.[0-9]++\.[0-9]",
        _is_ipv4_address,
    ),
    EntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        r"[0-9](?:[\x20-]?[0-9]){11}",
        _is_card_number,
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)


def sanitise(
    docs: DataFrame,
    generalise_at: float = 0.9,
    remove_at: float = 1.0,
    min_support: int = 2,
) -> DataFrame:
    """Add `spans`, the personal data and the revealing terms of each text, and the `sanitised` text.

    A span has a `kind` from `KINDS` or `term`, and `start` and `end` in code points; they are ordered by start
    and then by kind. Entities of different kinds can overlap. Each is replaced by its kind, as in [EMAIL].

    A term co-occurs with the nearest entity of each kind before and after it, however far away. Where a
    document names an entity, a term that discloses at least `generalise_at` of it is replaced by [NUMBER],
    [NAME] or [WORD], and from `remove_at` on it is deleted. Terms are compared in lower case, and it takes
    `min_support` documents with both to estimate a disclosure.

    A text without an entity, such as a null or empty one, has no spans and stays as it is. A repeated row
    counts as another document and gets the same result.
    """
    is_suspect = text_or_empty().rlike("[0-9@]") & text_or_empty().rlike(
        "|".join(kind.clue for kind in KINDS)
    )
    suspects = step(docs.filter(is_suspect).toDF(*positional_aliases(docs))).toDF(
        *docs.columns
    )
    distinct = suspects.groupBy(*key_columns()).agg(
        first("text").alias("text"), count("*").alias("copies")
    )
    marked = step(
        distinct.withColumn("entities", _detect_entities(col("text")))
    ).filter(size("entities") > 0)

    revealing = _compute_disclosure_scores(docs, marked, min_support).filter(
        col("disclosure") >= generalise_at
    )
    revealing = step(
        revealing.groupBy(*DOC_KEY, "term").agg(F.max("disclosure").alias("disclosure"))
    )
    exposed = skew_join(
        marked, revealing.select(*DOC_KEY).distinct(), DOC_KEY, "left_semi"
    )
    words = exposed.select(
        *DOC_KEY, explode(_locate_matches(col("text"), TERM)).alias("word")
    )
    words = words.withColumn("term", lower("word.value")).join(
        revealing, [*DOC_KEY, "term"]
    )
    replacement = when(col("disclosure") >= remove_at, "").otherwise(
        _generalise_term(col("word.value"))
    )
    mark = _make_redaction(col("word"), len(KINDS), "term", replacement)
    terms = words.groupBy(*DOC_KEY).agg(collect_list(mark).alias("terms"))

    marks = _drop_nested_terms(concat("entities", coalesce("terms", array())))
    results = marked.join(terms, DOC_KEY, "left").select(
        *DOC_KEY, "text", marks.alias("marks")
    )
    spans = transform(
        "marks",
        lambda mark: struct(
            *[mark[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    results = results.select(
        *DOC_KEY,
        spans.alias("spans"),
        _apply_redactions(col("text"), col("marks")).alias("sanitised"),
    )

    # Most texts can't hold an entity, and pass by without a shuffle.
    untouched = (
        docs.filter(~is_suspect)
        .drop("spans", "sanitised")
        .select("*", lit(None), lit(None))
    )
    defaults = {
        "spans": coalesce("spans", array().cast(_SPANS)),
        "sanitised": coalesce("sanitised", "text"),
    }
    return join_annotations(suspects, results).union(untouched).withColumns(defaults)


def _compute_disclosure_scores(
    docs: DataFrame, marked: DataFrame, min_support: int
) -> DataFrame:
    """For each marked document, entity and `term` beside it, the share of the entity that the term discloses."""
    contexts = marked.select(
        *DOC_KEY, "copies", inline(_extract_contexts(col("text"), col("entities")))
    )
    mentions = contexts.select(*DOC_KEY, "copies", "entity").distinct()
    entities = mentions.groupBy("entity").agg(F.sum("copies").alias("n_entity"))
    contexts = skew_join(
        contexts, entities.filter(col("n_entity") >= min_support), ["entity"]
    )
    beside = contexts.select(
        *DOC_KEY,
        "copies",
        "entity",
        "n_entity",
        explode(_extract_terms(col("context"))).alias("term"),
    )
    beside = step(beside.distinct())

    together = beside.groupBy("entity", "term", "n_entity").agg(
        F.sum("copies").alias("n_both")
    )
    vocabulary = docs.select(explode(_extract_terms(text_or_empty())).alias("term"))
    vocabulary = vocabulary.groupBy("term").agg(count("*").alias("n_term"))
    counted = skew_join(
        together.filter(col("n_both") >= min_support), vocabulary, ["term"]
    )
    # PMI is IC less what stays unknown given the term. An entity in every document has nothing to disclose.
    unknown = log(col("n_term") / col("n_both"))
    information = log(docs.count() / col("n_entity"))
    shares = counted.select(
        "entity", "term", (1 - try_divide(unknown, information)).alias("disclosure")
    )
    return beside.join(shares, ["entity", "term"])


def _extract_terms(text: Column) -> Column:
    return array_distinct(
        transform(array_distinct(find_matches(text, TERM)), lambda term: lower(term))
    )


def _generalise_term(term: Column) -> Column:
    return (
        when(term.rlike(r"\p{N}"), "[NUMBER]")
        .when(term.rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )


def _locate_matches(text: Column, pattern: str) -> Column:
    """Each match's `value` with the code point and the byte at which it ends."""

    def place(values: Column, gaps: Column) -> Column:
        def ends(measure: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                transform(values, lambda value, i: measure(gaps[i]) + measure(value)),
                operator.add,
            )

        return arrays_zip(values, ends(length), ends(octet_length))

    def placed(values: Column) -> Column:
        return bind(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: place(values, gaps),
        )

    return bind(find_matches(text, pattern), placed).cast(
        "array<struct<value: string, end: int, byte_end: int>>"
    )


def _make_redaction(
    match: Column, order: int, kind: str, replacement: Column
) -> Column:
    """A stretch of text to replace. Marks sort by start and then by kind."""
    return struct(
        (match["end"] - length(match["value"])).alias("start"),
        lit(order).alias("order"),
        lit(kind).alias("kind"),
        match["end"].alias("end"),
        (match["byte_end"] - octet_length(match["value"])).alias("byte_start"),
        match["byte_end"].alias("byte_end"),
        replacement.alias("replacement"),
    )


def _detect_entities(text: Column) -> Column:
    """The marks of all entities, kind by kind."""

    def of_kind(order: int, kind: EntityType) -> Column:
        found = F.filter(
            _locate_matches(text, kind.pattern),
            lambda match: kind.valid(match["value"]),
        )
        return transform(
            found,
            lambda match: _make_redaction(
                match, order, kind.name, lit(f"[{kind.name.upper()}]")
            ),
        )

    return concat(*[of_kind(order, kind) for order, kind in enumerate(KINDS)])


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    """Part of a text by byte positions, null standing for its ends. Code points would be counted from the start."""
    start = coalesce(start, lit(0))
    end = coalesce(end, length(data))
    return substring(data, start + 1, greatest(end - start, lit(0))).cast("string")


def _extract_contexts(text: Column, entities: Column) -> Column:
    """Each mention's `entity`, without case or punctuation, and its `context` up to its neighbours of the same kind."""

    def context(data: Column, i: Column) -> Column:
        this = entities[i]
        before = get(entities, i - 1)
        after = get(entities, i + 1)
        left = _slice_bytes(
            data,
            when(before["kind"] == this["kind"], before["byte_end"]),
            this["byte_start"],
        )
        right = _slice_bytes(
            data,
            this["byte_end"],
            when(after["kind"] == this["kind"], after["byte_start"]),
        )
        value = _slice_bytes(data, this["byte_start"], this["byte_end"])
        plain = when(
            this["kind"].isin("card", "phone"), _extract_digits(value)
        ).otherwise(lower(value))
        entity = concat_ws(":", this["kind"], plain)
        return struct(
            entity.alias("entity"), concat_ws(" ", left, right).alias("context")
        )

    return bind(
        text.cast("binary"),
        lambda data: transform(below(size(entities)), lambda i: context(data, i)),
    )


def _drop_nested_terms(marks: Column) -> Column:
    """The marks in order, without the terms that begin inside an entity."""

    def keep(ordered: Column, reach: Column) -> Column:
        return F.filter(
            ordered,
            lambda m, i: (m["kind"] != "term")
            | (i == 0)
            | (m["start"] >= get(reach, i - 1)),
        )

    return bind(
        sort_array(marks),
        lambda m: bind(prefix_scan(m["end"], greatest), lambda reach: keep(m, reach)),
    )


def _apply_redactions(text: Column, marks: Column) -> Column:
    """The text with each mark replaced. One that lies within an earlier mark goes with it."""

    def pieces(data: Column, reach: Column) -> Column:
        def piece(i: Column) -> Column:
            mark = get(marks, i)
            done = coalesce(get(reach, i - 1), lit(0))
            replacement = when(mark["byte_end"] > done, mark["replacement"])
            return concat_ws(
                "", _slice_bytes(data, done, mark["byte_start"]), replacement
            )

        return array_join(transform(below(size(marks) + 1), piece), "")

    reach = prefix_scan(marks["byte_end"], greatest)
    return bind(
        text.cast("binary"),
        lambda data: bind(reach, lambda reached: pieces(data, reached)),
    )
