"""Finding benchmark text in documents, by a prefix-filtered set join of built-in functions.

Every window of a benchmark item is a set of word shingles. A document that contains the window has all
of them, so the prefix that must match is a single shingle, and the rarest in the corpus brings the
fewest candidates. Its offset says where the window would start. Candidates that fit the document's
length from there are then compared with the window word for word, so hash collisions change nothing.
A matching shingle takes the few words around it along, so that no text has to be fetched again for that.

The corpus's shingles pass a Bloom filter of fixed size where they lie, so that hardly any but the
benchmark's are stored or shuffled. The few others find no partner in the join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from ledgerloom.llm.documents import (
    DOC_KEY,
    join_annotations,
    key_columns,
    step,
    text_or_empty,
)
from ledgerloom.llm.expressions import (
    below,
    bind,
    find_matches,
    phrase,
    make_span,
    merge_spans,
)
from ledgerloom.operators.keyed import skew_join, sieve

# Runs of anything but the ASCII characters that are no letter or digit. Java looks single characters up in
# a table, whereas it would try ranges one after the other.
WORD = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shingle_words: int = 5
) -> DataFrame:
    """Add `n_words`, `hits`, the maximal spans of words inside benchmark windows, and those windows' `item_ids`.

    A-Z are lower-cased, and words are runs of ASCII letters, digits and non-ASCII characters. A window is
    `window` consecutive words of an item's `text`, or all of a shorter item. Null texts have no words, on
    either side. An item with a null `item_id` hits but isn't listed; one that repeats is listed once.
    """
    found = _find_window_matches(docs, benchmark, window, shingle_words).groupBy(
        *DOC_KEY
    )
    found = found.agg(
        merge_spans(
            collect_set(make_span(col("start"), col("start") + col("length")))
        ).alias("hits"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    counted = docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(WORD)).cast("bigint")
    )
    return join_annotations(counted, step(found)).withColumns(
        {c: coalesce(c, array()) for c in ("hits", "item_ids")}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle_words: int = 5,
    broadcast_rows: int = 2**21,
) -> DataFrame:
    """The documents in which `find_contamination` has no hit, unchanged.

    The keys of up to `broadcast_rows` contaminated documents are broadcast, which spares the texts a shuffle.
    """
    found = step(
        _find_window_matches(docs, benchmark, window, shingle_words)
        .select(*DOC_KEY)
        .distinct()
    )
    return join_annotations(
        docs,
        broadcast(found) if found.count() <= broadcast_rows else found,
        "left_anti",
    )


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, shingle_words: int
) -> DataFrame:
    """One row per occurrence of a window and item that has it: the document's key, `start`, `length`, `item_id`."""
    windows = step(_build_benchmark_windows(benchmark, window))
    tokens = step(_build_window_shingles(windows, shingle_words))
    postings = step(_build_postings(docs, tokens, window))

    frequencies = postings.groupBy("shingle").agg(count("*").alias("frequency"))
    ranked = skew_join(tokens, frequencies, ["shingle"], "left").fillna(
        0, ["frequency"]
    )
    rarest = ranked.groupBy("phrase", "length").agg(
        F.min(struct("frequency", "shingle", "offset")).alias("rarest")
    )
    prefixes = (
        rarest.filter("rarest.frequency > 0")
        .select("rarest.shingle", "rarest.offset", "length")
        .distinct()
    )

    placed = postings.join(prefixes, "shingle").withColumn(
        "start", col("position") - col("offset")
    )
    fits = expr("start >= 0 and start + length <= n_words")
    read_out = when(
        fits, phrase(col("context"), col("start") - col("context_start"), col("length"))
    )
    return placed.select(*DOC_KEY, "start", "length", read_out.alias("phrase")).join(
        windows, ["phrase", "length"]
    )


def _words() -> Column:
    return find_matches(
        translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase), WORD
    )


def _hash_shingle(words: Column, start: Column, width: Column | int) -> Column:
    return xxhash64(F.slice(words, start + 1, width))


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    def windows_of(words: Column) -> Column:
        length = least(size(words), lit(window))
        starts = below(when(length > 0, size(words) - length + 1))
        return transform(
            starts,
            lambda i: struct(
                phrase(words, i, length).alias("phrase"), length.alias("length")
            ),
        )

    return benchmark.select("item_id", inline(bind(_words(), windows_of))).distinct()


def _build_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Each distinct window's shingles with their `offset`. A shorter window is one shingle of its own `width`."""
    sized = windows.select(
        "phrase", "length", least("length", lit(shingle_words)).alias("width")
    ).distinct()
    spread = sized.withColumn(
        "offset", explode(below(col("length") - col("width") + 1))
    )
    return spread.withColumn(
        "shingle", _hash_shingle(split("phrase", " "), col("offset"), col("width"))
    )


def _build_postings(docs: DataFrame, tokens: DataFrame, window: int) -> DataFrame:
    """Where the benchmark's shingles and a few others occur, with the `context` that a window there could reach."""
    widths = tokens.agg(collect_set("width")).first()[0]
    words = col("words")
    width = col("width")
    position = col("position")
    context_start = greatest(position - (window - width), lit(0))
    spread = (
        docs.select(*key_columns(), _words().alias("words"))
        .withColumn("width", explode(lit(widths).cast("array<int>")))
        .withColumn("position", explode(below(size(words) - width + 1)))
        .select(
            *DOC_KEY,
            "position",
            size(words).alias("n_words"),
            _hash_shingle(words, position, width).alias("shingle"),
            context_start.alias("context_start"),
            F.slice(words, context_start + 1, position + window - context_start).alias(
                "context"
            ),
        )
    )
    return sieve(spread, tokens, "shingle")
