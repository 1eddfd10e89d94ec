"""Tests for least-squares sequence packing and the round trip from text to packed sequences to token IDs."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm.packing import (
    assemble_sequences,
    nonnegative_least_squares,
    pack_pieces,
    plan_sequences,
)
from ledgerloom.llm.queries import TOKENIZER_FILE, packed_pieces
from ledgerloom.llm.tokens import CachedWordEncoder, tokenize_into_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_rows
from tests.support import assert_rows_equal, create_df

CHUNKS_SCHEMA = "doc_id bigint, start bigint, length bigint"


def tokenizer_path(filename=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def expected_chunks(rows, max_length, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), max_length):
            yield doc_id, start, len(ids[start : start + max_length]), len(ids), ids[
                start : start + max_length
            ].tobytes()


def get_sequence_lengths(packed_chunks):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(packed_chunks, key=lambda row: row.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@given(st.integers(0, 10_000))
@settings(deadline=None)
def test_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (8, 30)).astype(float)
    target = rng.integers(0, 50, 8).astype(float)
    solution = nonnegative_least_squares(matrix, target)
    neg_gradient = matrix.T @ (target - matrix @ solution)
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-5
        and np.abs(neg_gradient[solution > 0]).max(initial=0) < 1e-5
    )


@pytest.mark.parametrize("max_sizes", [4, 24])
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24),
    st.integers(1, 4),
)
@settings(deadline=None)
def test_plan_assigns_each_chunk_exactly_once(max_sizes, counts, depth):
    assigned_counts = Counter()
    for pattern, repeats in plan_sequences(
        np.array([0, *counts]), depth, max_sizes
    ).items():
        assert 0 < sum(pattern) <= len(counts) and repeats > 0
        for size in pattern:
            assigned_counts[size] += repeats
    assert [assigned_counts[size] for size in range(1, len(counts) + 1)] == counts


def test_least_squares_beats_greedy_packing():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert plan_sequences(histogram, 3) == {(4, 3, 3): 600}
    assert plan_sequences(histogram, 1).total() == 700


def test_short_chunks_pack_efficiently_despite_size_rounding():
    histogram = np.bincount(
        np.random.default_rng(0).integers(1, 40, 200_000), minlength=2049
    )
    assert plan_sequences(histogram, 3).total() * 2048 <= 1.001 * (
        histogram @ np.arange(2049)
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_round_trip_through_packed_sequences(
    spark, as_on_a_cluster, name, by_word
):
    edge_case_text = "it's <|endoftext|>x ́a ΟΔΟΣ a b \u0085 !.. 12"
    texts = [
        *EDGE_CASE_TEXTS,
        edge_case_text,
        generate_text(1, 9000),
        *(generate_text(n, n) for n in range(60)),
    ]
    rows = [*enumerate(texts), (None, "a"), (3, "one")]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, rows), tokenizer_path(name), 96, 1, by_word
        ),
        96,
    )
    chunks = packed_df.collect()
    assert_rows_equal([chunk[:5] for chunk in chunks], expected_chunks(rows, 96, name))
    assert max(get_sequence_lengths(chunks)) <= 96
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df, 96).collect()
    }
    assert all(
        sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)
        for chunk in chunks
    )


@pytest.mark.parametrize("capacity", [0, 3000, 2**20])
def test_token_ids_are_independent_of_cache_state(capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoder = CachedWordEncoder(tokenizer, capacity)
    for texts in (
        [generate_text(1, 50)],
        [""],
        EDGE_CASE_TEXTS[1:],
        [generate_text(1, 50)],
        [generate_text(2, 900), generate_text(1, 70)],
    ):
        actual = [
            ids
            for batch in encoder.encode(pa.array(texts, pa.binary()))
            for ids in batch
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected


def test_pads_sequences_unless_length_is_power_of_two(spark):
    ids = [
        np.array(tokens, "<u4").tobytes()
        for tokens in ([5, 6], [7], [8, 9], [5, 6, 7, 300, 300, 300])
    ]
    rows = [(0, 2, 1, ids[1]), (0, 0, 2, ids[0]), (1, 0, 2, ids[2])]
    packed_df = create_df(
        spark, "sequence_id bigint, offset bigint, length bigint, ids binary", rows
    )
    assert_rows_equal(
        assemble_sequences(packed_df, 6, pad_id=300),
        [(0, [0, 2], 3, ids[3]), (1, [0], 2, ids[2])],
    )


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    chunks_df = create_df(
        spark,
        f"{CHUNKS_SCHEMA}, size int, number int, offset int",
        [(1, 0, 2, 7, 7, 7)] * 2,
    )
    assert_rows_equal(
        pack_pieces(chunks_df, 4), [(1, 0, 2, 7, 7, 0, 0), (1, 0, 2, 7, 7, 0, 2)]
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_df(spark, CHUNKS_SCHEMA, [(1, 0, 5), (2, 0, 0), (3, 0, None)]), 4
        )


def test_report_on_sample_data(spark, samples):
    chunks = packed_pieces(spark, samples / "sf0.01").collect()
    expected = expected_chunks(
        read_rows(samples / "sf0.01", "documents", "doc_id", "text"), 2048
    )
    assert_rows_equal(
        [chunk[:5] for chunk in chunks],
        [(*chunk[:3], zlib.crc32(chunk[4]), chunk[3]) for chunk in expected],
    )
    lengths = get_sequence_lengths(chunks)
    assert max(lengths) <= 2048 and sum(lengths) >= 0.985 * 2048 * len(lengths)
