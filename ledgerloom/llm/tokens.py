"""Tokenize documents and split the token ids into pieces that each fit a training sequence."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from ledgerloom.llm.documents import text_bytes
from ledgerloom.llm.kernels import offsets, chunk_bounds, iter_chunks

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
# Bytes of input text per dictionary of distinct words, and per output batch returned to Spark, respectively.
_VOCABULARY_BYTES = 2**24
_CHUNK_BYTES = 2**20
# Per-worker cache size for words and their ids. Frequent words appear early; words that do not fit are re-encoded.
_WORD_CACHE_BYTES = 40 * 2**20
_WORDS_PER_CALL = 128
# Delimiter between words that are encoded in a single tokenizer call.
_SEPARATOR = b"\0"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split the ids into pieces of at most `max_tokens`.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `ids`
    (binary-encoded as `TOKEN_ID_DTYPE`). Other columns are dropped. Null or empty text yields a single piece
    containing only `end_id`, and duplicate rows yield duplicate pieces.

    `tokenizer_file` is a JSON file for the `tokenizers` library and is read only on the driver. Set
    `by_word` if the tokenizer drops whitespace and no token spans it: each worker then encodes a word once
    and caches the result, which produces the same ids several times faster.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    end_marker = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    piece_bytes = max_tokens * TOKEN_ID_DTYPE.itemsize

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Cache the encoder in the broadcast value, which each Python worker reuses across tasks.
        if (encode := broadcast_state.value.get("encode")) is None:
            encode = broadcast_state.value["encode"] = _build_encoder(
                broadcast_state.value["definition"], by_word
            )
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for chunk in encode(batch["text"]):
                rows = []
                for encoded in chunk:
                    doc_id, ids = next(doc_ids), encoded + end_marker
                    for offset in range(0, len(ids), piece_bytes):
                        piece = ids[offset : offset + piece_bytes]
                        rows.append(
                            (
                                doc_id,
                                *(
                                    size // TOKEN_ID_DTYPE.itemsize
                                    for size in (offset, len(piece), len(ids))
                                ),
                                piece,
                            )
                        )
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], _PIECE_SCHEMA
                )
        # Release unused memory, or each of an executor's idle workers would retain its freed Arrow buffers.
        pa.default_memory_pool().release_unused()

    texts_df = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


class CachedWordEncoder:
    """Encodes texts word by word, caching up to `capacity` bytes of words and their token ids across calls."""

    def __init__(self, tokenizer: Tokenizer, capacity: int = _WORD_CACHE_BYTES) -> None:
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """Yield the token ids of each text, one chunk of texts at a time."""
        for batch_start, batch_size in chunk_bounds(texts, _VOCABULARY_BYTES):
            text_batch = texts.slice(batch_start, batch_size)
            word_offsets, words = _split_words(text_batch)
            word_ids = self._ids_of(words.dictionary.cast(pa.binary()))
            for chunk_start, chunk_size in chunk_bounds(text_batch, _CHUNK_BYTES):
                chunk_offsets = word_offsets[chunk_start : chunk_start + chunk_size + 1]
                ids = word_ids.take(words.indices[chunk_offsets[0] : chunk_offsets[-1]])
                yield pc.binary_join(
                    pa.ListArray.from_arrays(chunk_offsets - chunk_offsets[0], ids), b""
                ).to_pylist()

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        # Arrow builds its hash table from the second argument, so pass the cache first: it quickly becomes the larger side.
        match_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        is_miss, ids = cache_indices < 0, self._ids
        cache_indices = np.where(
            is_miss, len(ids) + np.cumsum(is_miss) - 1, cache_indices
        )
        if len(uncached_words := distinct_words.filter(is_miss)):
            ids = pa.concat_arrays(
                [ids, _encode_words(self._tokenizer, uncached_words)]
            )
            if (
                self._words.nbytes + uncached_words.nbytes + ids.nbytes
                <= self._capacity
            ):
                self._words, self._ids = (
                    pa.concat_arrays([self._words, uncached_words]),
                    ids,
                )
        return ids.take(cache_indices)


def _build_encoder(
    tokenizer_json: str, by_word: bool
) -> Callable[[pa.Array], Iterator[list[bytes]]]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        CachedWordEncoder(tokenizer).encode
        if by_word
        else partial(_encode_full_texts, tokenizer)
    )


def _encode(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    # A single-item fast batch skips offset tracking and leaves parallelism to Spark.
    (encoding,) = tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )
    return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[list[bytes]]:
    for _, chunk in iter_chunks(texts, _CHUNK_BYTES):
        yield [_encode(tokenizer, text).tobytes() for text in chunk]


def _split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the offset of each text's first word and the dictionary-encoded words of all texts."""
    words = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
    return words.offsets.to_numpy(), words.values.dictionary_encode()


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode words in batches to reduce call overhead, falling back to one call per word if the separator id is ambiguous."""
    separator_ids = _encode(tokenizer, _SEPARATOR)
    parts = []
    for offset in range(0, len(words), _WORDS_PER_CALL):
        word_batch = words.slice(offset, _WORDS_PER_CALL).to_pylist()
        ids = _encode(tokenizer, (b" %b " % _SEPARATOR).join([*word_batch, b""]))
        if len(separator_ids) == 1 and len(
            word_ends := np.flatnonzero(ids == separator_ids[0])
        ) == len(word_batch):
            parts.append(
                (np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1)
            )
        else:
            parts += [
                (ids, [len(ids)])
                for ids in (_encode(tokenizer, word) for word in word_batch)
            ]
    ids, lengths = map(np.concatenate, zip(*parts))
    byte_offsets = (offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(words), [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    )
