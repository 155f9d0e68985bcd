"""Helpers for mapping Python functions over a text column in bounded chunks and encoding text as numeric arrays."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BATCH_BYTES = 2**23
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Each text counts as at least this many bytes, so the chunk size limit also caps the row count.
_MIN_TEXT_BYTES = 2**11
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read a vocabulary file from `path`, defaulting to `default_name` in the TOKENIZER_DIR directory."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def map_texts(
    text_col: Column | str,
    return_type: str,
    make_mapper: Callable[[], Callable[[list[str]], Sequence]],
    chunk_bytes: int = 2**19,
) -> Column:
    """Map each text to a value of `return_type` with an Arrow UDF. Null texts are passed as empty strings.

    Each task calls `make_mapper` once and applies the returned function to successive chunks of complete texts. Working
    memory therefore scales with the chunk size or the longest text, regardless of the session's batch size.

    Spark holds several off-heap copies of each batch it sends to Python, so this sets the session's Arrow batch limit
    to 8 MiB unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = None
        for batch in batches:
            mapper = mapper or make_mapper()
            for texts in _iter_text_chunks(batch, chunk_bytes):
                yield pa.array(mapper(texts), arrow_type)
            # Arrow's pool retains freed memory and workers are reused across tasks, so release it explicitly.
            pa.default_memory_pool().release_unused()

    return map_batches(F.coalesce(text_col, F.lit("")).cast("binary"))


def encode_characters(
    texts: list[str], encode_char: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of encoded characters for all texts, and the encoded length of each text.

    Each text is padded with one space on each side. `encode_char` is called once per distinct character.
    """
    code_points = np.frombuffer(
        f" {'  '.join(texts)} ".encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    lookup_table = np.bincount(code_points).astype(np.uint32)
    distinct_code_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_code_points] = [
        encode_char(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup_table[code_points], np.array([len(text) + 2 for text in texts])


def hash_ngrams(values: np.ndarray, n: int) -> np.ndarray:
    """Hash every n-gram of `values`, keeping the input's unsigned dtype. The high bits are the best mixed."""
    multiplier = np.uint64(_HASH_MULTIPLIER).astype(values.dtype)
    count = max(len(values) - n + 1, 0)
    hashes = np.full(count, n, values.dtype)
    for offset in range(n):
        hashes += values[offset : offset + count]
        hashes *= multiplier
        hashes ^= hashes >> 15
    return hashes * multiplier


def count_hashed_ngrams(
    values: np.ndarray, text_lengths: np.ndarray, ngram_sizes: Sequence[int], bits: int
) -> np.ndarray:
    """Return a matrix of n-gram counts with one row per text and one column for each of 2**bits hash buckets.

    `values` holds the concatenated texts, whose lengths are `text_lengths`. N-grams crossing a text boundary are ignored.
    """
    n_cells = len(text_lengths) << bits
    row_offsets = np.repeat(np.arange(len(text_lengths)) << bits, text_lengths)
    counts = np.zeros(n_cells + 1)
    for n in ngram_sizes:
        buckets = (hash_ngrams(values, n) >> (8 * values.itemsize - bits)).astype(
            np.intp
        )
        buckets += row_offsets[: len(buckets)]
        cross_boundary_idx = (
            np.cumsum(text_lengths)[:, None] - np.arange(1, n)
        ).ravel()
        buckets[
            cross_boundary_idx[
                (cross_boundary_idx >= 0) & (cross_boundary_idx < len(buckets))
            ]
        ] = n_cells
        counts += np.bincount(buckets, minlength=n_cells + 1)
    return counts[:n_cells].reshape(len(text_lengths), -1)


def hash_alphanumeric_words(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply `hash_words` to alphanumeric words, ignoring case and punctuation."""
    return hash_words(texts, str.isalnum)


def hash_words(
    texts: list[str], is_word_char: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flat arrays of 64-bit hashes and lengths for all case-folded words, and the word count of each text."""
    values, text_lengths = encode_characters(
        [text.casefold() for text in texts],
        lambda c: ord(c) + 1 if is_word_char(c) else 0,
    )
    word_mask = values != 0
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # A word's hash is the sum of the hashes of its (position, character) pairs.
    word_offsets = np.cumsum(lengths) - lengths
    char_hashes = (np.arange(lengths.sum()) - np.repeat(word_offsets, lengths)).view(
        np.uint64
    )
    char_hashes <<= 21
    char_hashes |= values[word_mask]
    for _ in range(2):
        char_hashes *= np.uint64(_HASH_MULTIPLIER)
        char_hashes ^= char_hashes >> 32
    return (
        np.add.reduceat(char_hashes, word_offsets),
        lengths,
        np.diff(np.searchsorted(starts, np.cumsum(text_lengths)), prepend=0),
    )


def _iter_text_chunks(batch: pa.Array, chunk_bytes: int) -> Iterator[list[str]]:
    texts, n_bytes = [], 0
    for value in batch:
        encoded = value.as_py()
        texts.append(encoded.decode(errors="replace"))
        n_bytes += max(len(encoded), _MIN_TEXT_BYTES)
        if n_bytes >= chunk_bytes:
            yield texts
            texts, n_bytes = [], 0
    if texts:
        yield texts
