"""Batch tokenization that caches token ids per word when doing so does not change the result."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

ID_TYPE = np.dtype("<u4")

# Mask of byte values that cannot start a UTF-8 whitespace character.
_IS_WORD_START_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3)
)
_WORDS_PER_CALL = 256
_REMEMBERED_BYTES = 12 * 2**20


def make_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """Build a function that encodes texts as token ids, adding no special tokens and treating any as plain text."""
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs a task on every core.
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> np.ndarray:
        return np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    if not _splits_before_words(tokenizer):
        return lambda texts: [encode(text).tobytes() for text in texts]

    # Each character of a byte-level token represents one input byte.
    token_lengths = np.array(
        [len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())]
    )

    def encode_words(words: pa.Array) -> pa.Array:
        """Return the token ids of each word, batching space-prefixed words and splitting their ids by byte length."""
        data, offsets = _get_binary_buffers(words)
        starts = offsets[:-1]
        continues_batch = np.isin(starts, _spaces_before_words(data)) & (
            np.diff(offsets) > 1
        )
        continues_batch[::_WORDS_PER_CALL] = False
        batch_ranges = pairwise([*starts[~continues_batch], offsets[-1]])
        ids = np.concatenate(
            [
                encode(""),
                *(encode(str(data[start:end], "utf-8")) for start, end in batch_ranges),
            ]
        )
        return _build_binary_array(
            ids.tobytes(),
            ID_TYPE.itemsize
            * np.searchsorted(np.cumsum(token_lengths[ids]), offsets, "right"),
        )

    cached_words = cached_ids = empty = pa.array([], pa.large_binary())

    def encode_with_cache(texts: list[str]) -> list[bytes]:
        nonlocal cached_words, cached_ids
        if cached_words.nbytes > _REMEMBERED_BYTES:
            cached_words = cached_ids = empty
        words, text_offsets = _split_words([text.encode() for text in texts])
        n_cached, dict_array = (
            len(cached_words),
            pa.concat_arrays([cached_words, words]).dictionary_encode(),
        )
        cached_words, cached_ids = dict_array.dictionary, pa.concat_arrays(
            [cached_ids, encode_words(dict_array.dictionary[n_cached:])]
        )
        all_ids, word_offsets = _get_binary_buffers(
            cached_ids.take(dict_array.indices[n_cached:])
        )
        return [
            bytes(all_ids[start:end])
            for start, end in pairwise(word_offsets[text_offsets])
        ]

    return encode_with_cache


def _splits_before_words(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer preserves every input byte and always starts a token at the space before a word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    )


def _split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split before each word's leading space. Return the flat word array and the offsets delimiting each text in it."""
    data = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[_spaces_before_words(data)] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _build_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _spaces_before_words(text: bytes | memoryview) -> np.ndarray:
    byte_values = np.frombuffer(text, np.uint8)
    space_offsets = np.flatnonzero(byte_values[:-1] == ord(" "))
    return space_offsets[_IS_WORD_START_BYTE[byte_values[space_offsets + 1]]]


def _build_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _get_binary_buffers(array: pa.Array) -> tuple[memoryview, np.ndarray]:
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, array.offset + len(array) + 1)[
        array.offset :
    ]
    return memoryview(data_buffer)[offsets[0] : offsets[-1]], offsets - offsets[0]
