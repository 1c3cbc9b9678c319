"""Shared tokenization utilities: token id storage, vocabulary paths, and a cache of encoded words.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers. This is the format that training code
memory-maps, and it lets each sequence pass through Arrow and Parquet as a single value.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, octet_length

from dealmill.llm.arrays import binary_array, flatten_bytes, iter_text_slices

ID_TYPE = np.dtype("<u4")

# GPT-2 pre-tokenization pattern: contraction suffixes, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can end a UTF-8 whitespace character. All whitespace code points are below U+3001.
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_CACHE_BYTES = 24 << 20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def id_count(ids: Column | str) -> Column:
    """Return the number of token ids in a binary value."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")


def id_array(ids: Column | str) -> Column:
    """Unpack binary token ids into an integer array. Null becomes an empty array."""

    @arrow_udf("array<int>")
    def unpack_ids(values: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(values)
        return pa.ListArray.from_arrays(
            (offsets // ID_TYPE.itemsize).astype(np.int32), data.view("<i4")
        )

    return unpack_ids(ids)


class WordCache:
    """Encodes texts word by word, calling ``encode_words`` only for cache misses.

    A word starts at a space that follows a non-whitespace character. ``SPLIT_PATTERN`` never matches or looks ahead
    across such a boundary, so concatenating the words' ids is equivalent to encoding the whole text.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], list[bytes]]):
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        return pa.concat_arrays(
            [self._encode_slice(text_slice) for text_slice in iter_text_slices(texts)]
        )

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        before_space = np.flatnonzero(data[1:] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[before_space[~_MAY_END_SPACE[data[before_space]]] + 1] = (
            is_boundary[text_offsets]
        ) = True
        word_offsets = np.flatnonzero(is_boundary)

        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        # Workers are reused across tasks, and Arrow's allocator would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()
        return binary_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words. The cache uses Arrow arrays, a third of the size of a dict."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        encoded = pa.array(
            self._encode_words(misses.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, encoded])
        return self._ids.take(cache_indices)
