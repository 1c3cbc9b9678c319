"""Tokenize a batch of texts into words stored as flat arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from dealmill.llm.arrays import binary_array, flatten_bytes, mix64, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"


class Words:
    """A batch of texts split into words on the bytes in ``separators``, with A-Z lowercased.

    Word ``i`` belongs to text ``rows[i]``, starts at byte ``starts[i]`` of the batch, and has the batch-local
    dictionary code ``codes[i]``. Text ``t`` contains the words in ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
    ):
        data, text_offsets = flatten_bytes(texts)
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        in_word = data != ord(" ")
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False

        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self.starts
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        encoded = binary_array(
            data[in_word], lengths_to_offsets(self.lengths)
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self._distinct = encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        distinct = self._distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[self.codes]

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each shingle of ``width`` words, and the offsets of each text's shingles.

        A shorter text yields a single shingle of all its words, and a text without words yields none.
        """
        columns, offsets = self._shingle_columns(self.hashes(), width)
        hashes = np.zeros(offsets[-1], np.uint64)
        for column in columns:
            hashes = mix64(hashes + column)
        return hashes, offsets

    def shingle_codes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``shingle_hashes``, but return small, collision-free dictionary codes that are local to the batch."""
        columns, offsets = self._shingle_columns(self.codes.astype(np.int64) + 1, width)
        codes = next(columns)
        for column in columns:
            codes = (
                pa.array(codes << 32 | column)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        return codes, offsets

    def _shingle_columns(self, values: np.ndarray, width: int):
        """Return one array of values per position in a shingle, zero-padded past the end of a text, and the offsets."""
        sizes = np.diff(self.offsets)
        counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
        offsets = lengths_to_offsets(counts)
        starts = np.repeat(self.offsets[:-1] - offsets[:-1], counts) + np.arange(
            offsets[-1]
        )
        text_sizes = np.repeat(sizes, counts)
        return (
            values.take(starts + i, mode="clip") * (i < text_sizes)
            for i in range(width)
        ), offsets
