"""Exact top-k inner product search on a bit-sliced index.

Each quantised component is stored as *bit slices*: one bitmap over the rows per bit position. A query sums shifted
copies of those slices with bitwise full adders, 64 rows per word, to produce the bit slices of all scores. Scanning
them from the most significant bit down selects the top k rows without materializing the scores of the other rows.

Reference: Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic", 2001.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealmill.llm.vectors import (
    Arrays,
    most_common_length,
    search_in_tiles,
    valid_vectors,
)

_LONG = np.iinfo(np.int64)
_LARGEST_COMPONENT = 2.0**61


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: float = 1024,
    *,
    exclude_own: bool = True,
    segment_rows: int = 32_768,
    block_queries: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` rows per query as ``query_id``, 1-based ``rank``, ``id_column`` and ``score``.

    Each component x is quantised to floor(scale * x), and the score is the exact inner product of the quantised
    vectors. Ties are broken by ascending id. ``exclude_own`` excludes the row with the same id as the query.

    Rows with a null id are dropped, as are vectors that are null, empty, contain a null or non-finite component, or do
    not match the most common dimension in ``vectors``. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Quantised values are clamped to +/- 2 ** 61 and scores to the int64 range. Other columns are
    ignored. The result is empty if there are no candidates.
    """
    vectors, queries = (
        valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    dimension, num_rows = most_common_length(vectors)

    def build_segment(ids: np.ndarray, matrix: np.ndarray) -> Arrays:
        return build_index(ids, quantise(matrix, scale))

    def search_segment(
        index: Arrays, ids: np.ndarray, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        segment = BitSlicedSegment(index)
        for query_id, weights in zip(ids, quantise(matrix, scale)):
            yield segment.top(weights, k, query_id if exclude_own else None)

    return search_in_tiles(
        vectors,
        queries,
        build_segment,
        search_segment,
        length=dimension,
        segments=math.ceil(num_rows / segment_rows),
        block_queries=block_queries,
        k=k,
        score_type=pa.int64(),
    ).withColumnRenamed("id", id_column)


def quantise(matrix: np.ndarray, scale: float) -> np.ndarray:
    bound = _LARGEST_COMPONENT / scale
    return np.floor(scale * matrix.astype(np.float64).clip(-bound, bound)).astype(
        np.int64
    )


def build_index(ids: np.ndarray, values: np.ndarray) -> Arrays:
    """Build a bit-sliced index from quantised vectors.

    ``slices[b, d]`` is the bitmap of rows with bit b set in component d, after subtracting its minimum, ``lowest[d]``.
    """
    min_values = values.min(axis=0)
    deltas = np.ascontiguousarray((values - min_values).T)
    num_bits = max(1, int(deltas.max()).bit_length())
    return {
        "ids": ids,
        "lowest": min_values,
        "slices": np.stack(
            [_pack_bitmaps(deltas >> bit & 1) for bit in range(num_bits)]
        ),
    }


class BitSlicedSegment:
    """Top-k search over the bit-sliced index of one segment. Rows must be sorted by ascending id."""

    def __init__(self, index: Arrays):
        self._ids = index["ids"]
        self._lowest = index["lowest"].tolist()
        self._digits, self._length, self._words = index["slices"].shape
        # Negative weights use the complemented slices, so every term of the sum is non-negative.
        self._slices = np.concatenate([index["slices"], ~index["slices"]], axis=1)

    def top(
        self, weights: np.ndarray, k: int, excluded_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows, in no particular order."""
        sum_slices = self._weighted_sum(weights)
        selected = np.zeros(self._words, np.uint64)
        tied = _pack_bitmaps(self._ids != excluded_id)
        for bit_slice in reversed(sum_slices):
            candidates = selected | tied & bit_slice
            if np.bitwise_count(candidates).sum() > k:
                tied &= bit_slice
            else:
                selected, tied = candidates, tied & ~bit_slice
        # Fill the remaining slots from the rows tied at the cutoff score, smallest id first.
        selected_rows = _rows(selected)
        rows = np.concatenate([selected_rows, _rows(tied)[: k - len(selected_rows)]])
        return self._ids[rows], self._scores(sum_slices, rows, weights)

    def _weighted_sum(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return the bit slices of the weighted sum, least significant first. Each set weight bit adds one term."""
        magnitudes = np.abs(weights)
        shift_count = int(magnitudes.max()).bit_length()
        shifts, components = np.nonzero(
            magnitudes >> np.arange(shift_count)[:, None] & 1
        )
        components = components + self._length * (weights[components] < 0)
        sum_slices, carries = [], []
        while carries or len(sum_slices) < shift_count + self._digits:
            bits = len(sum_slices) - shifts
            in_range = (bits >= 0) & (bits < self._digits)
            total, carries = _add_bitmaps(
                np.concatenate(
                    [self._slices[bits[in_range], components[in_range]], *carries]
                )
            )
            sum_slices.append(total)
        return sum_slices

    def _scores(
        self, sum_slices: list[np.ndarray], rows: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Decode the scores of ``rows``, correcting for the subtracted minimums and the complemented slices."""
        max_delta = (1 << self._digits) - 1
        offset = sum(
            weight * (low + max_delta * (weight < 0))
            for weight, low in zip(weights.tolist(), self._lowest)
        )
        bits = np.stack(sum_slices)[:, rows // 64] >> (rows % 64).astype(np.uint64) & 1
        packed = np.packbits(bits.T.astype(bool), axis=1, bitorder="little")
        scores = (
            offset + int.from_bytes(sum_bytes.tobytes(), "little")
            for sum_bytes in packed
        )
        return np.array(
            [min(max(score, _LONG.min), _LONG.max) for score in scores], np.int64
        )


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add the bitmaps of one bit position with a carry-save adder tree, returning the sum slice and the carries."""
    carries = []
    while len(bitmaps) > 2:
        third = len(bitmaps) // 3
        a = bitmaps[:third]
        b = bitmaps[third : 2 * third]
        c = bitmaps[2 * third : 3 * third]
        carry = a & b
        a ^= b
        carry |= a & c
        c ^= a
        carries.append(carry)
        bitmaps = bitmaps[2 * third :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps, axis=0), carries


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )
