"""Approximate nearest neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A learned rotation (iterative quantisation; Gong and Lazebnik, 2011) maps each normalised vector to a binary code. The
code is split into m substrings, each indexed in its own hash table. By the pigeonhole principle, two codes within
Hamming distance m * d + t differ by at most d bits in one of the first t + 1 substrings, or by fewer than d bits in
another. Probing up to those distances therefore retrieves every code within the radius. Each query expands its search
radius until it has enough candidates, which are then reranked by exact inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, xxhash64

from dealmill.llm.arrays import lengths_to_offsets, ranges, run_starts
from dealmill.llm.vectors import (
    Arrays,
    as_matrix,
    most_common_length,
    largest_magnitude,
    search_in_tiles,
    valid_vectors,
)

_ROTATION_STEPS = 20
# Binary codes only capture direction, so rows whose norms differ by more than this factor use separate indexes.
_NORM_RANGE = 1.25


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    rerank_factor: int = 20,
    substrings: int = 24,
    substring_bits: int = 12,
    training_rows: int = 5_000,
    exclude_own: bool = True,
    segment_rows: int = 32_768,
    block_queries: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate top ``k`` rows per query as ``query_id``, 1-based ``rank``, ``id_column`` and ``score``.

    The score is the double-precision inner product of the original vectors. Ties are broken by ascending id. Every row
    is indexed; only the rotation is fitted on a sample, of at most ``training_rows`` rows. In each segment, a query
    reranks all rows within the smallest Hamming radius containing ``rerank_factor * k`` candidates. ``rerank_factor``
    and ``substrings`` trade speed for recall. ``exclude_own`` excludes the row with the same id as the query.

    Rows with a null id are dropped, as are vectors that are null, empty, zero, contain a null or non-finite component,
    or do not match the most common dimension in ``vectors``. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Other columns are ignored. The result is empty if there are no candidates.
    """
    if substrings % 4 or not 1 <= substring_bits <= 16:
        raise ValueError(
            "The substrings must be a multiple of four, of 1 to 16 bits each."
        )
    is_nonzero = largest_magnitude("vector") > 0
    vectors, queries = (
        valid_vectors(df, id_column, vector_column).where(is_nonzero)
        for df in (vectors, queries)
    )
    dimension, num_rows = most_common_length(vectors)
    sample = (
        vectors.where(array_size("vector") == dimension)
        .orderBy(xxhash64("id"), "vector")
        .limit(training_rows)
    )
    coder = BinaryCoder.fit(
        as_matrix(sample.toArrow(), dimension)[1], substrings, substring_bits
    )

    def search_segment(
        index: Arrays, ids: np.ndarray, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        buckets = [
            (
                start,
                MultiIndex(
                    index["codes"][start:stop],
                    substring_bits,
                    index["postings"][:, start:stop],
                ),
            )
            for start, stop in pairwise(index["ranges"])
        ]
        for query_id, vector, code in zip(
            ids, matrix.astype(np.float64), coder.encode(matrix)
        ):
            candidates = np.concatenate(
                [
                    start + bucket.nearest(code, rerank_factor * k + 1)
                    for start, bucket in buckets
                ]
            )
            if exclude_own:
                candidates = candidates[index["ids"][candidates] != query_id]
            # Sum sequentially so identical vectors get identical scores regardless of their position.
            scores = np.cumsum(index["vectors"][candidates] * vector, axis=1)[:, -1]
            top_k = np.lexsort((index["ids"][candidates], -scores))[:k]
            yield index["ids"][candidates[top_k]], scores[top_k]

    return search_in_tiles(
        vectors,
        queries,
        lambda ids, matrix: _build_index(ids, matrix, coder),
        search_segment,
        length=dimension,
        segments=math.ceil(num_rows / segment_rows),
        block_queries=block_queries,
        k=k,
        score_type=pa.float64(),
    ).withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes vectors as binary codes by normalising, centring and rotating them, then taking the signs."""

    centre: np.ndarray
    rotation: np.ndarray
    substring_bits: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        substrings: int,
        substring_bits: int,
        steps: int = _ROTATION_STEPS,
    ) -> BinaryCoder:
        """Fit by iterative quantisation: alternately binarise the rotated sample and refit the rotation to the codes.

        The rotation is semi-orthogonal, so the code length may be larger or smaller than the vector dimension.
        """
        unit_vectors = np.unique(_normalize_rows(sample), axis=0)
        centre = unit_vectors.sum(axis=0) / (len(unit_vectors) + 1)
        centred = (unit_vectors - centre).astype(np.float32)
        random_matrix = np.random.default_rng(0).normal(
            size=(sample.shape[1], substrings * substring_bits)
        )
        rotation = _nearest_rotation(random_matrix)
        for _ in range(steps):
            signs = np.sign(centred @ rotation.astype(np.float32))
            # Add the previous rotation to regularise directions that a small sample leaves underdetermined.
            rotation = _nearest_rotation(centred.T @ signs + rotation)
        return cls(centre, rotation, substring_bits)

    def encode(self, matrix: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of binary code substrings."""
        codes = []
        for batch in np.array_split(matrix, len(matrix) // 4096 + 1):
            bits = (_normalize_rows(batch) - self.centre) @ self.rotation > 0
            weights = 1 << np.arange(self.substring_bits, dtype=np.uint16)
            codes.append(bits.reshape(len(batch), -1, self.substring_bits) @ weights)
        return np.concatenate(codes)


class MultiIndex:
    """Binary code index with one hash table per substring. ``postings[t]`` holds row indices sorted by substring t."""

    def __init__(self, codes: np.ndarray, substring_bits: int, postings: np.ndarray):
        self._rows, self._tables = codes.shape
        self._words = np.ascontiguousarray(
            np.ascontiguousarray(codes).view(np.uint64).T
        )
        self._postings = postings.ravel().astype(np.int64)
        self._table_starts = np.arange(self._tables) << substring_bits
        self._sizes = np.bincount(
            (codes + self._table_starts).ravel(),
            minlength=self._tables << substring_bits,
        )
        self._offsets = lengths_to_offsets(self._sizes)
        masks = np.arange(1 << substring_bits)
        self._flips = [
            masks[np.bitwise_count(masks) == num_flips]
            for num_flips in range(substring_bits + 1)
        ]

    @staticmethod
    def postings_of(codes: np.ndarray) -> np.ndarray:
        return np.argsort(codes.T, axis=1, kind="stable").astype(
            np.min_scalar_type(len(codes))
        )

    def nearest(self, code: np.ndarray, min_count: int) -> np.ndarray:
        """Return all rows within the smallest Hamming radius of ``code`` that contains at least ``min_count`` rows."""
        if self._rows <= min_count:
            return np.arange(self._rows)
        radius = self._tables * (len(self._flips) - 1)
        unseen = np.ones(self._rows, bool)
        rows = np.empty(0, np.int64)
        distances = np.empty(0, np.uint16)
        for num_flips, flip_masks in enumerate(self._flips):
            num_tables = min(self._tables, radius - self._tables * num_flips + 1)
            if num_tables <= 0:
                break
            probes = (
                (code[:num_tables] + self._table_starts[:num_tables])[:, None]
                ^ flip_masks
            ).ravel()
            previously_unseen = unseen.copy()
            unseen[
                self._postings[ranges(self._offsets[probes], self._sizes[probes])]
            ] = False
            new_rows = np.flatnonzero(previously_unseen != unseen)
            rows = np.append(rows, new_rows)
            distances = np.append(distances, self._distances(code, new_rows))
            if len(rows) >= min_count:
                radius = int(np.partition(distances, min_count - 1)[min_count - 1])
                rows = rows[distances <= radius]
                distances = distances[distances <= radius]
        return rows

    def _distances(self, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
        distances = np.zeros(len(rows), np.uint16)
        for words, query_word in zip(self._words, code.view(np.uint64)):
            distances += np.bitwise_count(words[rows] ^ query_word)
        return distances


def _build_index(ids: np.ndarray, matrix: np.ndarray, coder: BinaryCoder) -> Arrays:
    """Bucket a segment's rows by descending norm and index each bucket. ``ranges`` holds the bucket offsets."""
    log_norms = np.log(_norms(matrix))
    bucket_ids = (log_norms.max() - log_norms) // math.log(_NORM_RANGE)
    order = np.argsort(bucket_ids, kind="stable")
    offsets = np.append(np.flatnonzero(run_starts(bucket_ids[order])), len(order))
    codes = coder.encode(matrix[order])
    postings = np.hstack(
        [MultiIndex.postings_of(codes[start:stop]) for start, stop in pairwise(offsets)]
    )
    return {
        "ids": ids[order],
        "vectors": matrix[order],
        "codes": codes,
        "postings": postings,
        "ranges": offsets,
    }


def _norms(matrix: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row, rescaling first to avoid overflow and underflow when squaring."""
    max_abs = np.abs(matrix).max(axis=1).astype(np.float64)
    return max_abs * np.linalg.norm(matrix / max_abs[:, None], axis=1)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _norms(matrix)[:, None]


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
