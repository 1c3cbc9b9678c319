"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

The sample suffixes, those starting at covered positions, are ranked up front. For any two suffixes there is a shift
smaller than ``PERIOD`` that moves both to covered positions, so two rank lookups break a tie regardless of the common
prefix length. Suffixes can therefore be sorted one bucket at a time, using memory proportional to the bucket size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from dealmill.llm.arrays import run_starts, sliding_uint64

# A perfect difference cover: every remainder modulo the period is the difference of two of its members.
PERIOD = 21
COVER = (0, 1, 4, 14, 16)

# For each pair of remainders, the smallest shift that moves both into the cover.
_SHIFTS = np.array(
    [
        min(
            shift
            for shift in range(PERIOD)
            if (a + shift) % PERIOD in COVER and (b + shift) % PERIOD in COVER
        )
        for a in range(PERIOD)
        for b in range(PERIOD)
    ]
)
# Number of covered positions before each position, over two periods.
_COVERED_BEFORE = np.array(
    [
        sum(p % PERIOD in COVER for p in range(position))
        for position in range(2 * PERIOD)
    ]
)
_SAMPLES_PER_SPLITTER = 32


class SuffixSorter:
    """Sorts the suffixes of a text smaller than 4 GB. A suffix that is a prefix of another sorts first."""

    def __init__(self, text: np.ndarray):
        self._words = sliding_uint64(text, 2 * PERIOD, ">")
        self._ranks = self._rank_sample(len(text))

    def buckets(
        self, positions: np.ndarray, bucket_size: int = 1 << 16
    ) -> Iterator[np.ndarray]:
        """Yield indices into ``positions`` (which must be distinct) in suffix order, about ``bucket_size`` at a time."""
        num_buckets = -(-len(positions) // bucket_size)
        sample = positions[:: max(1, bucket_size // _SAMPLES_PER_SPLITTER)]
        splitters = sample[self._sorted(sample)][
            np.arange(1, num_buckets) * len(sample) // max(num_buckets, 1)
        ]
        bucket_ids = self._splitters_before(positions, splitters)
        for bucket in range(num_buckets):
            members = np.flatnonzero(bucket_ids == bucket)
            if len(members):
                yield members[self._sorted(positions[members])]

    def _rank_sample(self, size: int) -> np.ndarray:
        """Rank the sample suffixes by prefix doubling. Stepping by whole periods always lands on a covered position."""
        positions = (np.arange(0, size, PERIOD)[:, None] + COVER).ravel()
        positions = positions[positions < size]
        ties = self._by_prefix(positions, PERIOD)
        # Positions past the end of the text get decreasing negative ranks, so they sort before all others.
        ranks = np.concatenate(
            [
                np.empty(len(positions), np.int32),
                -np.arange(1, 2 * len(COVER), dtype=np.int32),
            ]
        )
        slots = np.arange(len(positions))
        step = len(COVER)
        while True:
            ranks[ties.order[slots]] = slots
            ranks[ties.members] = np.repeat(ties.slots[ties.heads], ties.sizes)
            if not ties:
                return ranks
            slots = ties.slots
            next_indices = ties.members + step
            distance_to_end = len(positions) - 1 - next_indices
            ties.refine(
                step
                + np.where(
                    distance_to_end < 0,
                    distance_to_end,
                    ranks.take(next_indices, mode="clip"),
                )
            )
            step *= 2

    def _sorted(self, positions: np.ndarray) -> np.ndarray:
        """Argsort suffixes by prefix, then break ties with a quicksort on sample ranks, vectorized across groups."""
        ties = self._by_prefix(positions, PERIOD - 1)
        while ties:
            tied, sizes = positions[ties.members], ties.sizes
            pivots = np.repeat(tied[ties.heads + sizes // 2], sizes)
            ties.refine(1 + np.sign(self._rank_difference(tied, pivots)))
        return ties.order

    def _by_prefix(self, positions: np.ndarray, depth: int) -> _TieGroups:
        ties = _TieGroups(self._words[positions].astype(np.uint64))
        for offset in range(8, depth, 4):
            ties.refine(self._words[offset:][positions[ties.members]] >> 32)
        return ties

    def _rank_difference(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a negative value where suffix ``a`` sorts before ``b``. Their first ``PERIOD - 1`` bytes must match."""
        periods_a, periods_b = a // PERIOD, b // PERIOD
        remainder_a = a - PERIOD * periods_a
        remainder_b = b - PERIOD * periods_b
        shift = _SHIFTS[PERIOD * remainder_a + remainder_b]
        rank_a = self._ranks[
            len(COVER) * periods_a + _COVERED_BEFORE[remainder_a + shift]
        ]
        rank_b = self._ranks[
            len(COVER) * periods_b + _COVERED_BEFORE[remainder_b + shift]
        ]
        return rank_a - rank_b

    def _comes_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        is_less = self._rank_difference(a, b) < 0
        for offset in reversed(range(0, PERIOD, 8)):
            word_a = self._words[a + offset]
            word_b = self._words[b + offset]
            is_less = np.where(word_a == word_b, is_less, word_a < word_b)
        return is_less

    def _splitters_before(
        self, positions: np.ndarray, splitters: np.ndarray
    ) -> np.ndarray:
        """Return each suffix's bucket index. The first 8 bytes usually suffice; ties are resolved by binary search."""
        words, splitter_words = (
            self._words[starts].astype(np.uint64) for starts in (positions, splitters)
        )
        low = np.searchsorted(splitter_words, words)
        unresolved = np.flatnonzero(
            np.append(splitter_words, np.uint64(0))[low] == words
        )
        high = np.searchsorted(splitter_words, words[unresolved], "right")
        while (active := low[unresolved] < high).any():
            unresolved = unresolved[active]
            high = high[active]
            middle = (low[unresolved] + high) // 2
            after_splitter = self._comes_before(
                splitters[middle], positions[unresolved]
            )
            low[unresolved[after_splitter]] = middle[after_splitter] + 1
            high = np.where(after_splitter, high, middle)
        return low


class _TieGroups:
    """Tracks ties in a multi-pass sort. The ``members`` at ``slots`` are still tied, in groups starting at ``heads``."""

    def __init__(self, keys: np.ndarray):
        self.order = self.members = np.argsort(keys)
        self.slots = np.arange(len(keys))
        self._drop_settled(keys[self.order])

    def __bool__(self) -> bool:
        return len(self.slots) > 0

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.heads, append=len(self.slots))

    def refine(self, keys: np.ndarray) -> None:
        """Sort within each tie group, given one key of at most 32 bits per member."""
        keys = np.cumsum(self._is_head) << 32 | keys.astype(np.int64)
        permutation = np.argsort(keys, kind="stable")
        self.order[self.slots] = self.members = self.members[permutation]
        self._drop_settled(keys[permutation])

    def _drop_settled(self, keys: np.ndarray) -> None:
        is_head = run_starts(keys)
        tied = np.flatnonzero(~(is_head & np.roll(is_head, -1)))
        self.slots, self.members, self._is_head = (
            self.slots[tied],
            self.members[tied],
            is_head[tied],
        )
        self.heads = np.flatnonzero(self._is_head)
