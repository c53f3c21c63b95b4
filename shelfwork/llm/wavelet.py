"""Vectorized range successor queries on a wavelet tree.

The tree is stored level by level as a wavelet matrix (Claude et al., 2015). Each level stores one
bit of every value and stably partitions the values for the next level, zeros before ones.
"""

from __future__ import annotations

import numpy as np

from shelfwork.llm.arrays import lengths_to_offsets

NO_SUCCESSOR = 1 << 62


class WaveletTree:
    """A wavelet tree over non-negative integers, using two bits of storage per input bit."""

    def __init__(self, values: np.ndarray):
        self._levels: list[_Level] = []
        for bit in reversed(range(int(values.max(initial=1)).bit_length())):
            is_set = values & (1 << bit) != 0
            self._levels.append(_Level(bit, is_set))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def successors(self, ranges: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
        """Return each range's smallest value at or above its lower bound, or `NO_SUCCESSOR`.

        `ranges` has a row of start positions and a row of exclusive ends. One traversal follows
        the bits of the lower bound. A second finds the minimum of the last non-empty right subtree
        that the first skipped, which is the successor if the bound itself is absent.
        """
        exact = np.where(lower_bounds >> len(self._levels), 0, ranges)
        fallback = np.zeros_like(ranges)
        fallback_value = np.zeros_like(lower_bounds)
        for level in self._levels:
            left, right = level.children(fallback)
            goes_left = _is_non_empty(left)
            fallback = np.where(goes_left, left, right)
            fallback_value = 2 * fallback_value + ~goes_left

            left, right = level.children(exact)
            goes_left = lower_bounds >> level.bit & 1 == 0
            skips_right = goes_left & _is_non_empty(right)
            fallback = np.where(skips_right, right, fallback)
            fallback_value = np.where(
                skips_right, lower_bounds >> level.bit | 1, fallback_value
            )
            exact = np.where(goes_left, left, right)
        return np.select(
            [_is_non_empty(exact), _is_non_empty(fallback)],
            [lower_bounds, fallback_value],
            NO_SUCCESSOR,
        )


class _Level:
    """A packed bit vector of one `bit` per value, with cumulative popcounts for rank queries."""

    def __init__(self, bit: int, is_set: np.ndarray):
        packed = np.packbits(is_set, bitorder="little")
        self.bit = bit
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self._zeros = len(is_set) - self._ones_before[-1]

    def children(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions to the zero (left) and one (right) partitions of the next level."""
        word_index = positions >> 6
        prefix_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        ones_rank = self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & prefix_mask
        )
        return positions - ones_rank, self._zeros + ones_rank


def _is_non_empty(ranges: np.ndarray) -> np.ndarray:
    return ranges[0] < ranges[1]
