"""Random 1-D projections for cosine LSH: sort keys, candidate pairs and collision counting.

Two vectors collide on a projection if each falls in the window centred on the other (Huang et al.,
"Query-aware locality-sensitive hashing", 2015). The minimum collision count for a similar pair is
derived from the binomial distribution of a pair exactly at the threshold.

A window on a single projection contains a third of all vectors, so each *sort* combines several:
the signs of some projections define a *cell*, and the quantized position on one more orders it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from statistics import NormalDist

import numpy as np

from shelfwork.llm.arrays import concat_ranges

# Probability that a pair exactly at the threshold collides on a single projection.
_COLLISION_RATE = 0.9
# Positions are quantized to one byte. Unit vectors project to standard normal values.
_STEPS_PER_UNIT = 32
_MAX_SPLIT_DEPTH = 31
_PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class CosineLSHConfig:
    """Similarity threshold and search settings for near-duplicate vector detection.

    A pair with cosine similarity `threshold` is missed with probability at most `miss_rate`, split
    evenly between the sorts and collision counting. More similar pairs are missed far less often.
    Cells hold about `cell_size` vectors. `block_size` bounds task memory for oversized cells.
    """

    threshold: float = 0.93
    projections: int = 64
    miss_rate: float = 1e-6
    cell_size: int = 256
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                f"the threshold and miss rate must lie between 0 and 1: {self}"
            )
        if min(self.projections, self.cell_size, self.block_size) < 1:
            raise ValueError(f"all sizes must be at least 1: {self}")

    @property
    def window(self) -> int:
        """Window half-width in quantization steps. Projected differences are N(0, distance^2)."""
        distance = math.sqrt(2 - 2 * self.threshold)
        half_width = NormalDist(sigma=distance).inv_cdf((1 + _COLLISION_RATE) / 2)
        return math.ceil(half_width * _STEPS_PER_UNIT)

    @property
    def least_collisions(self) -> int:
        """The highest collision cutoff that misses at most `miss_rate / 2` of threshold pairs."""
        n, p = self.projections, _COLLISION_RATE
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(miss_prob <= self.miss_rate / 2 for miss_prob in accumulate(pmf))

    def halvings(self, num_vectors: int) -> int:
        """Return the split depth (number of sign bits) needed to reach the target cell size."""
        return min(((num_vectors - 1) // self.cell_size).bit_length(), _MAX_SPLIT_DEPTH)

    def sorts(self, split_depth: int) -> int:
        """Return how many sorts are needed for a similar pair to share a window in at least one."""
        hit_prob = (
            _COLLISION_RATE * (1 - math.acos(self.threshold) / math.pi) ** split_depth
        )
        return math.ceil(math.log(self.miss_rate / 2) / math.log1p(-hit_prob))


def project(vectors: np.ndarray, config: CosineLSHConfig) -> np.ndarray:
    """Return the quantized projections of unit vectors, used for collision counting."""
    return _quantize(
        vectors @ _random_directions(config.seed, 0, config.projections, vectors).T
    )


def compute_sort_keys(
    vectors: np.ndarray, split_depth: int, config: CosineLSHConfig
) -> np.ndarray:
    """Return each unit vector's key for each sort: its cell id followed by a position byte."""
    keys = []
    for sort_idx in range(config.sorts(split_depth)):
        values = (
            vectors
            @ _random_directions(config.seed, 1 + sort_idx, 1 + split_depth, vectors).T
        )
        cells = (values[:, 1:] > 0) @ (1 << np.arange(split_depth))
        keys.append(cells << 8 | _quantize(values[:, 0]))
    return np.column_stack(keys)


def pairs_in_windows(
    cells: np.ndarray, positions: np.ndarray, config: CosineLSHConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort the rows and pair each with the later rows in its window, yielding batches of pairs."""
    keys = np.unique(cells, return_inverse=True)[1] << 16 | positions
    order = np.argsort(keys)
    starts = np.arange(1, len(keys) + 1)
    counts = (
        np.searchsorted(keys[order], keys[order] + config.window, side="right") - starts
    )
    batch_starts = np.searchsorted(
        np.cumsum(counts), np.arange(0, counts.sum(), _PAIR_BATCH_SIZE)
    )
    for batch in (slice(*bounds) for bounds in pairwise([*batch_starts, len(keys)])):
        pair_counts = counts[batch]
        yield np.repeat(order[batch], pair_counts), order[
            concat_ranges(starts[batch], pair_counts)
        ]


def share_window(
    keys: np.ndarray, other_keys: np.ndarray, config: CosineLSHConfig
) -> np.ndarray:
    """Return whether each pair of sort keys is in the same cell and within each other's window."""
    return (keys >> 8 == other_keys >> 8) & (np.abs(keys - other_keys) <= config.window)


def count_collisions(
    positions: np.ndarray, other_positions: np.ndarray, config: CosineLSHConfig
) -> np.ndarray:
    """Count the projections on which each pair of vectors collides."""
    distances = np.maximum(positions, other_positions) - np.minimum(
        positions, other_positions
    )
    return np.count_nonzero(distances <= config.window, axis=-1)


def _random_directions(
    seed: int, stream_id: int, count: int, vectors: np.ndarray
) -> np.ndarray:
    return np.random.default_rng([seed, stream_id]).standard_normal(
        (count, vectors.shape[1])
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    return (values * _STEPS_PER_UNIT + 128).clip(0, 255).astype(np.uint8)
