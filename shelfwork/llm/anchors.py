"""Minimizer sampling of the suffixes to index in a sparse suffix array.

In each window of `length` bytes, the *anchor* is the suffix whose `depth`-byte prefix has the lowest
hash. Identical windows select identical anchors, so every repeated window is detected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfwork.llm.arrays import find_run_starts

# Windows are processed in blocks that fit in the CPU cache.
_BLOCK_WINDOWS = 1 << 15


class Anchors(NamedTuple):
    """Sampled suffixes of a text batch, each with the run of windows that selected its prefix.

    `owners` holds the text indices and `heads` the prefixes. `places` (anchor positions) and `firsts`
    (first window starts) are offsets from the start of the batch. In text with a short period, the
    windows select the same prefix at several positions, and `last_places` holds the last one.
    """

    owners: np.ndarray
    heads: np.ndarray
    places: np.ndarray
    last_places: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int, depth: int
) -> Anchors:
    """Find the anchors of all windows within a single text. Requires at least `length` bytes."""
    prefixes = sliding_byte_windows(data, depth)
    block_anchors = []
    for start in range(0, len(data) - length + 1, _BLOCK_WINDOWS):
        block = data[start : start + _BLOCK_WINDOWS + length - 1]
        minimizers = start + _find_minimizers(block, length, depth)
        # Also split runs where windows start or stop crossing a text boundary.
        local_offsets = (
            offsets[slice(*np.searchsorted(offsets, [start, start + len(block)]))]
            - start
        )
        bounds = np.concatenate([local_offsets, local_offsets - length + 1])
        run_starts = np.union1d(
            find_run_starts(minimizers),
            bounds[(bounds >= 0) & (bounds < len(minimizers))],
        )
        window_starts = start + run_starts
        positions = minimizers[run_starts]
        text_indices = np.searchsorted(offsets, window_starts, side="right") - 1
        in_bounds = window_starts + length <= offsets[text_indices + 1]
        columns = (
            text_indices,
            prefixes[positions],
            positions,
            positions,
            window_starts,
            np.diff(run_starts, append=len(minimizers)),
        )
        block_anchors.append(
            _merge_equal_prefixes(Anchors(*(column[in_bounds] for column in columns)))
        )
    return _merge_equal_prefixes(Anchors(*map(np.concatenate, zip(*block_anchors))))


def sliding_byte_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view of all `size`-byte sliding windows, which compare and sort as byte strings."""
    return np.ndarray(len(data) - size + 1, f"S{size}", data, strides=1)


def _find_minimizers(block: np.ndarray, length: int, depth: int) -> np.ndarray:
    """Return the leftmost position with the lowest prefix hash in each window."""
    uint64_windows = sliding_byte_windows(block, 8).view("<u8").copy()
    num_prefixes = len(block) - depth + 1
    hashes = np.zeros(num_prefixes, np.uint64)
    for step in range(0, depth, 8):
        hashes += uint64_windows[step : step + num_prefixes]
        hashes *= 0x9E3779B97F4A7C15
    position_mask = np.uint64((1 << num_prefixes.bit_length()) - 1)
    minima = hashes & ~position_mask | np.arange(num_prefixes, dtype=np.uint64)
    span, num_candidates = 1, length - depth + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & position_mask).view(np.int64)


def _merge_equal_prefixes(anchors: Anchors) -> Anchors:
    starts = find_run_starts(anchors.owners, anchors.heads)
    return Anchors(*(column[starts] for column in anchors))._replace(
        last_places=np.maximum.reduceat(anchors.last_places, starts),
        windows=np.add.reduceat(anchors.windows, starts),
    )
