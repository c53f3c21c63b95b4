"""Batch computation of shingle sets and their HyperMinHash sketches (Yu and Weber, 2017).

A sketch has one 16-bit register per bucket. Each register stores the bucket's minimum hash in
floating-point form: a 6-bit leading-zero count and a 10-bit mantissa (the bits after the first 1).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwork.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    find_run_starts,
    splitmix64,
    split_words,
)

MANTISSA_BITS = 10

_NUM_ZERO_COUNTS = 64
_EMPTY_BUCKET = np.iinfo(np.uint64).max
_SET_BATCH_SIZE = 64
_SHINGLE_BATCH_SIZE = 4096


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `width`
    words produces one shingle; a null text or a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = np.append(
        hash_strings(words.vocabulary)[words.codes], np.zeros(width, np.uint64)
    )
    offsets = lengths_to_offsets(np.bincount(words.owners, minlength=len(texts)))
    num_words = len(words.codes)
    remaining_words = offsets[words.owners + 1] - np.arange(num_words)
    shingles = np.zeros(num_words, np.uint64)
    for i in range(width):
        shingles = splitmix64(
            shingles + hashes[i : i + num_words] * (remaining_words > i)
        )

    shingle_sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        doc_shingles = np.sort(
            shingles[start : max(end - width + 1, min(start + 1, end))]
        )
        shingle_sets.append(doc_shingles[find_run_starts(doc_shingles)])
    return shingle_sets


def build_sketches(shingle_sets: Sequence[np.ndarray], num_buckets: int) -> np.ndarray:
    """Build one row of registers per shingle set. Registers of an empty set are undefined."""
    batch_starts = range(0, len(shingle_sets), _SET_BATCH_SIZE)
    return np.concatenate(
        [
            _hashes_to_registers(
                _compute_min_hashes(shingle_sets[i : i + _SET_BATCH_SIZE], num_buckets)
            )
            for i in batch_starts
        ]
    )


def estimate_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity of every pair of left and right sketches.

    The estimate is the fraction of matching registers, corrected for random collisions. Different
    shingles collide when both their zero counts and mantissas match. The probability of matching
    zero counts depends on the set sizes, which the zero-count distributions reflect.
    """
    match_counts = np.zeros((len(left), len(right)))
    for i, registers in enumerate(left):
        match_counts[i] = np.count_nonzero(right == registers, axis=1)
    collision_prob = (
        _zero_count_distribution(left)
        @ _zero_count_distribution(right).T
        / (1 << MANTISSA_BITS)
    )
    return (match_counts / left.shape[1] - collision_prob) / (1 - collision_prob)


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the exact intersection size of every pair of left and right shingle sets."""
    shingle_sets = [*left, *right]
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(len(shingle_sets)), [len(s) for s in shingle_sets])[
        order
    ]
    starts = find_run_starts(shingles[order])
    doc_freqs = np.diff(starts, append=len(order))
    on_both_sides = (set_ids[starts] < len(left)) & (
        set_ids[starts + doc_freqs - 1] >= len(left)
    )
    set_ids = set_ids[np.repeat(on_both_sides, doc_freqs)]
    doc_freqs = doc_freqs[on_both_sides]

    offsets = lengths_to_offsets(doc_freqs)
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(doc_freqs), _SHINGLE_BATCH_SIZE):
        batch_freqs = doc_freqs[start : start + _SHINGLE_BATCH_SIZE]
        incidence = np.zeros((len(shingle_sets), len(batch_freqs)), np.float32)
        columns = np.repeat(np.arange(len(batch_freqs)), batch_freqs)
        incidence[
            set_ids[offsets[start] : offsets[start + len(batch_freqs)]], columns
        ] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes


def _compute_min_hashes(
    shingle_sets: Sequence[np.ndarray], num_buckets: int
) -> np.ndarray:
    """Compute the minimum hash per bucket for each shingle set.

    Small sets leave buckets empty, so they are rehashed with 2, 4, 8, ... new seeds. Each bucket
    keeps the minimum hash from the first pass that fills it. The probability that two sets match
    in a bucket still equals their Jaccard similarity (based on Dahlgaard, Knudsen and Thorup, 2017).
    """
    min_hashes = np.full((len(shingle_sets), num_buckets), _EMPTY_BUCKET)
    shingles = np.concatenate(shingle_sets)
    set_ids = np.repeat(np.arange(len(shingle_sets)), [len(s) for s in shingle_sets])
    num_seeds = 1
    while len(shingles):
        seeds = splitmix64(np.arange(num_seeds, 2 * num_seeds, dtype=np.uint64))
        hashes = splitmix64(shingles ^ seeds[:, None])
        # The low bits select the bucket; the high bits determine the minimum.
        flat_indices = ((hashes & 0xFFFF) * num_buckets >> 16).view(
            np.int64
        ) + set_ids * num_buckets
        pass_minima = np.full(min_hashes.size, _EMPTY_BUCKET)
        np.minimum.at(pass_minima, flat_indices.ravel(), hashes.ravel())
        min_hashes = np.where(
            min_hashes == _EMPTY_BUCKET,
            pass_minima.reshape(min_hashes.shape),
            min_hashes,
        )
        needs_rehash = (min_hashes == _EMPTY_BUCKET).any(axis=1)[set_ids]
        shingles = shingles[needs_rehash]
        set_ids = set_ids[needs_rehash]
        num_seeds = 2 * num_seeds
    return min_hashes


def _hashes_to_registers(hashes: np.ndarray) -> np.ndarray:
    fraction, exponent = np.frexp((hashes | 1).astype(np.float64))
    leading_zeros = np.maximum(64 - exponent, 0)
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return (leading_zeros << MANTISSA_BITS | mantissa).astype("<u2")


def _zero_count_distribution(sketches: np.ndarray) -> np.ndarray:
    flat_indices = (sketches >> MANTISSA_BITS) + _NUM_ZERO_COUNTS * np.arange(
        len(sketches)
    )[:, None]
    counts = np.bincount(
        flat_indices.ravel(), minlength=_NUM_ZERO_COUNTS * len(sketches)
    )
    return counts.reshape(-1, _NUM_ZERO_COUNTS) / sketches.shape[1]
