"""Detect periodic runs (consecutively repeated word sequences) using internal pattern matching.

A run that repeats its period at least three times contains a full *dyadic block*, aligned and about
as long as the period, that recurs one period later. Each block is therefore searched for in a
window just after it (Kociumaka et al., "Internal pattern matching queries in a text", 2015). Its
occurrences form one suffix array interval, and a wavelet tree returns the first two in the window.
The window is short enough that the occurrences in it form an arithmetic progression, with at most
three terms that can be a run's period. These candidates are then extended word by word.

There is no limit on period length. A text of n words takes O(n log^2 n) time and O(n) memory, and
no shuffle is required.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.arrays import find_run_starts
from shelfwork.llm.frames import private_name, vectorized, with_computed_columns
from shelfwork.llm.spans import (
    SPANS_SCHEMA,
    merge_word_spans,
    split_words_with_offsets,
    remove_spans,
)
from shelfwork.llm.wavelet import WaveletTree

_WHITE_SPACE = b" \t\n\v\f\r"
_SEARCH_RESULT_SCHEMA = (
    f"runs array<struct<start: int, length: int, period: int>>, repeats {SPANS_SCHEMA}"
)


@dataclass(frozen=True)
class RunThresholds:
    """The minimum repeat count (`least_repeats`) and word count (`least_words`) of a run."""

    least_repeats: int = 4
    least_words: int = 6

    def __post_init__(self) -> None:
        if self.least_repeats < 3:
            raise ValueError(
                f"a run must repeat at least 3 times, not {self.least_repeats}"
            )

    def least_period(self, block_length: int) -> int:
        """Return the minimum period that guarantees a block of this length recurs within a run."""
        return math.ceil((2 * block_length - 1) / (self.least_repeats - 1))


class _RepeatedBlocks(NamedTuple):
    """Dyadic blocks of one `length` that occur at least twice, and their suffix array intervals."""

    length: int
    starts: np.ndarray
    intervals: np.ndarray


def find_runs(docs: DataFrame, looping: RunThresholds = RunThresholds()) -> DataFrame:
    """Add or replace the columns `runs` (periodic runs) and `collapsed` (text without repeats).

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of
    words, reported with its smallest `period`. Runs may overlap or nest, and are sorted by `start`
    (a zero-based word index) and then by period. Collapsing keeps the first period of each run and
    removes the remaining words along with their preceding whitespace.

    Rows are processed independently, so ids are ignored and duplicates are preserved. A text that
    is null or has no words has no runs and is left unchanged. Long texts are not truncated. Empty
    input gives an empty result.
    """
    result_col = private_name("found")
    text = F.col("text").cast("string")
    with_runs = with_computed_columns(
        docs, **{result_col: _search_column(text, looping)}
    )
    collapsed = remove_spans(text, F.col(result_col)["repeats"])
    return with_runs.withColumns(
        {"runs": F.col(result_col)["runs"], "collapsed": collapsed}
    ).drop(result_col)


def collapse_runs(
    docs: DataFrame, looping: RunThresholds = RunThresholds()
) -> DataFrame:
    """Replace `text` with its collapsed form (see `find_runs`), leaving other columns unchanged."""
    result_col = private_name("found")
    text = F.col("text").cast("string")
    with_runs = with_computed_columns(
        docs, **{result_col: _search_column(text, looping)}
    )
    return with_runs.withColumn(
        "text", remove_spans(text, F.col(result_col)["repeats"])
    ).drop(result_col)


def find_symbol_runs(symbols: np.ndarray, looping: RunThresholds) -> np.ndarray:
    """Return the starts, ends and periods of all runs as a three-row array.

    The first and last symbols must be unique sentinels.
    """
    suffix_array, levels = _build_suffix_array(symbols)
    tree = WaveletTree(suffix_array)
    runs_by_level = [
        _extend_runs(
            symbols, b.length, *_find_candidate_periods(symbols, tree, b, looping)
        )
        for b in levels
    ]
    starts, ends, periods = runs = np.hstack(runs_by_level)
    meets_thresholds = ends - starts >= np.maximum(
        looping.least_words, looping.least_repeats * periods
    )
    # Multiples of a period produce the same span, so deduplicate and keep the smallest period.
    runs = runs[:, meets_thresholds][:, np.lexsort(runs[::-1, meets_thresholds])]
    runs = runs[:, find_run_starts(*runs[:2])]
    return runs[:, np.lexsort(runs[[2, 0]])]


def _search_column(text: Column, looping: RunThresholds) -> Column:
    return vectorized(partial(_search_texts, looping), _SEARCH_RESULT_SCHEMA)(text)


def _search_texts(looping: RunThresholds, texts: pa.Array) -> pa.Array:
    """Search all texts as one sequence, isolating them with disjoint alphabets and sentinels."""
    tokens = split_words_with_offsets(texts, _WHITE_SPACE)
    codes = tokens.words.dictionary_encode().indices.to_numpy()
    positions = np.arange(len(codes)) + tokens.owners + 1
    symbols = -1 - np.arange(len(codes) + len(texts) + 1)
    symbols[positions] = tokens.owners << 32 | codes

    starts, ends, periods = find_symbol_runs(symbols, looping)
    lengths = ends - starts
    starts = np.searchsorted(positions, starts)
    repeat_starts, ends = merge_word_spans(
        starts + periods, starts + lengths, tokens.owners
    )
    fields = [
        tokens.listed(
            starts,
            start=starts - tokens.firsts[tokens.owners[starts]],
            length=lengths,
            period=periods,
        ),
        tokens.listed(
            repeat_starts,
            start=tokens.ends[repeat_starts - 1],
            end=tokens.ends[ends - 1],
        ),
    ]
    return pa.StructArray.from_arrays(fields, ["runs", "repeats"])


def _build_suffix_array(
    symbols: np.ndarray,
) -> tuple[np.ndarray, list[_RepeatedBlocks]]:
    """Build the suffix array by prefix doubling, recording each level's repeated block intervals."""
    n = len(symbols)
    suffix_array = np.arange(n)
    ranks = np.empty(n, np.int64)
    tie_counts = np.empty(n, np.int32)
    tied_indices = np.arange(n)
    keys = symbols
    length = 1
    levels = []
    while len(tied_indices):
        order = np.argsort(keys)
        suffix_array[tied_indices] = sorted_suffixes = suffix_array[tied_indices[order]]
        group_starts = find_run_starts(keys[order])
        group_sizes = np.diff(group_starts, append=len(order))
        ranks[sorted_suffixes] = np.repeat(tied_indices[group_starts], group_sizes)
        tie_counts[sorted_suffixes] = group_sizes = np.repeat(group_sizes, group_sizes)

        starts = np.flatnonzero(tie_counts[::length] > 1) * length
        intervals = np.stack([ranks[starts], ranks[starts] + tie_counts[starts]])
        levels.append(_RepeatedBlocks(length, starts, intervals))

        tied_indices = tied_indices[group_sizes > 1]
        sorted_suffixes = sorted_suffixes[group_sizes > 1]
        keys = ranks[sorted_suffixes] * n + ranks[sorted_suffixes + length]
        length = 2 * length
    return suffix_array.astype(np.int32), levels


def _find_candidate_periods(
    symbols: np.ndarray,
    tree: WaveletTree,
    blocks: _RepeatedBlocks,
    looping: RunThresholds,
) -> tuple[np.ndarray, np.ndarray]:
    """Return block starts and their candidate periods (distances to later occurrences).

    If a block's occurrences form an arithmetic progression, its step is a period of the block. A
    run with a longer period breaks that periodicity somewhere, and the mismatch recurs one period
    later. Besides the first term, only terms that align the left or right mismatches can qualify.
    """
    min_period, period_limit = (looping.least_period(n * blocks.length) for n in (1, 2))
    if min_period == period_limit:
        return blocks.starts[:0], blocks.starts[:0]
    first_matches = tree.successors(blocks.intervals, blocks.starts + min_period)
    has_first = first_matches < blocks.starts + period_limit
    starts, first_matches = blocks.starts[has_first], first_matches[has_first]
    candidates = [(starts, first_matches - starts)]

    second_matches = tree.successors(blocks.intervals[:, has_first], first_matches + 1)
    has_second = second_matches < starts + period_limit
    starts, first_matches, steps = (
        starts[has_second],
        first_matches[has_second],
        (second_matches - first_matches)[has_second],
    )
    for direction in (1, -1):
        block_lce, match_lce = (
            _longest_common_extension(
                symbols, positions, steps, direction, 2 * period_limit
            )
            for positions in (starts, first_matches)
        )
        candidates.append(
            (
                starts,
                first_matches
                - starts
                + np.maximum(direction * (match_lce - block_lce), 0),
            )
        )
    starts, periods = np.hstack(candidates)
    return starts[periods < period_limit], periods[periods < period_limit]


def _extend_runs(
    symbols: np.ndarray, block_length: int, starts: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Extend blocks to maximal spans with the given periods, merging adjacent blocks first."""
    periods, starts = np.divmod(np.unique(periods << 32 | starts), 1 << 32)
    is_match = (
        _longest_common_extension(symbols, starts, periods, 1, block_length)
        == block_length
    )
    starts = starts[is_match]
    periods = periods[is_match]
    group_starts = find_run_starts(
        periods, starts - block_length * np.arange(len(starts))
    )
    ends = starts[group_starts] + block_length * np.diff(
        group_starts, append=len(starts)
    )
    starts = starts[group_starts]
    periods = periods[group_starts]
    left_lce = _longest_common_extension(symbols, starts, periods, -1, len(symbols))
    right_lce = _longest_common_extension(symbols, ends, periods, 1, len(symbols))
    return np.stack([starts - left_lce, ends + right_lce + periods, periods])


def _longest_common_extension(
    symbols: np.ndarray,
    positions: np.ndarray,
    distances: np.ndarray,
    direction: int,
    max_length: int,
) -> np.ndarray:
    """Return the longest common extension (LCE) of each (position, position + distance) pair.

    Scans forward from the positions if `direction` is positive, otherwise backward from just before
    them. Results are capped at `max_length`.
    """
    lengths = np.full(len(positions), max_length)
    active = np.arange(len(positions))
    num_compared = 0
    while len(active) and num_compared < max_length:
        offsets = np.arange(num_compared, min(2 * num_compared + 2, max_length))
        indices = positions[active, None] + (offsets if direction > 0 else -1 - offsets)
        shifted_symbols = symbols.take(indices + distances[active, None], mode="clip")
        mismatches = symbols.take(indices, mode="clip") != shifted_symbols
        has_mismatch = mismatches.any(axis=1)
        lengths[active[has_mismatch]] = num_compared + mismatches[has_mismatch].argmax(
            axis=1
        )
        active = active[~has_mismatch]
        num_compared = num_compared + len(offsets)
    return lengths
