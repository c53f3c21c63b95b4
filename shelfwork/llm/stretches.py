"""Find repeated byte windows among suffixes that share a prefix.

A *segment* (or stretch) is the text covered by consecutive windows that selected the same anchor.
Identical windows can only occur in segments with the same anchor prefix (`head`), so segments are
grouped by the prefix hash, `key`, and their windows are compared within each group. Comparisons use
the actual bytes, never hashes. `is_new` marks segments from the current batch; all others are
treated as earlier occurrences. A segment with null `bytes` is a known duplicate and is passed through.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.anchors import sliding_byte_windows
from shelfwork.llm.arrays import (
    to_fixed_size_binary,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    utf8_bytes,
)
from shelfwork.llm.frames import (
    select_id_and_text,
    materialize_lookup,
    map_batches,
    map_groups,
    store,
)

TEXT_KEY = ["doc_id", "version"]

_COLUMNS = ["key", "is_new", *TEXT_KEY, "start", "end", "bytes"]
_SCHEMA = "key long, is_new boolean, doc_id long, version long, start long, end long, bytes binary"
_WINDOW_BATCH_SIZE = 100_000


def with_text_version(docs: DataFrame) -> DataFrame:
    """Select ids and texts, adding a `version` hash to distinguish texts that share an id."""
    return select_id_and_text(docs).withColumn("version", F.xxhash64("text"))


def fetch_segments(
    matches: DataFrame,
    new_batch: DataFrame,
    earlier_batches: Sequence[DataFrame],
    length: int,
) -> DataFrame:
    """Materialize the segments referenced by each suffix's `is_new`, `doc_id`, `start` and `windows`.

    Segments are extracted from every text with a matching id. Any extra segments are harmless,
    since they still contain real corpus text.
    """
    pointer = F.struct("start", "windows", F.xxhash64("head"))
    pointer = pointer.cast("struct<start: long, windows: int, key: long>")
    doc_pointers = store(
        matches.groupBy("is_new", "doc_id").agg(
            F.collect_set(pointer).alias("pointers")
        )
    )
    texts = reduce(
        DataFrame.union,
        (
            batch.withColumn("is_new", F.lit(batch is new_batch))
            for batch in [*earlier_batches, new_batch]
        ),
    )
    texts = texts.join(
        materialize_lookup(doc_pointers.select("doc_id")), "doc_id", "left_semi"
    )
    matched_texts = texts.join(doc_pointers, ["is_new", "doc_id"]).withColumn(
        "version", F.xxhash64("text")
    )
    return store(
        map_batches(matched_texts, partial(_extract_segments, length), _SCHEMA)
    )


def deduplicate_variants(*segment_dfs: DataFrame) -> DataFrame:
    """Deduplicate segments by key and content, and mark them as earlier occurrences."""
    return _mark_as_earlier(
        reduce(DataFrame.union, segment_dfs).select("key", "bytes").distinct()
    )


def find_repeated_spans(
    segments: DataFrame,
    known_segments: Sequence[DataFrame],
    length: int,
    hot_key_threshold: int,
    num_partitions: int,
) -> DataFrame:
    """Return, per text, the `spans` of windows in new segments that repeat an earlier window.

    All `known_segments` are treated as earlier occurrences. A key with more than
    `hot_key_threshold` segments keeps accumulating distinct ones, so its windows are shuffled
    individually to avoid skew.
    """
    is_unresolved = F.col("bytes").isNotNull()
    candidates = reduce(
        DataFrame.union,
        map(_mark_as_earlier, known_segments),
        segments.filter(is_unresolved),
    )
    key_stats = candidates.groupBy("key").agg(
        F.count("*").alias("uses"), F.bool_or("is_new").alias("is_met")
    )
    hot_keys = store(key_stats.filter(F.col("uses") > hot_key_threshold))
    hot_segments = candidates.join(hot_keys.filter("is_met"), "key", "left_semi")
    windows = map_batches(hot_segments, partial(_split_hot_keys, length), _SCHEMA)
    rebalanced = candidates.join(hot_keys, "key", "left_anti").union(windows)
    spans = map_groups(
        rebalanced,
        "key",
        partial(_find_repeated_windows, length),
        _SCHEMA,
        num_partitions,
    )
    by_text = spans.union(segments.filter(~is_unresolved)).groupBy(*TEXT_KEY)
    return by_text.agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals.

    For each merged interval, in start order, return the index of its first input and its end.
    """
    order = np.argsort(starts, kind="stable")
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = starts[order][1:] > np.maximum.accumulate(ends[order])[:-1]
    return order[is_run_start], np.maximum.reduceat(
        ends[order], np.flatnonzero(is_run_start)
    )


def byte_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return `data[start:end]` for each start and end as an Arrow binary array."""
    buffer = data.tobytes()
    return pa.array(
        [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _mark_as_earlier(stretches: DataFrame) -> DataFrame:
    """Mark segments with non-null `bytes` as earlier and zero their location, which is not needed."""
    zeroed_columns = (f"0L AS {column}" for column in [*TEXT_KEY, "start"])
    return stretches.filter("bytes IS NOT NULL").selectExpr(
        "key",
        "false AS is_new",
        *zeroed_columns,
        "bigint(length(bytes)) AS end",
        "bytes",
    )


def _extract_segments(length: int, texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    data, offsets = utf8_bytes(texts["text"])
    rows = pc.list_parent_indices(texts["pointers"]).to_numpy()
    starts, window_counts, keys = (
        field.to_numpy() for field in texts["pointers"].flatten().flatten()
    )
    ends = np.minimum(starts + window_counts + (length - 1), np.diff(offsets)[rows])
    valid_indices = np.flatnonzero(ends - starts >= length)
    # Sort by text position so that adjacent segments overlap and compress well.
    order = valid_indices[np.argsort((offsets[rows] + starts)[valid_indices])]
    rows = rows[order]
    starts = starts[order]
    ends = ends[order]
    text_keys = texts.select(["is_new", *TEXT_KEY]).take(rows)
    contents = byte_slices(data, offsets[rows] + starts, offsets[rows] + ends)
    columns = [keys[order], *text_keys.columns, starts, ends, contents]
    yield from _deduplicate_segments(pa.record_batch(columns, _COLUMNS))


def _split_hot_keys(length: int, stretches: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    distinct, duplicate_spans = _deduplicate_segments(stretches)
    yield duplicate_spans
    for chunk in _slice_by_window_count(
        distinct.sort_by("key"), length, whole_keys=False
    ):
        yield from _deduplicate_segments(_explode_windows(chunk, length))


def _find_repeated_windows(
    length: int, stretches: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of new windows that repeat an earlier one. Requires complete key groups."""
    is_unresolved = stretches["bytes"].is_valid()
    distinct, duplicate_spans = _deduplicate_segments(stretches.filter(is_unresolved))
    yield stretches.filter(pc.invert(is_unresolved))
    yield duplicate_spans
    key_has_new_segment = pc.is_in(
        distinct["key"], distinct["key"].filter(distinct["is_new"])
    )
    for chunk in _slice_by_window_count(
        distinct.filter(key_has_new_segment), length, whole_keys=True
    ):
        windows, rows, starts = _extract_windows(chunk, length)
        ranks = _text_ranks(chunk)
        is_duplicate = _is_repeat(_factorize(windows), ranks[rows] + starts)
        yield _build_span_batch(
            chunk,
            ranks,
            rows[is_duplicate],
            starts[is_duplicate],
            starts[is_duplicate] + length,
        )


def _deduplicate_segments(
    stretches: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the first occurrence of each distinct segment and the spans of new duplicates."""
    codes = _factorize(stretches["bytes"])
    ranks = _text_ranks(stretches)
    starts = stretches["start"].to_numpy()
    ends = stretches["end"].to_numpy()
    is_duplicate = _is_repeat(codes, ranks + starts)
    earliest = np.flatnonzero(~is_duplicate)
    first_indices = np.sort(earliest[np.unique(codes[earliest], return_index=True)[1]])
    spans = _build_span_batch(
        stretches,
        ranks,
        np.flatnonzero(is_duplicate),
        starts[is_duplicate],
        ends[is_duplicate],
    )
    return stretches.take(first_indices), spans


def _explode_windows(stretches: pa.RecordBatch, length: int) -> pa.RecordBatch:
    windows, rows, starts = _extract_windows(stretches, length)
    texts = stretches.select(["is_new", *TEXT_KEY]).take(rows)
    keys = hash_strings(windows).view(np.int64)
    contents = windows.cast(pa.binary())
    return pa.record_batch(
        [keys, *texts.columns, starts, starts + length, contents], _COLUMNS
    )


def _extract_windows(
    stretches: pa.RecordBatch, length: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each window's bytes, segment row index and start offset within its text."""
    data, offsets = utf8_bytes(stretches["bytes"])
    counts = np.diff(offsets) - length + 1
    rows = np.repeat(np.arange(len(counts)), counts)
    window_offsets = concat_ranges(0, counts)
    windows = to_fixed_size_binary(
        sliding_byte_windows(data, length)[offsets[rows] + window_offsets]
    )
    return windows, rows, stretches["start"].to_numpy()[rows] + window_offsets


def _slice_by_window_count(
    stretches: pa.RecordBatch, length: int, whole_keys: bool
) -> Iterator[pa.RecordBatch]:
    """Split segments into slices of bounded window count, keeping key groups intact if `whole_keys`."""
    cumulative_windows = lengths_to_offsets(
        stretches["end"].to_numpy() - stretches["start"].to_numpy() - length + 1
    )
    candidates = (
        find_run_starts(stretches["key"].to_numpy())
        if whole_keys
        else np.arange(len(stretches))
    )
    boundaries = candidates[
        find_run_starts(cumulative_windows[candidates] // _WINDOW_BATCH_SIZE)
    ]
    return (
        stretches[start:end] for start, end in pairwise([*boundaries, len(stretches)])
    )


def _text_ranks(stretches: pa.RecordBatch) -> np.ndarray:
    """Rank each row's text so that `rank + byte offset` sorts positions in corpus order."""
    key_columns = [
        stretches[name].to_numpy(zero_copy_only=False) for name in ["is_new", *TEXT_KEY]
    ]
    order = np.lexsort(key_columns[::-1])
    starts = find_run_starts(*(column[order] for column in key_columns))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.repeat(starts, np.diff(starts, append=len(order)))
    return ranks << 32


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode byte strings as integer codes, with one code per distinct value."""
    return values.dictionary_encode().indices.to_numpy()


def _is_repeat(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    earliest = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(earliest, codes, positions)
    return positions > earliest[codes]


def _build_span_batch(
    stretches: pa.RecordBatch,
    ranks: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Build known-duplicate rows for the spans in new texts, merging overlapping or adjacent spans."""
    is_new = stretches["is_new"].to_numpy(zero_copy_only=False)[rows]
    rows = rows[is_new]
    starts = starts[is_new]
    ends = ends[is_new]
    base_offsets = ranks[rows]
    first_indices, merged_ends = merge_intervals(
        base_offsets + starts, base_offsets + ends
    )
    texts = stretches.select(["is_new", *TEXT_KEY]).take(rows[first_indices])
    starts = starts[first_indices]
    ends = merged_ends - base_offsets[first_indices]
    keys = texts["doc_id"].to_numpy() + starts
    contents = pa.nulls(len(texts), pa.binary())
    return pa.record_batch([keys, *texts.columns, starts, ends, contents], _COLUMNS)
