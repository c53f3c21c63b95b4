"""Detect and remove benchmark contamination in training text.

The benchmark's word n-grams (windows) are broadcast as a hash index. Each task hashes every window
of its texts and verifies each candidate match word by word, so hash collisions never cause false
positives. The corpus is scanned once, without a shuffle.

A benchmark that is too large for a single broadcast is split into shards, and the corpus is scanned
once per shard. Sharding does not affect the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.arrays import concat_ranges, find_run_starts, runs, splitmix64
from shelfwork.llm.frames import private_name, store, vectorized, with_computed_columns
from shelfwork.llm.spans import (
    SPANS_SCHEMA,
    WordsWithOffsets,
    merge_word_spans,
    split_words_with_offsets,
    remove_spans,
)
from shelfwork.operators.joins import HotKeys, skew_join
from shelfwork.operators.numbering import with_exclusive_running_total
from shelfwork.operators.outcomes import union_all
from shelfwork.scratch import release_materialized

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_CONTAMINATION_FIELDS = {
    "n_words": "long",
    "n_hit": "long",
    "items": "array<string>",
    "spans": SPANS_SCHEMA,
}
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Minimum hash table slots per window. At this load factor most windows need only one probe.
_SLOTS_PER_WINDOW = 4
_UNKNOWN_WORD = -1


@dataclass(frozen=True)
class OverlapConfig:
    """The number of consecutive words required for a match, and the benchmark shard size.

    A shard can exceed `shard_bytes` by at most one item. For ordinary prose, its hash index is
    about six times the size of the text.
    """

    window_words: int = 10
    shard_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if min(self.window_words, self.shard_bytes) < 1:
            raise ValueError(f"all sizes must be at least 1: {self}")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of `item_id` and `text` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's
    windows are its n-grams of `window_words` words; a shorter item is a single window.

    Adds four columns, replacing any with the same names: `n_words` is the word count, `n_hit` the
    number of words covered by a matching window, `spans` their ranges as UTF-8 byte offsets, and
    `items` the ids of the matched items, sorted as strings.

    A null text has no words, and an item without words has no windows. Benchmark rows that share an
    id form one item, and a null id is treated as the empty string. Each text is scanned in full and
    independently, regardless of id or length, so duplicate rows are preserved. An empty benchmark
    matches nothing. Empty input returns an empty result.
    """
    temp_col = private_name("found")
    fields = {field: F.col(temp_col)[field] for field in _CONTAMINATION_FIELDS}
    return (
        _with_contamination(docs, benchmark, config, temp_col)
        .withColumns(fields)
        .drop(temp_col)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Remove the spans reported by `find_contamination` from each document's `text`.

    All rows and other columns are preserved. Matching runs on the input text only, so new matches
    created by removing a span are not detected.
    """
    temp_col = private_name("found")
    cleaned_text = remove_spans(F.col("text").cast("string"), F.col(temp_col)["spans"])
    return (
        _with_contamination(docs, benchmark, config, temp_col)
        .withColumn("text", cleaned_text)
        .drop(temp_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    tolerated: float = 0.0,
) -> DataFrame:
    """Keep rows where `find_contamination` matches at most the `tolerated` fraction of words."""
    temp_col = private_name("found")
    is_clean = F.col(temp_col)["n_hit"] <= tolerated * F.col(temp_col)["n_words"]
    return (
        _with_contamination(docs, benchmark, config, temp_col)
        .filter(is_clean)
        .drop(temp_col)
    )


def _with_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig, name: str
) -> DataFrame:
    """Add a `_CONTAMINATION_FIELDS` struct. The last shard's scan merges in earlier matches."""
    text = F.col("text").cast("string")
    *earlier_shards, last_shard = _shards(benchmark, config.shard_bytes)
    if not earlier_shards:
        return with_computed_columns(
            docs, **{name: _scan(_broadcast_shard_index(last_shard, config), text)}
        )

    digest = F.sha2(F.coalesce(text, F.lit("")), 256).alias("digest")
    shard_matches = []
    for shard in earlier_shards:
        windows = _broadcast_shard_index(shard, config)
        scanned = with_computed_columns(docs.select("text"), found=_scan(windows, text))
        matches = scanned.filter("found.n_hit > 0").select(
            digest, "found.items", "found.spans"
        )
        shard_matches.append(store(matches.distinct()))
        windows.destroy()
    merge_exprs = [
        F.flatten(F.collect_list(field)).alias(field) for field in ("items", "spans")
    ]
    prior_matches = store(
        union_all(shard_matches)
        .groupBy("digest")
        .agg(F.struct(*merge_exprs).alias(name))
    )
    release_materialized(*shard_matches)
    rows = docs.select(F.struct("*").alias("row"), digest)
    rows = skew_join(
        rows, prior_matches, "digest", "left", HotKeys(rows, "digest")
    ).select("row.*", name)
    return with_computed_columns(
        rows,
        **{name: _scan(_broadcast_shard_index(last_shard, config), text, F.col(name))},
    )


def _shards(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    items = benchmark.selectExpr(
        "coalesce(string(item_id), '') AS item", "string(text) AS text"
    )
    items = items.filter("text != ''").selectExpr(
        "*", "octet_length(item || text) AS size"
    )
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= shard_bytes:
        return [items]
    sharded = with_exclusive_running_total(
        items.selectExpr("*", "0 AS whole"), ["whole"], ["item"], "size", "at"
    )
    sharded = store(
        sharded.selectExpr("item", "text", f"at DIV {shard_bytes} AS shard")
    )
    shard_ids = sharded.select("shard").distinct().collect()
    return [sharded.filter(F.col("shard") == shard_id) for (shard_id,) in shard_ids]


def _broadcast_shard_index(shard: DataFrame, config: OverlapConfig) -> Broadcast:
    items = shard.select("item", "text").toArrow()
    windows = _build_window_index(
        *(column.combine_chunks() for column in items.columns), config
    )
    return shard.sparkSession.sparkContext.broadcast(vars(windows))


def _scan(windows: Broadcast, *columns: Column) -> Column:
    schema = ", ".join(
        f"{field} {data_type}" for field, data_type in _CONTAMINATION_FIELDS.items()
    )
    return vectorized(
        lambda *arrays: _scan_texts(_WindowIndex(**windows.value), *arrays), schema
    )(*columns)


@dataclass(frozen=True)
class _WindowIndex:
    """An index of a shard's distinct windows, sorted by `hashes`.

    `codes` are indices into `vocabulary`, and window i is the `widths[i]` codes starting at
    `starts[i]`. `holders[first_holders[i]:first_holders[i + 1]]` is its posting list: the indices
    of the `items` that contain it. `is_taken` is a membership prefilter on a hash's leading bits.
    """

    vocabulary: pa.Array
    items: pa.Array
    codes: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    first_holders: np.ndarray
    holders: np.ndarray
    is_taken: np.ndarray
    used_widths: list[int]


def _split_normalised_words(texts: pa.Array) -> WordsWithOffsets:
    return split_words_with_offsets(pc.ascii_lower(texts), _SEPARATORS)


def _window_hashes(
    codes: np.ndarray, widths: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width in ascending order, with the hashes of all sliding windows of that width."""
    word_hashes = splitmix64(codes.astype(np.uint64) + _MULTIPLIER)
    hashes = np.zeros_like(word_hashes)
    for width in range(1, max(widths, default=0) + 1):
        last_word_hashes = word_hashes[width - 1 :]
        hashes = hashes[: len(last_word_hashes)] * _MULTIPLIER
        hashes += last_word_hashes
        if width in widths:
            yield width, hashes


def _hashes_to_slots(hashes: np.ndarray, table_size: int) -> np.ndarray:
    return (hashes >> 65 - table_size.bit_length()).view(np.int64)


def _build_window_index(
    item_ids: pa.Array, texts: pa.Array, config: OverlapConfig
) -> _WindowIndex:
    tokens = _split_normalised_words(texts)
    encoded = tokens.words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    items = item_ids.unique().sort()
    widths = np.minimum(np.diff(tokens.firsts), config.window_words)[tokens.owners]
    starts = np.flatnonzero(
        np.arange(len(codes)) + widths <= tokens.firsts[tokens.owners + 1]
    )
    widths = widths[starts]
    item_indices = pc.index_in(item_ids, items).to_numpy()[tokens.owners[starts]]
    used_widths = np.unique(widths).tolist()
    hashes = np.empty(len(starts), np.uint64)
    for width, all_hashes in _window_hashes(codes, used_widths):
        hashes[widths == width] = all_hashes[starts[widths == width]]

    # Deduplicate windows so that a template shared by many items is verified only once.
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = starts[order]
    widths = widths[order]
    item_indices = item_indices[order]
    is_new = np.zeros(len(order), bool)
    is_new[find_run_starts(widths)] = True
    for offset in range(max(used_widths, default=0)):
        is_new[find_run_starts(codes[starts + np.minimum(offset, widths - 1)])] = True
    is_occupied = np.zeros(
        1 << max(20, (_SLOTS_PER_WINDOW * len(order)).bit_length()), bool
    )
    is_occupied[_hashes_to_slots(hashes, len(is_occupied))] = True
    return _WindowIndex(
        vocabulary=encoded.dictionary,
        items=items,
        codes=codes,
        hashes=hashes[is_new],
        starts=starts[is_new].astype(np.int32),
        widths=widths[is_new].astype(np.int32),
        first_holders=np.append(np.flatnonzero(is_new), len(order)).astype(np.int32),
        holders=item_indices,
        is_taken=is_occupied,
        used_widths=used_widths,
    )


def _find_window_matches(windows: _WindowIndex, tokens: WordsWithOffsets) -> np.ndarray:
    """Return a 2 x n array of the matches' word positions, ascending, and their window ids."""
    codes = (
        pc.index_in(tokens.words, windows.vocabulary)
        .fill_null(_UNKNOWN_WORD)
        .to_numpy()
    )
    matches = [np.empty((2, 0), np.int64)]
    for width, hashes in _window_hashes(codes, windows.used_widths):
        positions = np.flatnonzero(
            windows.is_taken[_hashes_to_slots(hashes, len(windows.is_taken))]
        )
        positions = positions[
            tokens.owners[positions] == tokens.owners[positions + width - 1]
        ]
        lower_bounds = np.searchsorted(windows.hashes, hashes[positions])
        counts = (
            np.searchsorted(windows.hashes, hashes[positions], side="right")
            - lower_bounds
        )
        positions = np.repeat(positions, counts)
        window_ids = concat_ranges(lower_bounds, counts)
        is_match = windows.widths[window_ids] == width
        for offset in range(width):
            expected = windows.codes.take(
                windows.starts[window_ids] + offset, mode="clip"
            )
            is_match &= codes[positions + offset] == expected
        matches.append(np.stack([positions, window_ids])[:, is_match])
    matches = np.hstack(matches)
    return matches[:, np.argsort(matches[0])]


def _scan_texts(
    windows: _WindowIndex, texts: pa.Array, prior_matches: pa.Array | None = None
) -> pa.Array:
    """Compute `_CONTAMINATION_FIELDS` for each text, merging in any `prior_matches`."""
    tokens = _split_normalised_words(texts)
    starts, window_ids = _find_window_matches(windows, tokens)
    ends, doc_indices = starts + windows.widths[window_ids], tokens.owners[starts]
    items = [[]] * len(texts)
    for doc_slice in runs(doc_indices):
        matched_ids = np.unique(window_ids[doc_slice])
        offsets = windows.first_holders[matched_ids]
        item_indices = windows.holders[
            concat_ranges(offsets, windows.first_holders[matched_ids + 1] - offsets)
        ]
        items[doc_indices[doc_slice.start]] = windows.items.take(
            np.unique(item_indices)
        ).to_pylist()

    if prior_matches is not None:
        prior_items, prior_spans = prior_matches.flatten()
        doc_indices = pc.list_parent_indices(prior_spans).to_numpy()
        for doc_index in np.unique(doc_indices):
            items[doc_index] = sorted(
                {*items[doc_index], *prior_items[doc_index].as_py()}
            )
        word_keys = tokens.owners << 32 | tokens.starts
        prior_starts, prior_ends = (
            np.searchsorted(word_keys, doc_indices << 32 | byte_offsets.to_numpy())
            for byte_offsets in prior_spans.flatten().flatten()
        )
        starts = np.append(starts, prior_starts)
        ends = np.append(ends, prior_ends)

    starts, ends = merge_word_spans(starts, ends, tokens.owners)
    fields = [
        np.diff(tokens.firsts),
        np.bincount(tokens.owners[starts], ends - starts, len(texts)).astype(np.int64),
        pa.array(items, pa.list_(pa.string())),
        tokens.listed(starts, start=tokens.starts[starts], end=tokens.ends[ends - 1]),
    ]
    return pa.StructArray.from_arrays(fields, list(_CONTAMINATION_FIELDS))
