"""Exact substring deduplication: remove passages seen earlier in the corpus (Lee et al., 2022).

The corpus is added to a `SuffixIndex` one id range at a time, each returning its repeated spans.
For incremental loads, use the index directly and call `remove_repeated_spans` on each batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork import sizing
from shelfwork.llm.arrays import lengths_to_offsets, utf8_bytes
from shelfwork.llm.frames import select_id_and_text, map_batches
from shelfwork.llm.stretches import (
    TEXT_KEY,
    byte_slices,
    merge_intervals,
    with_text_version,
)
from shelfwork.llm.suffix_index import SuffixIndex
from shelfwork.scratch import materialize_if_needed

_SHARD_BYTES = 32 << 20


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    depth: int = 24,
    batches: int = 4,
    skew_threshold: int = 1000,
) -> DataFrame:
    """Remove repeats, returning `doc_id`, `n_bytes`, `removed` spans and `kept` bytes per row.

    Texts are treated as UTF-8 bytes. A byte is removed if it is in a window of `length` bytes that
    also occurs earlier in the input: in a document with a smaller id, or at a smaller offset in the
    same one. Spans are maximal runs, with `start` and exclusive `end`, and may split a character.

    The remaining arguments only affect performance: `depth` is the prefix length in bytes used to
    sort suffixes, `batches` is the number of id ranges indexed sequentially, and `skew_threshold`
    is the size at which a group of suffixes with the same prefix is split.

    Null texts are treated as empty. Texts shorter than a window are unchanged, as are rows with a
    null id, which never count as an earlier occurrence. Duplicate rows count once but are preserved
    in the output. Different texts with the same id are ordered by hash. Empty input returns no rows.
    """
    if batches < 1:
        raise ValueError(f"there must be at least one batch, not {batches}")
    texts = materialize_if_needed(select_id_and_text(docs))
    with SuffixIndex(
        docs.sparkSession, length, depth, skew_threshold, _shards(texts, batches)
    ) as index:
        spans = [index.add(batch) for batch in _split_by_id_range(texts, batches)]
    return remove_repeated_spans(texts, reduce(DataFrame.union, spans))


def remove_repeated_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the `spans` that an index found in `docs`. The output matches `remove_repeats`."""
    return map_batches(
        with_text_version(docs).join(spans, TEXT_KEY, "left"),
        _remove_spans_from_batch,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _shards(texts: DataFrame, batches: int) -> int:
    """Return a shard count that bounds bytes per shard per batch, up to Spark's bucket limit."""
    spark = texts.sparkSession
    required_shards = sizing.estimate_input_bytes(texts) // (batches * _SHARD_BYTES)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(required_shards, sizing.get_shuffle_partitions(spark)), max_buckets)


def _split_by_id_range(texts: DataFrame, num_ranges: int) -> Iterator[DataFrame]:
    """Split the rows with an id into at most `num_ranges` id ranges of roughly equal row count."""
    fractions = [i / num_ranges for i in range(1, num_ranges + 1)]
    quantiles = texts.select(F.percentile_approx("doc_id", fractions, 1000)).first()[
        0
    ] or [None]
    for low, high in pairwise([None, *sorted(set(quantiles[:-1])), None]):
        batch = texts if low is None else texts.filter(F.col("doc_id") > low)
        yield batch if high is None else batch.filter(F.col("doc_id") <= high)


def _remove_spans_from_batch(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    data, offsets = utf8_bytes(docs["text"])
    row_idx = pc.list_parent_indices(docs["spans"]).to_numpy()
    starts, ends = (
        offsets[row_idx] + field.to_numpy()
        for field in docs["spans"].flatten().flatten()
    )
    # Shift each text by its row index so that spans of adjacent texts are not merged.
    first_idx, ends = merge_intervals(starts + row_idx, ends + row_idx)
    row_idx, starts, ends = (
        row_idx[first_idx],
        starts[first_idx],
        ends - row_idx[first_idx],
    )

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    kept_offsets = offsets - lengths_to_offsets(
        np.bincount(row_idx, ends - starts, len(docs)).astype(np.int64)
    )
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
    )
    span_offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(docs))).astype(
        np.int32
    )
    yield pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": byte_slices(data[keep_mask], kept_offsets[:-1], kept_offsets[1:]),
        }
    )
