"""Compute word offsets and remove spans from text.

Python workers return UTF-8 byte spans, and Spark removes them. This avoids serializing text back
from Python and preserves everything outside the spans byte for byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwork.llm.arrays import lengths_to_offsets, strings_from_offsets, utf8_bytes
from shelfwork.llm.frames import let

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


class WordsWithOffsets(NamedTuple):
    """The `words` of a batch in order, with their row indices (`owners`) and per-text byte offsets.

    The words of text i are `words[firsts[i]:firsts[i + 1]]`.
    """

    words: pa.Array
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def listed(self, word_indices: np.ndarray, **fields: np.ndarray) -> pa.Array:
        """Group `fields` into a list of structs per text. `word_indices` must be ascending."""
        values = [pa.array(field, pa.int32()) for field in fields.values()]
        offsets = pa.array(np.searchsorted(word_indices, self.firsts), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(values, list(fields))
        )


def split_words_with_offsets(texts: pa.Array, separators: bytes) -> WordsWithOffsets:
    """Split texts into words on the given ASCII separators. A null text has no words."""
    data, offsets = utf8_bytes(texts)
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    first_word_idx = np.searchsorted(starts, offsets)
    row_idx = np.repeat(np.arange(len(texts)), np.diff(first_word_idx))
    words = strings_from_offsets(
        data.tobytes().translate(None, separators), lengths_to_offsets(ends - starts)
    )
    text_starts = offsets[row_idx]
    return WordsWithOffsets(
        words, row_idx, starts - text_starts, ends - text_starts, first_word_idx
    )


def merge_word_spans(
    starts: np.ndarray, ends: np.ndarray, row_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word spans within each text and return them in order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
        row_idx[starts[1:]] != row_idx[starts[:-1]]
    )
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint byte spans (`SPANS_SCHEMA`) from the text. Nulls are preserved."""

    def remove_from_bytes(data: Column) -> Column:
        def get_segment(i: Column) -> Column:
            start = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(spans, i)["start"], F.length(data))
            return F.substring(data, start + 1, end - start).cast("string")

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.size(spans)), get_segment), ""
        )

    return F.when(
        F.size(spans) > 0, let(text.cast("binary"), remove_from_bytes)
    ).otherwise(text)
