"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ASCII_NON_LETTERS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a text batch, in input order.

    `codes` holds each word's index in `vocabulary`, and `owners` the index of its source text.
    """

    codes: np.ndarray
    owners: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. A null text produces no words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    return EncodedWords(codes[is_word], text_indices[is_word], encoded.dictionary)


def extract_letter_words(texts: pa.Array) -> EncodedWords:
    """Extract lowercased runs of letters and combining marks, in any script."""
    data, offsets = utf8_bytes(texts)
    # A lookup table replaces the common ASCII non-letters much faster. The regex handles the rest.
    translated = strings_from_offsets(
        data.tobytes().translate(_ASCII_NON_LETTERS_TO_SPACE), offsets
    )
    letters = pc.replace_substring_regex(translated, r"[^ \pL\pM]+", " ")
    return split_words(pc.utf8_lower(letters))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and n + 1 boundary offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 data and offsets, without copying the data."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def to_fixed_size_binary(strings: np.ndarray) -> pa.Array:
    """Convert NumPy byte strings to Arrow without copying, preserving trailing zero bytes."""
    buffers = [None, pa.py_buffer(strings)]
    return pa.Array.from_buffers(pa.binary(strings.itemsize), len(strings), buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across machines."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def sha256_digests(values: Iterable[bytes | np.ndarray]) -> pa.Array:
    """Return the lowercase SHA-256 hex digest of each value's bytes."""
    return pa.array(
        [hashlib.sha256(value).hexdigest() for value in values], pa.string()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index where any column differs from the previous row."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def runs(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal keys."""
    return (slice(*bounds) for bounds in pairwise([*find_run_starts(keys), len(keys)]))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by `key` so that no key spans multiple batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if last_run_start := find_run_starts(batch[key].to_numpy())[-1]:
            yield pa.concat_batches([*buffered, batch[:last_run_start]])
            buffered = []
        elif buffered and buffered[0][key][0] != batch[key][0]:
            yield pa.concat_batches(buffered)
            buffered = []
        buffered.append(batch[last_run_start:])
    if buffered:
        yield pa.concat_batches(buffered)
