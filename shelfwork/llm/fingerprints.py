"""Incremental text fingerprints based on additive multiset hashing of paragraphs.

Each paragraph is hashed to a wide vector, and a fingerprint is their sum in 32-bit lanes (after
Bellare and Micciancio, 1997). Fingerprints are therefore independent of paragraph order, can be
updated from the changed paragraphs alone, and sum across documents to the corpus fingerprint.

A paragraph is a non-empty line. Its lane values are small, so the angle between two fingerprints
measures their overlap. This protects against accidental collisions, but not deliberate forgery.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.arrays import utf8_bytes
from shelfwork.llm.frames import private_name, vectorized, with_computed_columns

LANES = 256

_EMPTY_FINGERPRINT = bytes(4 * LANES)
_PARAGRAPH_BATCH_SIZE = 4096


def fingerprint(text: Column | str) -> Column:
    """Compute a text's 1,024-byte fingerprint, all zeros if it is null or has no paragraphs."""
    return vectorized(lambda texts: _pack(_sum_paragraph_hashes(texts)), "binary")(text)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column computed from `text`, replacing any column of that name.

    Each text is hashed in full and independently, regardless of length, so duplicate rows are
    preserved. Empty input returns an empty result.
    """
    return with_computed_columns(docs, fingerprint=fingerprint("text"))


def update_fingerprint(
    current: Column | str, inserted: Column | str, deleted: Column | str
) -> Column:
    """Update a fingerprint by adding the paragraphs in `inserted` and removing those in `deleted`.

    The rest of the document is not needed. Nulls are treated as empty.
    """

    def apply_delta(
        fingerprints: pa.Array, added: pa.Array, removed: pa.Array
    ) -> pa.Array:
        return _pack(
            _unpack(fingerprints)
            + _sum_paragraph_hashes(added)
            - _sum_paragraph_hashes(removed)
        )

    return vectorized(apply_delta, "binary")(current, inserted, deleted)


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the fraction of paragraphs that two fingerprints have in common, from 0 to 1.

    The result is 1 if and only if they are equal, and within about 0.06 of 0 for unrelated texts.
    Lanes overflow at 16 million copies of one paragraph, which invalidates the estimate but not
    equality checks. Nulls are treated as empty.
    """
    return vectorized(_estimate_similarity, "double")(first, second)


def aggregate_fingerprints(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the combined `fingerprint` of each group's texts, or of all texts if `by` is empty.

    Corpora with the same paragraphs get the same fingerprint, however they are arranged. Sums are
    partially aggregated before the shuffle, so groups can be of any size.
    """
    lanes_col = private_name("lanes")
    lanes_udf = vectorized(
        lambda texts: pa.array(list(_sum_paragraph_hashes(texts))), "array<int>"
    )
    lane_sums = F.array(
        *(F.coalesce(F.sum(F.col(lanes_col)[lane]), F.lit(0)) for lane in range(LANES))
    )
    pack_udf = vectorized(lambda lanes: _pack(lanes.flatten().to_numpy()), "binary")
    aggregated = (
        docs.select(*by, lanes_udf("text").alias(lanes_col))
        .groupBy(*by)
        .agg(lane_sums.alias(lanes_col))
    )
    return aggregated.select(*by, pack_udf(lanes_col).alias("fingerprint"))


def _sum_paragraph_hashes(texts: pa.Array) -> np.ndarray:
    sums = np.zeros((len(texts), LANES), np.int32)
    for row, text in zip(
        sums, texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        paragraph_counts = Counter(filter(None, text.splitlines()))
        for batch in batched(paragraph_counts.items(), _PARAGRAPH_BATCH_SIZE):
            hashes = b"".join(
                hashlib.shake_128(paragraph).digest(LANES) for paragraph, _ in batch
            )
            # Clamp -128 to keep lanes zero-mean; otherwise long texts would look increasingly similar.
            vectors = np.maximum(
                np.frombuffer(hashes, np.int8).reshape(-1, LANES), -127
            )
            row += (np.array([count for _, count in batch]) @ vectors).astype(np.int32)
    return sums


def _pack(lanes: np.ndarray) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in lanes.astype("<i4").reshape(-1, LANES)], pa.binary()
    )


def _unpack(fingerprints: pa.Array) -> np.ndarray:
    filled = fingerprints.cast(pa.binary()).fill_null(_EMPTY_FINGERPRINT)
    if not pc.all(
        pc.equal(pc.binary_length(filled), len(_EMPTY_FINGERPRINT)), min_count=0
    ).as_py():
        raise ValueError(f"a fingerprint has {len(_EMPTY_FINGERPRINT)} bytes")
    return utf8_bytes(filled)[0].view("<i4").reshape(-1, LANES)


def _estimate_similarity(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    a = _unpack(firsts).astype(np.float64)
    b = _unpack(seconds).astype(np.float64)
    squared_distance = np.square(a - b).sum(axis=1)
    sum_of_squares = (a * a + b * b).sum(axis=1)
    return pa.array(np.maximum(1 - squared_distance / np.maximum(sum_of_squares, 1), 0))
