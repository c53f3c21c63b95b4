"""Top-k set overlap search, computed in tiles to avoid materializing all pairs."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.joins import fan_out_join
from shelfwork.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SETS_PER_BLOCK = 1024
_MEMBER_BATCH_SIZE = 4096


def find_top_overlaps(bucketed_sets: DataFrame, top: int, fewest: int) -> DataFrame:
    """Return candidate (`id`, `other_id`, `overlap`) rows that include each set's `top` matches.

    Each row of `bucketed_sets` assigns a set (`id`, `members`) to a bucket (`place`) of at most
    `size` sets. Sets match if they share a bucket and at least `fewest` members; ties go to the
    lower id. The result includes self-matches and may contain duplicates. All values are integers.
    """
    blocks = materialize(
        bucketed_sets.groupBy(
            "place",
            *aliased_exprs(block=f"pmod(hash(id), ceil(size / {_SETS_PER_BLOCK}))"),
        )
        .agg(*aliased_exprs(sets="sort_array(collect_list(struct(id, members)))"))
        .select("place", "sets")
    )
    tiles = fan_out_join(blocks, blocks.toDF("place", "others"), "place")
    return tiles.mapInArrow(
        partial(_top_overlaps_in_tiles, top, fewest),
        "id bigint, other_id bigint, overlap bigint",
    )


def _top_overlaps_in_tiles(
    top: int, fewest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for batch in batches:
        for left, right in zip(batch["sets"], batch["others"], strict=True):
            (left_ids, left_sets), (right_ids, right_sets) = (
                left.values.flatten(),
                right.values.flatten(),
            )
            overlaps = _count_overlaps(left_sets, right_sets)
            sort_keys = np.arange(len(right_sets)) - overlaps * len(right_sets)
            top_indices = np.argpartition(
                sort_keys, min(top, len(right_sets)) - 1, axis=1
            )[:, :top]
            rows = np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
            columns = top_indices.ravel()
            arrays = [
                left_ids.take(rows),
                right_ids.take(columns),
                overlaps[rows, columns],
            ]
            yield pa.record_batch(arrays, ["id", "other_id", "overlap"]).filter(
                arrays[2] >= fewest
            )


def _count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between the left and right sets."""
    shared_members = np.intersect1d(left.flatten(), right.flatten())
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_members), _MEMBER_BATCH_SIZE):
        batch = shared_members[start : start + _MEMBER_BATCH_SIZE]
        overlaps += (
            _membership_matrix(left, batch) @ _membership_matrix(right, batch).T
        ).astype(np.int64)
    return overlaps


def _membership_matrix(sets: pa.ListArray, values: np.ndarray) -> np.ndarray:
    members = sets.flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    column_indices = np.searchsorted(values, members) % len(values)
    is_match = values[column_indices] == members
    matrix = np.zeros((len(sets), len(values)), np.float32)
    matrix[row_indices[is_match], column_indices[is_match]] = 1
    return matrix
