"""Measure what each filter in a chain removes, for every filter order, in one scan of the texts.

Each document gets a bitmask of the filters it fails, and Spark counts the documents per mask. The
rows that survive a chain depend only on the set of filters applied so far. All subsets are therefore
enumerated in Gray code order, toggling one filter at a time, and each step of any filter order is
computed as the difference between two subsets' counts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.frames import store, vectorized, with_computed_columns
from shelfwork.operators.joins import skew_join

# Each group has 2^n masks and filter subsets, and its Shapley sums of n! terms must fit in 64 bits.
MAX_FILTERS = 10
_MAX_PERMUTED_FILTERS = 7


@dataclass(frozen=True)
class DuplicateFilter:
    """A filter that rejects a row if one with a smaller `doc_id` has the same non-null `value`."""

    value: Column


def evaluate_filters(
    docs: DataFrame,
    filters: Mapping[str, Column | DuplicateFilter],
    **passthrough_cols: Column,
) -> DataFrame:
    """Return each row's `doc_id`, its `passthrough_cols` and a bitmask of the filters it `failed`.

    Bit i is set if the i-th filter's condition is true; a null condition passes. Every filter is
    evaluated on every row. Texts are read once and never shuffled, as `DuplicateFilter` compares
    SHA-256 digests. Rows with a null id are ignored by duplicate detection, and rows that share an
    id are not duplicates of each other.
    """
    _validate_filters(filters)
    filters_by_bit = dict(zip((1 << i for i in range(len(filters))), filters.values()))
    dedup_keys = {
        bit: f.value
        for bit, f in filters_by_bit.items()
        if isinstance(f, DuplicateFilter)
    }
    predicate_bits = (
        F.when(f, bit).otherwise(0)
        for bit, f in filters_by_bit.items()
        if bit not in dedup_keys
    )
    evaluated = store(
        docs.select(
            F.col("doc_id").cast("bigint"),
            sum(predicate_bits, F.lit(0)).alias("failed"),
            *(
                _digest(value).alias(f"digest{bit}")
                for bit, value in dedup_keys.items()
            ),
            *(
                column.alias(f"carried{i}")
                for i, column in enumerate(passthrough_cols.values())
            ),
        )
    )
    result = evaluated
    for bit in dedup_keys:
        duplicate_groups = (
            evaluated.groupBy(f"digest{bit}")
            .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
            .filter("original < last")
        )
        result = (
            skew_join(result, duplicate_groups.drop("last"), f"digest{bit}", "left")
            .withColumn("failed", F.expr(f"failed + if(original < doc_id, {bit}, 0)"))
            .drop("original")
        )
    restored_cols = (
        F.col(f"carried{i}").alias(name) for i, name in enumerate(passthrough_cols)
    )
    return result.select("doc_id", *restored_cols, "failed")


def audit_filters(
    filter_results: DataFrame,
    filters: Sequence[str],
    part: Column | str,
    losses: Mapping[str, Column] | None = None,
    orders: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Aggregate `failed` bitmasks into one row per group (`part`), `filter_order` and `step`.

    Steps are numbered from 1. `kept` and `removed` count the group's rows that the step's `filter`
    keeps and removes. `redundant` counts rows that fail it but were removed earlier, and
    `unique_fails` those that fail only this filter. `shapley` sums the filter's removals over all
    permutations of all filters. Each entry in `losses` counts the removed rows that satisfy its
    condition. `orders` lists the chains to audit and defaults to all permutations.

    Zero counts are included. A null `part` forms its own group, a null mask means no failures, and
    duplicate rows are each counted. Counts are partially aggregated before the shuffle, so groups
    can be of any size. Empty input returns an empty result.
    """
    _validate_filters(filters)
    losses = losses or {}
    counts = F.array(F.count("*"), *map(F.count_if, losses.values()))
    mask = F.coalesce(F.col("failed").cast("int"), F.lit(0)).bitwiseAND(
        2 ** len(filters) - 1
    )
    mask_counts = (
        filter_results.groupBy(part, mask)
        .agg(counts)
        .toDF("part", "mask", "tallies")
        .groupBy("part")
        .agg(F.collect_list(F.struct("mask", "tallies")).alias("cells"))
    )
    stats_udf = vectorized(
        partial(_compute_part_stats, len(filters)),
        "survivors array<array<long>>, shapley array<long>",
    )
    steps = (
        with_computed_columns(mask_counts, cells=stats_udf("cells"))
        .select("part", "cells.*", F.inline(_build_order_steps(filters, orders)))
        .selectExpr("*", "shiftleft(1, nth) AS own")
    )

    def build_removed_expr(applied_mask: str, metric_index: int = 0) -> str:
        return f"(survivors[{applied_mask}][{metric_index}] - survivors[{applied_mask} + own][{metric_index}])"

    return steps.select(
        *["part", "filter_order", "step", "filter"],
        F.expr("survivors[earlier + own][0] AS kept"),
        F.expr(f"{build_removed_expr('earlier')} AS removed"),
        F.expr(
            f"{build_removed_expr('0')} - {build_removed_expr('earlier')} AS redundant"
        ),
        F.expr(f"{build_removed_expr('size(survivors) - 1 - own')} AS unique_fails"),
        *(
            F.expr(build_removed_expr("earlier", i)).alias(name)
            for i, name in enumerate(losses, 1)
        ),
        F.expr("shapley[nth] AS shapley"),
    )


def count_survivors_by_subset(mask_counts: np.ndarray) -> np.ndarray:
    """Count the rows that survive each subset of filters, given the counts per failure mask.

    Tracks how many active filters each mask fails. A mask's counts are subtracted from the running
    total when that number rises above zero, and added back when it returns to zero.
    """
    masks = np.arange(len(mask_counts))
    active_mask = 0
    failure_counts = np.zeros(len(mask_counts), np.int8)
    survivors_by_subset = np.empty_like(mask_counts)
    survivors_by_subset[active_mask] = survivors = mask_counts.sum(axis=0)
    for step in range(1, len(mask_counts)):
        toggled_bit = step & -step
        active_mask ^= toggled_bit
        fails_filter = masks & toggled_bit != 0
        if active_mask & toggled_bit:
            survivors = survivors - mask_counts[
                fails_filter & (failure_counts == 0)
            ].sum(axis=0)
            failure_counts += fails_filter
        else:
            failure_counts -= fails_filter
            survivors = survivors + mask_counts[
                fails_filter & (failure_counts == 0)
            ].sum(axis=0)
        survivors_by_subset[active_mask] = survivors
    return survivors_by_subset


def _validate_filters(filters: Sequence[str] | Mapping) -> None:
    if not 1 <= len(filters) == len(set(filters)) <= MAX_FILTERS:
        raise ValueError(
            f"audit 1 to {MAX_FILTERS} distinct filters, not {list(filters)}"
        )


def _digest(value: Column) -> Column:
    return F.unhex(F.sha2(value.cast("string"), 256))


def _build_order_steps(
    filters: Sequence[str], orders: Sequence[Sequence[str]] | None
) -> Column:
    """Build an array of all steps, each with its filter index (`nth`) and `earlier` filter mask."""
    if orders is None:
        if len(filters) > _MAX_PERMUTED_FILTERS:
            raise ValueError(
                f"{len(filters)} filters have too many orders; name those to audit"
            )
        orders = list(permutations(filters))
    filter_indices = {name: i for i, name in enumerate(filters)}
    if invalid_orders := [
        order
        for order in orders
        if len(filter_indices.keys() & set(order)) < len(order)
    ]:
        raise ValueError(
            f"{invalid_orders[0]} repeats a filter or names one that is not in {list(filters)}"
        )
    steps = [
        {
            "filter_order": list(order),
            "step": position + 1,
            "filter": name,
            "nth": filter_indices[name],
            "earlier": sum(
                1 << filter_indices[previous] for previous in order[:position]
            ),
        }
        for order in orders
        for position, name in enumerate(order)
    ]
    fields = (
        "filter_order: array<string>, step: int, filter: string, nth: int, earlier: int"
    )
    return F.from_json(F.lit(json.dumps(steps)), f"array<struct<{fields}>>")


def _compute_part_stats(filters: int, parts: pa.Array) -> pa.Array:
    masks, counts = parts.flatten().flatten()
    counts = counts.flatten().to_numpy().reshape(len(masks), -1)
    mask_counts = np.zeros((2**filters, len(parts), counts.shape[1]), np.int64)
    mask_counts[masks.to_numpy(), pc.list_parent_indices(parts).to_numpy()] = counts
    survivors = count_survivors_by_subset(mask_counts)

    # A filter directly follows a given set of k other filters in k! (n - 1 - k)! permutations.
    weights = np.array(
        [math.factorial(k) * math.factorial(filters - 1 - k) for k in range(filters)]
    )
    shapley = np.empty((len(parts), filters), np.int64)
    for i in range(filters):
        subsets = np.flatnonzero(np.arange(len(mask_counts)) >> i & 1 == 0)
        removed = survivors[subsets, :, 0] - survivors[subsets | 1 << i, :, 0]
        shapley[:, i] = weights[np.bitwise_count(subsets)] @ removed
    fields = [
        _to_nested_list_array(survivors.swapaxes(0, 1)),
        _to_nested_list_array(shapley),
    ]
    return pa.StructArray.from_arrays(fields, ["survivors", "shapley"])


def _to_nested_list_array(values: np.ndarray) -> pa.Array:
    nested = pa.array(values.ravel())
    for size in reversed(values.shape[1:]):
        nested = pa.ListArray.from_arrays(
            np.arange(0, len(nested) + 1, size, np.int32), nested
        )
    return nested
