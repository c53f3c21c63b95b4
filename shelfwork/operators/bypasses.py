"""Contract low-degree graph nodes while preserving distances between the remaining nodes.

Each task collects a slice of low-degree nodes and repeatedly contracts an independent set of them.
Within a task, edges are stored as arrays with three rows: `a`, `b` and length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from shelfwork import sizing
from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.joins import skew_join
from shelfwork.scratch import discarding_steps

# Pickle the task-side helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Only low-degree nodes are contracted. Nodes of somewhat higher degree are also collected, since
# they may become eligible as their neighbours are removed.
_LOW_DEGREE_THRESHOLD = 6
_MAX_COLLECTED_DEGREE = 24
_MAX_CONTRACTION_ROUNDS = 64


def contract_low_degree_nodes(
    graph: DataFrame, pinned_node: int, seed: int, slice_size: int
) -> DataFrame:
    """Contract low-degree nodes and return the materialized edge changes.

    `graph` must contain each edge `a`-`b` in both directions, with its `length`. Each output row is
    an edge to add, an edge to delete (null `length`), or, if `is_route` is set, a path from a
    contracted node to a remaining node. `pinned_node` is never contracted.
    """
    degrees = graph.filter(f"a != {pinned_node}").groupBy("a").count()
    has_priority = f"b = {pinned_node} OR xxhash64({seed}, a) < xxhash64({seed}, b)"
    with discarding_steps() as materialize_result:
        nodes = (
            skew_join(
                graph,
                degrees.filter(f"count <= {_MAX_COLLECTED_DEGREE}"),
                "a",
                "left_semi",
            )
            .groupBy("a")
            .agg(
                *aliased_exprs(
                    edges=f"collect_list(struct(b, length, {has_priority} AS goes_first))"
                )
            )
        )
        if sizing.is_small(graph):
            # Partitioning a graph that is small enough to broadcast would only add passes.
            nodes = nodes.coalesce(1)
        output_schema = "a bigint, b bigint, length bigint, is_route boolean"
        return materialize_result(
            nodes.mapInArrow(partial(_contract_slices, slice_size), output_schema)
        )


def _contract_slices(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        while len(buffer) >= size:
            yield from _contract_slice(buffer[:size])
            buffer = buffer[size:]
    if buffer:
        yield from _contract_slice(buffer)


def _contract_slice(adjacency: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Contract a slice's eligible nodes. Of two neighbours in different slices, only one is eligible."""
    sources = adjacency["a"].take(pc.list_parent_indices(adjacency["edges"])).to_numpy()
    targets, lengths, has_priority = map(
        np.asarray, adjacency["edges"].flatten().flatten()
    )
    nodes, codes = np.unique(np.concatenate([sources, targets]), return_inverse=True)
    a, b = np.split(codes, 2)
    is_eligible = np.bincount(a, minlength=len(nodes)) > 0
    is_eligible[a[~has_priority & ~is_eligible[b]]] = False

    edges = original_edges = _deduplicate_edges(
        np.hstack([[a, b, lengths], [b, a, lengths]])
    )
    is_contracted = np.zeros(len(nodes), bool)
    rounds = []
    while (
        len(rounds) < _MAX_CONTRACTION_ROUNDS
        and (
            is_selected := _select_independent_set(edges, is_eligible & ~is_contracted)
        ).any()
    ):
        is_contracted |= is_selected
        rounds.append(out_edges := edges[:, is_selected[edges[0]]])
        remaining_edges = edges[:, ~is_selected[edges[:2]].any(axis=0)]
        edges = _deduplicate_edges(
            np.hstack(
                [remaining_edges, _two_hop_paths(out_edges[[1, 0, 2]], out_edges)]
            )
        )

    routes = np.empty((3, 0), np.int64)
    for out_edges in reversed(rounds):
        new_routes = np.hstack(
            [
                out_edges[:, ~is_contracted[out_edges[1]]],
                _two_hop_paths(out_edges, routes),
            ]
        )
        routes = _deduplicate_edges(np.hstack([routes, new_routes]))

    def to_batch(
        changes: np.ndarray, is_route: bool = False, is_deleted: bool = False
    ) -> pa.RecordBatch:
        length = pa.nulls(len(changes[2]), pa.int64()) if is_deleted else changes[2]
        columns = [
            nodes[changes[0]],
            nodes[changes[1]],
            length,
            np.full(len(length), is_route),
        ]
        return pa.record_batch(columns, ["a", "b", "length", "is_route"])

    yield to_batch(edges)
    yield to_batch(
        original_edges[:, is_contracted[original_edges[:2]].any(axis=0)],
        is_deleted=True,
    )
    yield to_batch(routes, is_route=True)


def _select_independent_set(edges: np.ndarray, is_eligible: np.ndarray) -> np.ndarray:
    """Select non-adjacent low-degree nodes, preferring lower degree and breaking ties randomly."""
    a, b, _ = edges
    degrees = np.bincount(a, minlength=len(is_eligible))
    is_candidate = is_eligible & (degrees > 0) & (degrees <= _LOW_DEGREE_THRESHOLD)
    ranks = degrees * len(is_eligible) + np.random.default_rng(len(a)).permutation(
        len(is_eligible)
    )
    is_candidate[a[is_candidate[b] & (ranks[b] < ranks[a])]] = False
    return is_candidate


def _two_hop_paths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return all paths along a `left` edge, then a `right` edge. `right` must be sorted by source."""
    starts, ends = (
        np.searchsorted(right[0], left[1], side) for side in ("left", "right")
    )
    counts = ends - starts
    left_idx = np.repeat(np.arange(len(counts)), counts)
    right_idx = np.arange(len(left_idx)) + (ends - np.cumsum(counts))[left_idx]
    return np.stack(
        [
            left[0, left_idx],
            right[1, right_idx],
            left[2, left_idx] + right[2, right_idx],
        ]
    )


def _deduplicate_edges(edges: np.ndarray) -> np.ndarray:
    """Return the shortest edge per (source, target) pair in sorted order, dropping self-loops."""
    a, b, lengths = edges[:, edges[0] != edges[1]]
    pairs, codes = np.unique(a << 32 | b, return_inverse=True)
    min_lengths = np.full(len(pairs), np.iinfo(np.int64).max)
    np.minimum.at(min_lengths, codes, lengths)
    return np.stack([*np.divmod(pairs, 1 << 32), min_lengths])
