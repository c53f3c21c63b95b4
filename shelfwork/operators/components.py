"""Connected components by iterative contraction.

Each pass partitions the edges by node, and each task assigns one root to each of its local
components. A node assigned different roots in different tasks links those roots, and these links
form the smaller graph for the next pass. Roots are chosen in a new hash order on every pass, so
even a long chain shrinks by a constant factor per pass (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork import sizing
from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.joins import HotKeys, skew_join
from shelfwork.scratch import (
    release_materialized,
    discarding_steps,
    materialize,
    materialize_if_needed,
)

# Pickle the task-side helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGES_IN_MEMORY = 1_000_000


def group_connected_nodes(
    memberships: DataFrame, node: str, link_keys: Sequence[str]
) -> DataFrame:
    """Group `node` values that are transitively connected by shared, non-null `link_keys` values.

    Returns one row per node with its component's minimum node (`leader`) and `size`. Nodes sharing
    a key are linked to their minimum node rather than pairwise, so the edge count stays linear.
    """
    memberships = materialize_if_needed(memberships)
    valid_memberships = memberships.dropna(subset=list(link_keys))
    hubs = valid_memberships.groupBy(*link_keys).agg(*aliased_exprs(b=f"min({node})"))
    edges = skew_join(valid_memberships, hubs, link_keys).selectExpr(
        f"{node} AS a", "b"
    )
    nodes = memberships.selectExpr(f"{node} AS node").distinct()
    return connected_components(nodes, edges).withColumnRenamed("node", node)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct `node` with its component's minimum node (`leader`) and `size`.

    `edges` has the columns `a` and `b`. Direction, duplicates and self-loops are ignored.
    """
    with discarding_steps() as materialize_result:
        labelled = materialize_result(
            nodes.join(_find_component_roots(edges), "node", "left").selectExpr(
                "node", "coalesce(root, node) AS root"
            )
        )
    components = labelled.groupBy("root").agg(
        *aliased_exprs(leader="min(node)", size="count(*)")
    )
    return skew_join(labelled, components, "root").drop("root")


def local_connected_components(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Map nodes 0 to `num_nodes` - 1 to the minimum node reachable via edges `a`-`b`, in memory."""
    root = np.arange(num_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return root


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-isolated node with a `root` that uniquely identifies its component."""
    passes = []
    while True:
        with discarding_steps() as materialize_result:
            passes.append(materialize_result(_contract(edges, seed=len(passes))))
        edges = (
            passes[-1]
            .filter("size(roots) > 1")
            .selectExpr("root AS a", "explode(roots) AS b")
        )
        if edges.isEmpty():
            break

    resolved = passes.pop()
    while passes:
        earlier, later = passes.pop(), resolved
        resolved = materialize(_remap_roots(earlier.drop("roots"), later))
        release_materialized(earlier, later)
    return resolved.select("node", "root")


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's local `roots` (at most one per slice) and their minimum as `root`."""
    node_type = edges.schema["a"].dataType.simpleString()
    symmetric_edges = materialize_if_needed(
        edges.filter("a != b").selectExpr("stack(2, a, b, b, a) AS (a, b)")
    )
    if sizing.is_small(symmetric_edges):
        # Partitioning a graph that is small enough to broadcast would only add passes.
        partitioned = symmetric_edges.withColumn("home", F.col("a")).coalesce(1)
    else:
        # Partition a high-degree node's edges by their other endpoint to avoid skew.
        is_hub = F.xxhash64("a").isin(list(HotKeys(symmetric_edges, "a").tiles))
        partition_key = F.when(is_hub, F.col("b")).otherwise(F.col("a"))
        partitioned = symmetric_edges.withColumn("home", partition_key).repartition(
            "home"
        )
    return (
        # Sort for determinism, so a retried task produces the same slices and roots.
        partitioned.sortWithinPartitions("home", "a", "b")
        .selectExpr(
            "a",
            "b",
            f"xxhash64({seed}, a) AS a_order",
            f"xxhash64({seed}, b) AS b_order",
        )
        .mapInArrow(_merge_slices, f"node {node_type}, root {node_type}")
        .groupBy("node")
        .agg(*aliased_exprs(root="min(root)", roots="collect_set(root)"))
    )


def _remap_roots(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Replace the roots of an earlier pass with the merged roots from later passes."""
    root_mapping = later.selectExpr("node AS root", "root AS merged_into")
    return skew_join(earlier, root_mapping, "root", "left").selectExpr(
        "node", "coalesce(merged_into, root) AS root"
    )


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= _EDGES_IN_MEMORY:
            yield _merge(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _merge(pa.Table.from_batches(buffer))


def _merge(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in `edges` to the node with the lowest hash in its local component."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate(
        [edges["a_order"].to_numpy(), edges["b_order"].to_numpy()]
    )
    order = np.argsort(hashes)
    root = local_connected_components(
        len(order), *np.split(np.argsort(order)[codes], 2)
    )
    nodes = endpoints.dictionary.take(order)
    return pa.RecordBatch.from_arrays([nodes, nodes.take(root)], ["node", "root"])
