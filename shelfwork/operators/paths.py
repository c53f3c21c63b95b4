"""Single-source shortest distances, in few rounds whether the graph is wide or deep.

The search expands from the source by joining its frontier to the edges, which are materialized
once. While the frontier stays proportional to the visited set, this takes a logarithmic number of
rounds. When it shrinks, the remaining graph is deep rather than wide. Its low-degree nodes are then
contracted in parallel by adding shortcut edges between their neighbours, and the search resumes on
the smaller graph. Each contracted node records its *routes* to the remaining nodes, and its
distance is derived from theirs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork import sizing
from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.bypasses import contract_low_degree_nodes
from shelfwork.operators.components import connected_components
from shelfwork.operators.joins import HotKeys, skew_join
from shelfwork.operators.key_sets import build_key_set
from shelfwork.operators.outcomes import union_all
from shelfwork.scratch import release_materialized, discarding_steps, materialize

SOURCE = 0

_NODES_IN_MEMORY = 100_000
# After this many rounds, the search continues only while the last two frontiers make up at least
# this fraction of all frontier rows so far.
_MAX_SLOW_ROUNDS = 8
_MIN_PROGRESS_RATIO = 0.25
# Contracting fewer nodes than this costs more than it saves.
_MIN_CONTRACTION_NODES = 16
_FRONTIERS_PER_MERGE = 16


def distances_from_source(edges: DataFrame) -> DataFrame:
    """Return the shortest `distance` to each `node` reachable from `SOURCE`.

    Edges `a`-`b` are undirected, and node ids are integers.
    """
    graph = _materialize_edges(
        edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", "1L AS length")
    )
    settled = [edges.sparkSession.sql(f"SELECT {SOURCE}L AS node, 0L AS distance")]
    contractions = []
    max_slow_rounds = _MAX_SLOW_ROUNDS
    if sizing.is_small(graph):
        # Contracting a small graph costs no more than a few search rounds.
        graph, _ = _contract_graph(graph, contractions)
    while True:
        reached, settled_bound = _search_from_source(graph, max_slow_rounds)
        if settled_bound is None:
            settled.append(reached)
            break
        settled.append(reached.filter(f"distance < {settled_bound}"))
        graph = _replace_graph(
            graph, _build_unsettled_graph(graph, reached, settled_bound)
        )
        if not contractions and not sizing.is_small(graph):
            graph = _replace_graph(graph, _filter_source_component(graph))
        graph, num_contracted = _contract_graph(graph, contractions)
        max_slow_rounds = (
            _MAX_SLOW_ROUNDS
            if num_contracted >= _MIN_CONTRACTION_NODES * max_slow_rounds
            else 2 * max_slow_rounds
        )

    for contraction in reversed(contractions):
        routes = contraction.filter("is_route").selectExpr("a", "b AS node", "length")
        routes_by_node = skew_join(routes, union_all(settled), "node").groupBy(
            F.col("a").alias("node")
        )
        settled.append(
            materialize(
                routes_by_node.agg(*aliased_exprs(distance="min(distance + length)"))
            )
        )
    release_materialized(graph, *contractions)
    return union_all(settled)


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Materialize the shortest edge per node pair, dropping loops and pairs with any null length."""
    return materialize(
        edges.filter("a != b")
        .groupBy("a", "b")
        .agg(*aliased_exprs(length="if(count(length) = count(*), min(length), NULL)"))
        .dropna()
        .sortWithinPartitions("a")
    )


def _replace_graph(graph: DataFrame, edges: DataFrame) -> DataFrame:
    new_graph = _materialize_edges(edges)
    release_materialized(graph)
    return new_graph


def _search_from_source(
    graph: DataFrame, max_slow_rounds: int
) -> tuple[DataFrame, int | None]:
    """Expand the frontier until it is empty or progress slows.

    Return the best known distances and the bound below which they are final (None if all are).
    """
    inner_edges = graph.filter(f"a != {SOURCE} AND b != {SOURCE}")
    hot = HotKeys(graph, "a")
    max_length = inner_edges.agg(F.max("length")).first()[0] or 0
    frontier = graph.filter(f"a = {SOURCE}").selectExpr(
        "b AS node", "length AS distance"
    )
    frontiers, sizes = [frontier], []
    while True:
        size, min_distance = frontier.selectExpr("count(*)", "min(distance)").first()
        sizes.append(size)
        if not size or (
            len(sizes) > max_slow_rounds
            and sum(sizes[-2:]) < _MIN_PROGRESS_RATIO * sum(sizes)
        ):
            break
        # Nodes closer to the source than this cannot be adjacent to the frontier.
        visited = union_all(frontiers).filter(
            f"distance >= {min_distance - max_length}"
        )
        with discarding_steps() as keep:
            frontier = keep(_relax_edges(inner_edges, hot, frontier, visited))
        frontiers = [*_merge_frontiers(frontiers), frontier]
    reached = materialize(
        union_all(frontiers)
        .groupBy("node")
        .agg(*aliased_exprs(distance="min(distance)"))
    )
    release_materialized(*frontiers)
    return reached, min_distance


def _relax_edges(
    graph: DataFrame, hot: HotKeys, frontier: DataFrame, visited: DataFrame
) -> DataFrame:
    """Return the frontier's neighbours that are newly reached or now have a shorter distance."""
    if not hot.is_small:
        graph = build_key_set(graph, "a", frontier.select("node")).narrow(graph, "a")
    outgoing_edges = skew_join(
        graph, frontier.withColumnRenamed("node", "a"), "a", hot=hot
    )
    return (
        union_all(
            [
                outgoing_edges.selectExpr("b AS node", "distance + length AS offer"),
                visited,
            ]
        )
        .groupBy("node")
        .agg(*aliased_exprs(offer="min(offer)", distance="min(distance)"))
        .filter("distance IS NULL OR offer < distance")
        .selectExpr("node", "offer AS distance")
    )


def _merge_frontiers(frontiers: list[DataFrame]) -> list[DataFrame]:
    if len(frontiers) < _FRONTIERS_PER_MERGE:
        return frontiers
    merged = materialize(union_all(frontiers).sortWithinPartitions("distance"))
    release_materialized(*frontiers)
    return [merged]


def _build_unsettled_graph(
    graph: DataFrame, reached: DataFrame, settled_bound: int
) -> DataFrame:
    """Remove settled nodes and add shortcut edges between the source and other reached nodes."""
    settled_nodes = reached.filter(f"distance < {settled_bound}").select("node")
    for endpoint in ("a", "b"):
        graph = skew_join(graph, settled_nodes.toDF(endpoint), endpoint, "left_anti")
    shortcuts = reached.filter(f"distance >= {settled_bound}").selectExpr(
        f"stack(2, {SOURCE}L, node, node, {SOURCE}L) AS (a, b)", "distance AS length"
    )
    return graph.unionByName(shortcuts)


def _filter_source_component(graph: DataFrame) -> DataFrame:
    nodes = graph.selectExpr("a AS node").distinct()
    components = materialize(connected_components(nodes, graph.filter("a < b")))
    component_ids = [
        row.leader for row in components.filter(f"node = {SOURCE}").collect()
    ]
    component_nodes = components.filter(F.col("leader").isin(component_ids)).selectExpr(
        "node AS a"
    )
    return skew_join(graph, component_nodes, "a", "left_semi")


def _contract_graph(
    graph: DataFrame, contractions: list[DataFrame]
) -> tuple[DataFrame, int]:
    """Contract repeatedly while the nodes removed per round fall geometrically, as in a chain.

    Append each round to `contractions`. Return the remaining graph and the total nodes removed.
    """
    total, previous_count = 0, math.inf
    while True:
        contractions.append(
            contract_low_degree_nodes(
                graph, SOURCE, len(contractions), _NODES_IN_MEMORY
            )
        )
        count = contractions[-1].filter("is_route").select("a").distinct().count()
        if count:
            graph = _replace_graph(
                graph, union_all([graph, contractions[-1].filter("NOT is_route")])
            )
        total += count
        if not _MIN_CONTRACTION_NODES <= count < 0.9 * previous_count:
            return graph, total
        previous_count = count
