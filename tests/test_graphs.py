"""Tests for graph operators on topologies that need more than a fixed number of iterations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from shelfwork.operators import components, distance, paths
from shelfwork.plans.discovery.authors import authorship_distance
from shelfwork.plans.reports.questions import TITLE
from shelfwork.plans.scoring.suggestions import suggest_by_walk
from shelfwork.specs import load_spec_sql
from tests.support import assert_matches_sql, assert_rows, settings, work_done


def test_connected_components_on_chain_star_and_random_edges(
    spark, any_size, monkeypatch
):
    monkeypatch.setattr(components, "_EDGES_IN_MEMORY", 500)
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(1500)]
    edges += [(2999, n) for n in range(2000, 3000)]
    edges += [
        (rng.randrange(3000, 4000), rng.randrange(3000, 4000)) for _ in range(500)
    ]
    members = {node: {node} for node in range(4000)}
    for a, b in edges:
        smaller, larger = sorted((members[a], members[b]), key=len)
        larger |= smaller
        members.update(dict.fromkeys(smaller, larger))

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        result = components.connected_components(
            spark.range(4000).toDF("node"),
            spark.createDataFrame(edges, "a bigint, b bigint"),
        )
    assert_rows(
        result, ((node, min(group), len(group)) for node, group in members.items())
    )


def test_distance_uses_shortest_path_and_lowest_neighbour_id(spark, export):
    credits = [
        (1, "a"),
        (3, "a"),
        (2, "a"),
        (2, "b"),
        (3, "c"),
        (4, "b"),
        (4, "c"),
        (4, "d"),
    ]
    credits += [
        (5, "d"),
        (5, "e"),
        (99, "e"),
        (99, "f"),
        (6, "f"),
        (1, None),
        (7, None),
    ]
    data_dir = export(
        books=[(1, "start"), (8, "start"), *((n, "other") for n in range(2, 8))],
        book_authors=[(n, *credit) for n, credit in enumerate(credits)],
    )
    assert_rows(
        authorship_distance(spark, data_dir, "start"),
        [(1, 0, None), (8, 0, None), (2, 1, 1), (3, 1, 1), (4, 2, 2), (5, 3, 4)],
    )


def test_distance_traverses_chain_of_thousands_of_books(spark, export):
    book_ids = range(3000)
    data_dir = export(
        books=[(n, f"Tomo {n}") for n in book_ids],
        book_authors=[
            (2 * n + side, n, f"Autora {n + side}") for n in book_ids for side in (0, 1)
        ],
    )
    expected = [(n, n, n - 1 if n else None) for n in book_ids]
    assert_rows(authorship_distance(spark, data_dir, "Tomo 0"), expected)


def test_distance_scales_to_chain_of_250k_credits(spark):
    books = spark.range(125_000).selectExpr("id", "'Tomo ' || id AS title")
    credits = books.selectExpr(
        "id AS book_id",
        "explode(array('Autora ' || id, 'Autora ' || (id + 1))) AS author_name",
    )
    df = distance.authorship_distance(books, credits, "Tomo 0")
    assert (
        df.filter("hops = book_id AND via_book_id <=> nullif(hops - 1, -1)").count()
        == 125_000
    )


@pytest.mark.parametrize("nodes_in_memory", [40, 50_000])
def test_distance_is_independent_of_graph_partitioning(
    spark, export, monkeypatch, nodes_in_memory
):
    monkeypatch.setattr(paths, "_NODES_IN_MEMORY", nodes_in_memory)
    rng = random.Random(0)
    data_dir = export(
        books=[(n, TITLE if n < 12 else "other") for n in range(400)],
        book_authors=[(n, n // 2, f"Autora {rng.randrange(520)}") for n in range(800)],
    )
    result = authorship_distance(spark, data_dir)
    assert result.filter("hops > 8").count() > 0
    assert_matches_sql(result, load_spec_sql("authorship_distance"), data_dir)


def reference_distances(edges: list[tuple[int, int]]) -> dict[int, int]:
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    distances = {paths.SOURCE: 0}
    queue = [paths.SOURCE]
    for node in queue:
        for neighbour in set(adjacency[node]) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_distances_match_bfs_on_chain_dense_band_and_grid(spark, any_size):
    chain = [(n, n + 1) for n in range(12)]
    dense_band = [(n, n + step) for n in range(12, 90) for step in range(1, 14)]
    grid = [(n, n + step) for n in range(100, 300) for step in (1, 10)]
    unreachable = [(-n, -n - 1) for n in range(1, 300)]
    edges = chain + dense_band + grid + unreachable + [(5, 5), (1, 0), (3, 299)]
    result = paths.distances_from_source(spark.createDataFrame(edges, "a long, b long"))
    assert_rows(result, reference_distances(edges).items())


def test_wide_graph_edges_are_not_rewritten_per_bfs_level(spark, large):
    edges = spark.range(30_000).selectExpr(
        "id % 10000 AS a", "pmod(xxhash64(id), 10000) AS b"
    )
    with work_done(spark) as metrics:
        result = paths.distances_from_source(edges)
    assert_rows(result, reference_distances(edges.collect()).items())
    assert metrics["wrote"] <= 2 * 30_000 + 3 * 10_000


def test_single_random_walk_step_matches_hand_computed_weights(spark, export):
    data_dir = export(
        books=[(n, "t") for n in range(1, 5)],
        book_authors=[(1, 1, "a"), (2, 2, "a"), (3, 2, "a")],
        scores=[(1, "i", "t", 100, 1), (2, "i", "t", 100, 3), (3, "i", "t", 100, 99)],
    )
    weights = dict(suggest_by_walk(spark, data_dir, steps=1, restart=0.2).collect())
    assert weights == pytest.approx({1: 0.3, 2: 0.2, 3: 0.5, 4: 0.0})
