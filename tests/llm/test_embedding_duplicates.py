"""LSH collision counting finds the same duplicate pairs as all-pairs cosine similarity."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwork.llm.embedding_duplicates import embedding_duplicate_groups
from shelfwork.llm.projections import (
    CosineLSHConfig,
    count_collisions,
    pairs_in_windows,
    project,
)
from tests.llm import plain
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, work_done


def table(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_candidates_are_pairs_within_same_cell_and_window():
    rng = np.random.default_rng(0)
    config = CosineLSHConfig()
    cells = rng.integers(-1, 1, 1500)
    positions = rng.integers(0, 256, 1500)
    chunks = pairs_in_windows(cells, positions, config)
    assert sorted(tuple(sorted(pair)) for chunk in chunks for pair in zip(*chunk)) == [
        (a, b)
        for a, b in combinations(range(1500), 2)
        if cells[a] == cells[b] and abs(positions[a] - positions[b]) <= config.window
    ]


@pytest.mark.parametrize("count", [8000, 32_000])
def test_finds_pairs_at_threshold_with_linear_shuffle_size(spark, tmp_path, count):
    rng = np.random.default_rng(count)
    vectors = normalize_vectors(rng.normal(size=(count, 64)))
    vectors[-1000:] = make_vectors_at_cosine(rng, vectors[:1000], 0.9301)
    rows = pa.table(
        {"vec_id": range(count), "embedding": list(vectors), "label": [1] * count}
    )
    pq.write_table(rows, tmp_path / "vectors")
    with work_done(spark) as metrics:
        result_df = embedding_duplicate_groups(
            spark.read.parquet(str(tmp_path / "vectors"))
        )
        dropped = result_df.filter("NOT kept").collect()
    assert len(dropped) == 1000 and metrics["shuffled"] < 32 * count
    assert {(row.vec_id - row.component_id, row.n_links) for row in dropped} == {
        (count - 1000, 1)
    }


@pytest.mark.parametrize("miss_rate", [0.1, 1e-6])
def test_collision_filter_meets_target_recall_with_few_false_positives(miss_rate):
    rng = np.random.default_rng(0)
    config = CosineLSHConfig(miss_rate=miss_rate)
    queries = normalize_vectors(rng.normal(size=(1000, 64)))
    left, right = (
        project(v, config)
        for v in (queries, make_vectors_at_cosine(rng, queries, 0.93))
    )
    is_candidate = (
        count_collisions(left[:, None], right, config) >= config.least_collisions
    )
    assert is_candidate.diagonal().mean() >= 1 - miss_rate
    assert is_candidate.sum() < 1.05 * len(queries)


@pytest.mark.parametrize("block_size", [1024, 40, 8])
def test_groups_match_all_pairs_reference_across_block_sizes(spark, block_size):
    rng = np.random.default_rng(block_size)
    config = CosineLSHConfig(cell_size=block_size, block_size=block_size)
    centres = rng.normal(size=(40, 16))[np.minimum(rng.integers(0, 50, 400), 39)]
    vectors = (centres + 0.27 * rng.normal(size=centres.shape)).tolist()
    for centre in (vectors[0], centres[-1], *vectors[1:3]):
        noise_scale = rng.choice([0.01, 0.2], (100, 1))
        vectors += (centre + noise_scale * rng.normal(size=(100, 16))).tolist()
    vectors += vectors[:10] * 2
    rows = [(-3 * n, vector, int(n % 7 == 0)) for n, vector in enumerate(vectors)]
    assert (config.halvings(512) > 0) == (block_size < 1024)
    result_df = embedding_duplicate_groups(table(spark, rows), config)
    assert_rows(result_df, plain.embedding_groups(rows))


def test_counts_links_in_large_cluster_without_materializing_pairs(spark):
    n_copies = 40_000
    embedding_expr = "transform(sequence(1, 8), i -> i + hash(id, i) / 1e11)"
    cluster_df = spark.range(n_copies).selectExpr(
        "id AS vec_id", f"{embedding_expr} AS embedding", "1 AS label"
    )
    with work_done(spark) as metrics:
        groups = (
            embedding_duplicate_groups(cluster_df)
            .groupBy("n_links", "component_id")
            .count()
        )
        assert_rows(groups, [(n_copies - 1, 0, n_copies)])
    assert metrics["shuffled"] < 30 * n_copies


def test_invalid_vectors_have_no_matches(spark, large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    rows += [(23, [1.0, 0.0], 2), (None, [1.0, 0.0], 1)]
    duplicates = [(30, [1e300, 0.0], 1), (31, [1e-300, 0.0], 1), (31, [1e-300, 0.0], 1)]
    assert_rows(
        embedding_duplicate_groups(table(spark, rows + duplicates)),
        [(n, 0, n, True) for n, _, _ in rows]
        + [(n, 2, 30, n == 30) for n, _, _ in duplicates],
    )


def test_within_none_compares_rows_across_labels(spark):
    df = table(spark, [(1, [1.0, 0.1], None), (2, [2.0, 0.0], 5)])
    assert_rows(
        embedding_duplicate_groups(df, within=None), [(1, 1, 1, True), (2, 1, 1, False)]
    )
