"""Source mixing meets per-source targets while minimizing document repetition."""

from __future__ import annotations

import random
import time
from collections import Counter
from itertools import product

import pytest

from shelfwork.llm.mixing import mix_sources, plan_mix
from shelfwork.llm.routing import solve_min_cost_flow, allocate_budget
from shelfwork.llm.stages import assign_source_weights
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import collect_row_counts, settings, work_done


def test_budget_above_source_capacity_is_redistributed_by_weight():
    assert allocate_budget(100, [5, 2, 1, 0], [10, 50, 100, 100]) == [10, 50, 40, 0]
    assert allocate_budget(100, [1, 1], [10, 0]) == [10, 0]


@pytest.mark.parametrize("seed", range(25))
def test_solver_finds_min_cost_max_flow(seed):
    rng, max_epochs = random.Random(seed), 3
    sizes = {pattern: rng.randint(0, 2) for pattern in [(0, 1), (0, 2), (1,), (2,)]}
    quotas = [rng.randint(0, 4) for _ in range(3)]
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts) -> tuple:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        is_feasible = all(
            outflow[p] <= max_epochs * sizes[p] and inflow[s] <= quotas[s]
            for p, s in arcs
        )
        cost = sum(
            (1 + word // (sizes[p] or 1)) ** 2
            for p in sizes
            for word in range(outflow[p])
        )
        return is_feasible, sum(amounts), -cost

    flows = solve_min_cost_flow(sizes, quotas, max_epochs)
    candidate_flows = product(*(range(quotas[source] + 1) for _, source in arcs))
    actual = [flows[pattern][source] for pattern, source in arcs]
    assert score_flow(actual) == max(map(score_flow, candidate_flows))


def test_solver_scales_to_20k_overlapping_patterns():
    rng = random.Random(0)
    patterns = (
        tuple(sorted(rng.sample(range(60), rng.randint(3, 6)))) for _ in range(21_000)
    )
    sizes = {pattern: rng.randint(1, 1000) for pattern in patterns}
    quotas = [
        sum(sizes.values()) * (5, 2, 1)[source % 3] // 107 for source in range(60)
    ]
    start_time = time.process_time()
    inflow = Counter()
    for pattern_flows in solve_min_cost_flow(sizes, quotas, 2).values():
        inflow.update(pattern_flows)
    assert [inflow[source] for source in range(60)] == quotas
    assert len(sizes) > 20_000 and time.process_time() - start_time < 10


def test_mix_meets_source_targets_and_is_deterministic(spark, large):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["B", "é", None]
    rows = [(n, "w " * rng.randint(1, 40), rng.choice(sources)) for n in range(900)]
    rows += [(None, "one two three", "twins")] * 600 + [
        (7, text, "odd") for text in EDGE_CASE_TEXTS
    ]
    docs = make_documents(spark, [*rows, (8, "", "void")], ", source string")
    weights = assign_source_weights(docs)
    assert weights == {
        "B": 5,
        "hot": 2,
        "odd": 1,
        "twins": 5,
        "void": 2,
        "é": 1,
        None: 5,
    }

    sampled_words = Counter()
    targets = {}
    copy_counts = Counter()
    for row in plan_mix(docs, weights, budget=0.5).collect():
        assert row.uses in ([], [row.source], [row.source] * 2)
        sampled_words[row.source] += row.size * len(row.uses)
        targets[row.source] = row.quotas[0].target
        copy_counts[row.doc_id, row.text] += len(row.uses)
    total_words = sum(len((text or "").encode().split()) for _, text, _ in rows)
    assert sum(targets.values()) == pytest.approx(total_words / 2)
    assert sampled_words == pytest.approx(targets, abs=21)

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        mixed = mix_sources(docs.repartition(5), weights, budget=0.5)
        assert mixed.dtypes == docs.dtypes
        assert collect_row_counts(mixed, "doc_id", "text") == copy_counts
    assert (
        collect_row_counts(
            mix_sources(docs, weights, budget=0.5, seed=1), "doc_id", "text"
        )
        != copy_counts
    )


@pytest.mark.parametrize("budget", [0.3, 1, 1.7])
def test_mix_matches_global_sort_reference_and_shuffles_few_rows(spark, large, budget):
    rng = random.Random(0)
    rows = [(n, "w " * rng.choice([0, 1, 2, 30]), "web") for n in range(3000)]
    docs = make_documents(spark, rows, ", source string")
    hashed_rows = docs.selectExpr(
        "xxhash64(0, doc_id, text)", "doc_id", "length(text) DIV 2"
    ).collect()
    total_words = sum(size for _, _, size in hashed_rows)
    expected, offset = Counter(), 0
    for _, doc_id, size in sorted(hashed_rows):
        midpoint = min(offset + size // 2, total_words - 1)
        expected[(doc_id,)] = sum(
            midpoint + epoch_start < round(budget * total_words)
            for epoch_start in (0, total_words)
        )
        offset += size

    mixed = mix_sources(docs, {"web": 1}, budget)
    with work_done(spark) as metrics:
        assert collect_row_counts(mixed, "doc_id") == expected
    assert metrics["shuffled"] < len(rows) / 50


def test_multi_source_documents_are_assigned_to_minimize_repetition(spark):
    memberships = [["news"], ["news", "science", "news"], [], None]
    rows = [(n, "w " * 10_000, memberships[n % 4]) for n in range(80)]
    docs = make_documents(spark, rows, ", source array<string>")
    plan_df = plan_mix(docs, {"news": 1, "science": 1}, budget=0.5)
    assignments = {
        (row.doc_id % 4, tuple(row.uses))
        for row in plan_df.select("doc_id", "uses").collect()
    }
    assert assignments == {(0, ("news",)), (1, ("science",)), (2, ()), (3, ())}
    with pytest.raises(ValueError, match="more than 3 patterns"):
        plan_mix(docs, {"news": 1}, most_patterns=3)
