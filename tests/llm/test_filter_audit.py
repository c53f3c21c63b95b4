"""The filter audit matches a reference that applies the filters sequentially in every order."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwork.llm import queries
from shelfwork.llm.filter_audit import (
    DuplicateFilter,
    audit_filters,
    evaluate_filters,
    count_survivors_by_subset,
)
from shelfwork.specs import load_spec_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import assert_rows, work_done


def reference_audit(rows: list[tuple], names: str) -> list[tuple]:
    """Apply every filter permutation to (group, failed filter names, label) rows."""
    steps, shapley = [], Counter()
    for group in {row[0] for row in rows}:
        group_rows = [(failed, label) for key, failed, label in rows if key == group]
        for order in map("".join, permutations(names)):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                dropped = [label for failed, label in remaining if name in failed]
                remaining = [row for row in remaining if name not in row[0]]
                redundant = sum(name in failed for failed, _ in group_rows) - len(
                    dropped
                )
                unique = sum(failed == name for failed, _ in group_rows)
                counts = (
                    len(remaining),
                    len(dropped),
                    redundant,
                    unique,
                    dropped.count(True),
                )
                steps.append((group, order, step, name, *counts))
                shapley[group, name] += len(dropped)
    return [(*step, shapley[step[0], step[3]]) for step in steps]


@pytest.mark.parametrize("filters", [1, 2, 5, 8])
def test_counts_survivors_for_every_filter_subset(filters):
    mask_counts = np.random.default_rng(filters).integers(0, 2**40, (2**filters, 3))
    masks = np.arange(len(mask_counts))
    expected = [mask_counts[masks & active == 0].sum(axis=0) for active in masks]
    assert np.array_equal(count_survivors_by_subset(mask_counts), expected)


def test_all_orders_match_sequential_filtering(spark, any_size):
    rng, names = random.Random(1), "wxyz"
    rows = [
        (
            rng.choice(["big", "big", "", None]),
            "".join(name for name in "wxy" if rng.random() < 0.3),
            rng.choice([True, False, None]),
        )
        for _ in range(400)
    ] + [("lone", names, True)]
    mask_rows = [
        (group, sum(1 << names.index(n) for n in failed) or None, label)
        for group, failed, label in rows
    ]
    masks_df = spark.createDataFrame(mask_rows, "step string, failed int, kept boolean")
    audit = audit_filters(masks_df, list(names), "step", {"good_lost": F.col("kept")})
    audit = audit.withColumn("filter_order", F.array_join("filter_order", ""))
    assert_rows(audit, reference_audit(rows, names))


def test_auditing_many_filters_requires_valid_explicit_orders(spark):
    names = [f"rule {i}" for i in range(10)]
    masks_df = spark.range(1024).selectExpr("id AS failed")
    audit = audit_filters(masks_df, names, F.lit("all"), orders=[["rule 9", "rule 0"]])
    shapley = 1023 * 3_628_800 // 10
    assert_rows(
        audit.drop("part", "filter_order"),
        [
            (1, "rule 9", 512, 512, 0, 1, shapley),
            (2, "rule 0", 256, 256, 256, 1, shapley),
        ],
    )
    for invalid_orders in (None, [["rule 0", "rule 0"]], [["other"]]):
        with pytest.raises(ValueError):
            audit_filters(masks_df, names, F.lit("all"), orders=invalid_orders)


def test_duplicate_filter_keeps_smallest_id_and_nulls_pass(spark, any_size):
    rows = [
        (5, "a"),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (4, "A"),
        (6, None),
        (7, None),
        (8, "long"),
    ]
    filters = {
        "long": F.length("text") > 1,
        "copy": DuplicateFilter(F.col("text")),
        "variant": DuplicateFilter(F.lower("text")),
    }
    result_df = evaluate_filters(
        make_documents(spark, rows), filters, original=F.col("score")
    )
    masks = [6, 0, 0, 0, 4, 0, 0, 1]
    assert_rows(
        result_df, [(doc_id, "mine", mask) for (doc_id, _), mask in zip(rows, masks)]
    )


def test_large_group_shuffles_only_aggregated_counts(spark, large):
    masks_df = spark.range(200_000, numPartitions=4).selectExpr(
        "id % 32 AS failed", "'en' AS lang"
    )
    with work_done(spark) as metrics:
        assert len(audit_filters(masks_df, list("ABCDE"), "lang").collect()) == 600
    assert metrics["shuffled"] < 200


def test_report_matches_sql_spec_on_edge_cases_and_thresholds(spark, tmp_path):
    def make_text(n_distinct: int, n_words: int) -> str:
        return "\v".join(f"w{i % n_distinct}" for i in range(n_words))

    boundary_texts = [
        make_text(99, 99),
        make_text(100, 100),
        make_text(80, 100),
        make_text(79, 100),
        make_text(50_000, 200_000),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "A" + "\U0001f4da" * 9,
        "A" + "\U0001f4da" * 8,
        "a|b",
    ] * 2
    ids = range(len(texts))
    langs = [[None, "", "en"][i % 3] for i in ids]
    tables = {
        "documents": pa.table(
            {"doc_id": ids, "text": texts, "lang": langs, "words": texts}
        ),
        "labels": pa.table(
            {"doc_id": [0, 1, 9, 99], "quality": [1, None, 1, 1], "toxic": [1] * 4}
        ),
    }
    connection = duckdb.connect()
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
        connection.register(name, table)
    expected = connection.sql(load_spec_sql("filter_interactions")).fetchall()
    assert_rows(queries.filter_interactions(spark, str(tmp_path)), expected)
