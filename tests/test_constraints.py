"""Tests that key constraint checks are exact and partition sizes stay bounded as tables grow."""

from __future__ import annotations

import re

from shelfwork.operators.constraints import TableRules, check_constraints
from shelfwork.sizing import repartition_if_large
from tests.support import assert_rows, plan_of, work_done


def test_task_memory_is_bounded_for_large_input_partition(spark):
    books = spark.range(2_000_000, numPartitions=1)
    with work_done(spark) as metrics:
        report_df = check_constraints({"books": books}, {"books": TableRules()})
        assert_rows(report_df, [("books", "id", "primary_key", 0)])
    assert metrics["task_memory"] < 120 << 20


def test_skewed_keys_are_aggregated_before_shuffle(spark, large):
    base_df = spark.range(100_000, numPartitions=4)
    skewed_key_expr = "CASE WHEN id < 100 THEN id % 99 WHEN id % 2 = 0 THEN 7 END AS id"
    tables = {
        "books": base_df.selectExpr(skewed_key_expr),
        "sales": base_df.limit(300).selectExpr(
            "id", "nullif(id % 150, 149) AS book_id"
        ),
    }
    rules = {
        "books": TableRules(),
        "sales": TableRules(foreign_keys={"book_id": "books"}),
    }
    with work_done(spark) as metrics:
        assert_rows(
            check_constraints(tables, rules),
            [
                ("books", "id", "primary_key", 99_903),
                ("sales", "id", "primary_key", 0),
                ("sales", "book_id", "foreign_key", 100),
            ],
        )
    assert metrics["shuffled"] < 10_000


def test_partition_count_scales_with_input_size(spark):
    def count_partitions(df) -> int:
        plan = plan_of(repartition_if_large(df, "id"))
        return int(re.search(r"hashpartitioning\(\S+, (\d+)\)", plan)[1])

    assert count_partitions(spark.range(10 << 30)) == 10 * count_partitions(
        spark.range(1 << 30)
    )
    unknown_size_df = spark.createDataFrame([(1,)], "id long")
    assert count_partitions(unknown_size_df) == 8
