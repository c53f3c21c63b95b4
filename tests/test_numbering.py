"""Tests that distributed row numbering matches numbering over a single global sort."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwork.operators import numbering
from shelfwork.operators.numbering import Serial, with_serial_columns
from shelfwork.operators.ranges import RANGE_COLUMN, partition_by_range
from tests.support import assert_rows, plan_of, collect_row_counts, settings, work_done


@pytest.fixture
def grouped(spark):
    return spark.range(900, numPartitions=5).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 7 != 0 THEN id % 10 END AS team",
        "id * 7919 % 1009 AS value",
    )


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_assign_ids_follows_sort_order_for_any_partition_count(
    spark, large, partitions
):
    words = [None, "", " ", "Z", "a", "é", "～", "\U0001f4da"]
    df = spark.createDataFrame([(word,) for word in reversed(words)], "word string")
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_rows(
            numbering.assign_ids(df, ["word"], start=2**40), enumerate(words, 2**40)
        )


def test_assign_ids_distributes_identical_rows_across_tasks(spark, large):
    df = spark.range(8000, numPartitions=16).selectExpr("'same' AS word")
    numbered_df = numbering.assign_ids(df, ["word"])
    assert_rows(numbered_df, ((n, "same") for n in range(1, 8001)))
    assert len(numbered_df.inputFiles()) >= 6


def test_assign_ids_leaves_id_null_for_rows_not_matching_condition(spark, any_size):
    df = spark.createDataFrame([(5,), (None,), (-1,), (3,)], "n int")
    numbered_df = numbering.assign_ids(df, ["n"], start=10, where="n > 0")
    assert_rows(numbered_df, [(10, 3), (11, 5), (None, -1), (None, None)])


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_serials_match_global_window_functions(spark, large, grouped, partitions):
    serials = [Serial("n", 2**40), Serial("nth_team", -3, per=["team"])]
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        actual_counts = collect_row_counts(
            with_serial_columns(grouped, ["team", "value"], serials, "value % 5 > 0")
        )
    over_prefix = "OVER (PARTITION BY value % 5 > 0 ORDER BY team"
    expected_df = grouped.selectExpr(
        f"if(value % 5 > 0, {2**40 - 1} + row_number() {over_prefix}, value), NULL)",
        f"if(value % 5 > 0, dense_rank() {over_prefix}) - 4, NULL)",
        "*",
    )
    assert actual_counts == collect_row_counts(expected_df)


def test_group_serial_is_preserved_across_ranges_without_matching_rows(spark, any_size):
    df = spark.range(4000).selectExpr("least(id, 1) + id DIV 3999 AS team", "id")
    serial = Serial("nth", per=["team"])
    numbered_df = with_serial_columns(
        df, ["team", "id"], [serial], "id NOT BETWEEN 2 AND 3997"
    )
    assert_rows(
        numbered_df.dropna(), [(1, 0, 0), (2, 1, 1), (2, 1, 3998), (3, 2, 3999)]
    )


def test_serials_follow_mixed_type_keys_regardless_of_range_bounds(spark, any_size):
    rng = random.Random(0)
    words = [None, "", " ", "'\\\"", "\0", "é", "～", "\U0001f4da"]
    days = [None, date(1582, 10, 10), date(2018, 1, 1)]
    prices = [None, Decimal("-0.01"), Decimal(7)]
    rows = [tuple(map(rng.choice, (words, days, prices))) for _ in range(500)]
    df = spark.createDataFrame(rows, "word string, day date, price decimal(12,2)")
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    for bounds_source_df in (None, df.limit(0), df.filter("word = 'é'")):
        numbered_df = with_serial_columns(
            df, df.columns, [Serial("id")], like=bounds_source_df
        )
        assert_rows(numbered_df, ((n, *row) for n, row in enumerate(sorted_rows, 1)))


def test_range_partitions_are_balanced_with_skewed_key(spark, large):
    df = spark.range(48_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 777, id) AS key"
    )
    partitioned_df = partition_by_range(df, ["key"])
    partition_sizes = collect_row_counts(partitioned_df, RANGE_COLUMN)
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 7500
    assert "from_json" not in plan_of(partitioned_df)


def test_two_serials_use_one_shuffle_without_materializing(spark, large):
    df = spark.range(20_000).selectExpr(
        "id * 7919 % 20011 DIV 4 AS team", "id", "-id AS more"
    )
    serials = [Serial("n"), Serial("nth_team", per=["team"])]
    numbered_df = (
        with_serial_columns(df, ["team", "id"], serials)
        .filter("id > 5")
        .select("n", "nth_team")
    )
    with work_done(spark) as metrics:
        numbered_df.collect()
    assert 20_000 <= metrics["shuffled"] < 20_100 and metrics["wrote"] == 0
    assert "ReusedExchange" in plan_of(numbered_df) and "RDD" not in plan_of(
        numbered_df
    )


def test_serials_are_correct_with_exchange_reuse_disabled(spark, large):
    df = spark.range(3000, numPartitions=5).selectExpr("id % 2 AS key")
    with settings(spark, {"spark.sql.exchange.reuse": "false"}):
        numbered_df = with_serial_columns(df, ["key"], [Serial("id", 0)])
        assert_rows(numbered_df, ((n, n // 1500) for n in range(3000)))


def test_serial_group_keys_must_be_prefix_of_sort_keys(grouped):
    with pytest.raises(ValueError, match="leading"):
        with_serial_columns(grouped, ["team", "value"], [Serial("n", per=["value"])])


def test_rank_within_matches_row_number_window(any_size, grouped):
    ranked_df = numbering.rank_within(grouped, ["team"], [F.desc("value")], "place")
    expected_df = grouped.selectExpr(
        "*", "row_number() OVER (PARTITION BY team ORDER BY value DESC)"
    )
    assert collect_row_counts(ranked_df) == collect_row_counts(expected_df)


def test_exclusive_running_total_carries_across_blocks(any_size, grouped, monkeypatch):
    monkeypatch.setattr(numbering, "_BLOCK_ROWS", 16)
    df = grouped.dropna()
    expected_df = df.selectExpr(
        "*", "sum(value) OVER (PARTITION BY team ORDER BY value) - value"
    )
    actual_df = numbering.with_exclusive_running_total(
        df, ["team"], ["value"], "value", "earlier"
    )
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


def test_top_k_applies_partial_limit_before_shuffle(grouped):
    top_df = numbering.top_k(grouped, ["team"], ["value"], 3)
    assert "Partial" in plan_of(top_df)
    assert top_df.count() == 33


def test_join_top_ranked_limits_matches_to_requested_depth(spark, any_size):
    depths = [1, 8, 9, 24, 25, 500]
    requests_df = spark.createDataFrame(
        [(0, depth) for depth in depths], "shelf bigint, depth bigint"
    )
    ranked_df = spark.range(200).selectExpr("id % 2 AS shelf", "id DIV 2 + 1 AS rank")
    joined_df = numbering.join_top_ranked(requests_df, ranked_df, ["shelf"])
    assert_rows(
        joined_df, ((0, d, rank) for d in depths for rank in range(1, min(d, 100) + 1))
    )
