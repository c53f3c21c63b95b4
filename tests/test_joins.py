"""Tests that skew-aware joins match a plain join and balance rows across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwork.operators.joins import HotKeys, fan_out_join, long_tail_join, skew_join
from shelfwork.operators.reports import sales_via_product, sales_with_editions
from shelfwork.sizing import deterministic_salt
from tests.support import plan_of, collect_row_counts, settings, work_done


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows are identical and a sixth have a null key."""
    return spark.range(6000, numPartitions=32).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 500 END AS key",
        "if(id % 3 = 0, 0, id) AS fact",
    )


@pytest.fixture
def details(spark):
    """Dimension table with a narrower join key type than `facts` and two rows for the hot key."""
    return spark.range(401).selectExpr(
        "CAST(if(id = 400, 7, id) AS int) AS key", "id AS detail"
    )


def largest_partition_fraction(df) -> float:
    sizes = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(large, facts, details, how):
    joined = skew_join(facts, details, "key", how)
    assert "_tile" in plan_of(joined)
    assert collect_row_counts(joined) == collect_row_counts(
        facts.join(details, "key", how)
    )


def test_skew_join_spreads_duplicate_rows_across_partitions(large, facts, details):
    assert largest_partition_fraction(facts.join(details, "key", "left")) > 0.5
    assert largest_partition_fraction(skew_join(facts, details, "key", "left")) < 0.3


def test_only_hot_keys_are_salted(large, facts):
    assert len(HotKeys(facts, "key").tiles) == 2


def test_skew_join_skips_salting_for_small_inputs(facts, details):
    assert "_tile" not in plan_of(skew_join(facts, details, "key"))


def test_skew_join_rejects_full_outer_join(facts, details):
    with pytest.raises(ValueError, match="full"):
        skew_join(facts, details, "key", "full")


def test_fan_out_join_balances_key_skewed_on_both_sides(spark, any_size):
    left = spark.range(900).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS a")
    right = spark.range(600).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS b")
    joined = fan_out_join(left, right, "key")
    assert collect_row_counts(joined) == collect_row_counts(left.join(right, "key"))
    assert largest_partition_fraction(joined) < 0.35


def test_fan_out_join_splits_right_side_for_single_left_row(spark, large):
    left = spark.range(1).selectExpr("id AS key")
    right = spark.range(5000).selectExpr("0L AS key", "id")
    joined = fan_out_join(left, right, "key")
    assert joined.count() == 5000
    assert largest_partition_fraction(joined) < 0.35


@pytest.mark.parametrize("after_a_shuffle", [False, True])
def test_skew_join_recovers_from_lost_shuffle_files(
    spark, large, facts, details, after_a_shuffle
):
    left = facts.repartition(5, "fact") if after_a_shuffle else facts
    tracker = spark._jsc.sc().env().mapOutputTracker()

    def get_shuffle_ids() -> set[int]:
        return {int(n) for n in tracker.shuffleStatuses().keys().mkString(" ").split()}

    joined = skew_join(left, details, "key", "left")
    existing_shuffle_ids = get_shuffle_ids()
    expected = collect_row_counts(joined)
    for shuffle_id in get_shuffle_ids() - existing_shuffle_ids:
        map_statuses = tracker.shuffleStatuses().apply(shuffle_id).mapStatuses()
        for map_index in range(0, len(map_statuses), 2):
            tracker.unregisterMapOutput(
                shuffle_id, map_index, map_statuses[map_index].location()
            )
        assert tracker.getNumAvailableOutputs(shuffle_id) < len(map_statuses)
    assert collect_row_counts(joined) == expected


def test_salt_uses_row_position_only_when_order_is_deterministic(facts):
    assert "monotonically_increasing_id" in str(
        deterministic_salt(facts.filter("fact > 0"))
    )
    assert "spark_partition_id" in str(deterministic_salt(facts.distinct()))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_long_tail_join_shuffles_only_rows_with_rare_keys(spark, how):
    left = spark.range(50_000, numPartitions=4).selectExpr(
        "CASE WHEN id % 10 = 0 THEN id WHEN id % 10 > 1 THEN id % 100 END AS key",
        "id AS fact",
    )
    right = spark.range(10_000).selectExpr(
        "int(if(id = 9, 7, id)) AS key", "id AS detail"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}), work_done(
        spark
    ) as metrics:
        actual = collect_row_counts(long_tail_join(left, right, "key", how))
    assert actual == collect_row_counts(left.join(right, "key", how))
    assert metrics["shuffled"] < 30_000


def test_sales_are_not_materialized_between_product_and_edition_joins(spark, large):
    unused_cols = ("invoiceid", "user_id", "price", "discount_id", "sale_date")
    sales = spark.range(900).selectExpr(
        "id",
        "nullif(id % 9, 8) AS product_id",
        *(f"0 AS {name}" for name in unused_cols),
    )
    product = spark.range(6).selectExpr("id", "string(id DIV 2) AS edition_id")
    detail_cols = ("book_id", "editorial_name", "language", "info", "price")
    editions = spark.range(2).selectExpr(
        "string(id) AS isbn", *(f"id AS {c}" for c in detail_cols)
    )
    with work_done(spark) as metrics:
        enriched = sales_with_editions(sales_via_product(sales, product), editions)
        actual = collect_row_counts(enriched, "isbn", "list_price")
    assert actual == {("0", 0): 200, ("1", 1): 200}
    assert metrics["wrote"] == 0
