"""Tests for comparing discount periods when the discounts table is small on disk but has many rows."""

from __future__ import annotations

from shelfwork.operators.discounts import discount_performance
from tests.support import plan_of, collect_row_counts, settings, work_done


def test_avoids_broadcast_and_limits_shuffle_when_discounts_size_is_underestimated(
    spark,
):
    discounts = spark.range(4000).selectExpr(
        "id",
        "lpad(id, 13, '0') AS isbn",
        "date'2017-01-03' AS start_date",
        "date'2017-01-04' AS end_date",
    )
    sales = spark.range(300_000, numPartitions=4).selectExpr(
        "lpad(id % 3, 13, '0') AS isbn",
        "date_add(date'2017-01-02', int(id % 4)) AS sale_date",
        "2 AS price",
        "if(id < 12, 0L, NULL) AS discount_id",
    )
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "128k"}
    with settings(spark, broadcast_conf), work_done(spark) as metrics:
        performance_df = discount_performance(discounts, sales)
        assert "BroadcastHashJoin [key#" not in plan_of(performance_df)
        actual = collect_row_counts(performance_df.drop("id", "days"))
    assert actual == {
        (50_000, 2, 100_000, 25_000, 50_000): 1,
        (50_000, 0, 100_000, 25_000, 50_000): 2,
        (0, 0, None, 0, None): 3997,
    }
    assert metrics["shuffled"] < 150_000
