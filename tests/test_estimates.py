"""Tests that approximate aggregates stay within their error bounds of the exact values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from shelfwork.operators.estimates import estimate_buyers, frequent_isbns
from shelfwork.plans.reports import estimates
from shelfwork.sources.store import Store
from tests.support import assert_rows, connect_duckdb, sample_dir

EXACT_BUYERS_SQL = """
    SELECT language, date_trunc('month', sale_date)::DATE AS month,
           count(*), count(DISTINCT user_id)
    FROM sold_copies JOIN editions USING (isbn)
    WHERE user_id IS NOT NULL AND language IS NOT NULL AND sale_date >= DATE '{since}'
    GROUP BY language, ROLLUP (month)
"""


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return sample_dir("sf0.1") if request.param == "sample" else awkward_dir


def assert_buyer_counts_close(estimates_df, data_dir, start_date):
    exact_result = connect_duckdb(data_dir).sql(
        EXACT_BUYERS_SQL.format(since=start_date)
    )
    expected = {row[:2]: row[2:] for row in exact_result.fetchall()}
    actual = {row[:2]: row[2:] for row in estimates_df.collect()}
    assert actual.keys() == expected.keys()
    for group_key, (copies, buyers) in expected.items():
        assert actual[group_key][0] == copies
        assert abs(actual[group_key][1] - buyers) <= max(2, 0.05 * buyers)


def test_stored_sketches_estimate_buyers_for_any_month_range(spark, data_dir, out_dir):
    estimates_df = estimates.approx_buyer_counts(spark, data_dir, out_dir)
    assert_buyer_counts_close(estimates_df, data_dir, "0001-01-01")
    sketches = Store(spark, out_dir).table("buyer_sketches")
    recent_estimates_df = estimate_buyers(sketches.filter("sale_month >= '2017-06-01'"))
    assert_buyer_counts_close(recent_estimates_df, data_dir, "2017-06-01")
    assert sketches.selectExpr("max(length(sketch))").first()[0] < 17_000


def test_price_quantiles_are_observed_prices_within_rank_error(spark, data_dir):
    prices_by_publisher = connect_duckdb(data_dir).sql("""
        SELECT editorial_name, list(s.price::DOUBLE ORDER BY s.price)
        FROM sold_copies s JOIN editions USING (isbn) WHERE s.price IS NOT NULL GROUP BY 1
    """)
    prices_by_publisher = dict(prices_by_publisher.fetchall())
    actual = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert len(actual) == len(prices_by_publisher)
    for publisher, copies, *quantiles in actual:
        prices = prices_by_publisher[publisher]
        assert copies == len(prices) and quantiles == sorted(quantiles)
        for q, price in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            assert price in prices
            assert bisect_right(prices, price) >= (q - 0.005) * copies
            assert bisect_left(prices, price) <= (q + 0.005) * copies


def test_finds_heavy_hitters_despite_long_tail(spark):
    sales = spark.range(100_000, numPartitions=3).selectExpr(
        "if(id < 100, 'early', if(id % 1000 = 500, 'steady', string(id))) AS isbn"
    )
    assert_rows(
        frequent_isbns(sales), [("early", 100, 100_000), ("steady", 100, 100_000)]
    )
