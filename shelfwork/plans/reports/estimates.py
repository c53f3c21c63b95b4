"""Approximate reports that accept a bounded error in exchange for a much smaller shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.operators import estimates
from shelfwork.sources.store import Store


def approx_buyer_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per language and month, and over all months, from stored sketches.

    The `buyer_sketches` table is persisted, so `estimate_buyers` can aggregate any other set of
    months without rescanning the sales.
    """
    store = Store(spark, data_dir, out_dir)
    with store.change() as transaction:
        transaction.replace(
            "buyer_sketches", estimates.buyer_sketches(store.sales, store.editions)
        )
    return estimates.estimate_buyers(store.table("buyer_sketches"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the prices paid for each publisher's editions."""
    store = Store(spark, data_dir)
    return estimates.price_quantiles(store.sales, store.editions)


def approx_bestsellers(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Return the ISBNs that account for at least `share` of all sales."""
    return estimates.frequent_isbns(Store(spark, data_dir).sales, share)
