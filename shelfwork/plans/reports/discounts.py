"""Reports on discount misuse, overlaps, coverage and performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.functions.money import cast_decimals_to_double
from shelfwork.operators import discounts
from shelfwork.sources.store import Store


def discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recorded sales that received a discount they were not eligible for."""
    store = Store(spark, data_dir)
    return cast_decimals_to_double(
        discounts.discount_audit(store.sales, store.discounts)
    )


def discount_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of discounts on the same edition whose date ranges overlap."""
    return discounts.discount_overlaps(Store(spark, data_dir).discounts)


def discount_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales in each discount period with the preceding period of equal length."""
    store = Store(spark, data_dir)
    return cast_decimals_to_double(
        discounts.discount_performance(store.discounts, store.sales)
    )


def publisher_discount_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous date ranges in which each publisher had any edition on discount."""
    store = Store(spark, data_dir)
    return discounts.publisher_discount_days(store.discounts, store.editions)
