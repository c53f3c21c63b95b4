"""Jobs that find related books from co-purchase patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.operators import baskets
from shelfwork.sources.store import Store


def bought_together(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """For each book, return the books that most often appear on the same invoice."""
    store = Store(spark, data_dir)
    return baskets.bought_together(store.sales, store.editions, top)


def similar_books_by_buyers(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.25,
    min_buyers: int = 5,
) -> DataFrame:
    """Find pairs of books with similar sets of buyers."""
    store = Store(spark, data_dir)
    return baskets.similar_books_by_buyers(
        store.sales, store.editions, min_similarity, min_buyers
    )
