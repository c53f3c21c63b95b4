"""Build individual store tables directly from a delivery's raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.functions.money import cast_decimals_to_double
from shelfwork.operators import normalize, numbering
from shelfwork.operators.cleaning import (
    clean_catalog,
    clean_prices,
    clean_sales,
    clean_users,
)
from shelfwork.operators.outcomes import filter_rejected
from shelfwork.scratch import materialize_if_needed, run_concurrently
from shelfwork.sources.store import Store


def build_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the authors table: one row per distinct normalized name, with a sequential id."""
    return normalize.build_authors(clean_catalog(Store(spark, data_dir).books_raw))


def build_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the books table: one book per ISBN, with a sequential id."""
    return normalize.build_books(clean_catalog(Store(spark, data_dir).books_raw))


def build_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between books and authors, joining on name, title and date."""
    catalog = clean_catalog(Store(spark, data_dir).books_raw)
    books, authors = run_concurrently(
        lambda: normalize.build_books(catalog), lambda: normalize.build_authors(catalog)
    )
    return normalize.build_relations(catalog, books, authors)


def build_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the editions table: each listed ISBN with its book, details and lowest price."""
    store = Store(spark, data_dir)
    catalog = clean_catalog(store.books_raw)
    prices = clean_prices(store.prices_raw)
    return cast_decimals_to_double(
        normalize.build_editions(catalog, normalize.build_books(catalog), prices)
    )


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the users table, with a rejection reason on rows that have no valid id."""
    return normalize.build_users(clean_users(Store(spark, data_dir).users_raw))


def build_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build historical sales at list price with sequential ids, quarantining malformed rows."""
    store = Store(spark, data_dir, out_dir)
    cleaned_sales = materialize_if_needed(clean_sales(store.sales_raw))
    with store.change() as transaction:
        transaction.replace(
            "rejected_sales_raw",
            filter_rejected(cleaned_sales).selectExpr("raw.*", "reason"),
        )
        return cast_decimals_to_double(
            normalize.build_sales(cleaned_sales, clean_prices(store.prices_raw))
        )


def assign_ids(
    spark: SparkSession, data_dir: str, table: str = "sales_raw"
) -> DataFrame:
    """Add a sequential surrogate key, `row_id`, to a keyless table, ordering by all columns."""
    df = Store(spark, data_dir).table(table)
    return numbering.with_serial_columns(df, df.columns, [numbering.Serial("row_id")])


def author_revenue_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute copies sold and revenue per author from the raw delivery, as if it were loaded."""
    store = Store(spark, data_dir)
    revenue = normalize.author_revenue_from_delivery(
        clean_catalog(store.books_raw),
        clean_prices(store.prices_raw),
        clean_sales(store.sales_raw),
    )
    return cast_decimals_to_double(revenue)
