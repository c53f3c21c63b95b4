"""Sales reports aggregated by author, publisher, language, month or invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.functions.money import cast_decimals_to_double
from shelfwork.operators import reports
from shelfwork.sources.store import Store


def author_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book count, copies sold, discounted copies and revenue per author."""
    store = Store(spark, data_dir)
    return cast_decimals_to_double(
        reports.author_sales(
            store.book_authors, store.books, store.editions, store.sales
        )
    )


def edition_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the editions and distinct languages per title."""
    store = Store(spark, data_dir)
    return reports.edition_language_counts(store.books, store.editions)


def publisher_editor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copies sold and revenue per publisher and per editor."""
    store = Store(spark, data_dir)
    return cast_decimals_to_double(
        reports.publisher_editor_revenue(store.editions, store.sales)
    )


def language_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copies sold, sales to registered users, distinct buyers and revenue per language."""
    store = Store(spark, data_dir)
    return cast_decimals_to_double(reports.language_sales(store.editions, store.sales))


def feature_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edition count, copies sold and revenue per format or feature."""
    store = Store(spark, data_dir)
    return cast_decimals_to_double(reports.feature_sales(store.editions, store.sales))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year, language and payment method, with subtotals and a grand total."""
    store = Store(spark, data_dir)
    return cast_decimals_to_double(reports.sales_summary(store.sales, store.editions))


def monthly_bestsellers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the best-selling books per month and language."""
    store = Store(spark, data_dir)
    return reports.monthly_bestsellers(store.sales, store.editions, store.books, top)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items into invoices, with buyer, date, counts and total."""
    return cast_decimals_to_double(reports.invoice_totals(Store(spark, data_dir).sales))


def user_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per buyer, grouping anonymous sales under a null buyer."""
    return cast_decimals_to_double(reports.user_expenses(Store(spark, data_dir).sales))


def next_invoice_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest invoice id in the sales table plus one."""
    return reports.next_invoice_id(Store(spark, data_dir).sales)


def sales_with_editions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich sales with edition details and overwrite the `sales_with_editions` table."""
    store = Store(spark, data_dir, out_dir)
    enriched = reports.sales_with_editions(store.sales, store.editions)
    with store.change() as transaction:
        transaction.replace("sales_with_editions", enriched)
    return cast_decimals_to_double(store.table("sales_with_editions"))
