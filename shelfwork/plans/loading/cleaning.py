"""Jobs that run one or all cleaning steps, or data quality checks, on a delivery's raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfwork.functions.columns import aliased_exprs
from shelfwork.functions.money import cast_decimals_to_double
from shelfwork.functions.spelling import CATALOG_RULES, SpellingRules
from shelfwork.operators import cleaning, delivery_checks
from shelfwork.schemas import RAW_COLUMNS
from shelfwork.sources.store import Store

# Cast the catalog's page count to each numeric type.
PAGE_TYPES = {
    "isbn": ("isbn", "STR"),
    "pages_int": ("pages", "INT"),
    "pages_llng": ("pages", "LLNG"),
    "pages_dbl": ("pages", "DBL"),
}


def clean_catalog(
    spark: SparkSession, data_dir: str, rules: SpellingRules = CATALOG_RULES
) -> DataFrame:
    """Drop the raw catalog's header rows, canonicalize authors and formats, and parse dates."""
    return cleaning.clean_catalog(Store(spark, data_dir).books_raw, rules)


def drop_header_rows(
    spark: SparkSession, data_dir: str, table: str = "books_raw"
) -> DataFrame:
    """Drop the header rows left in a raw table by concatenating its source files."""
    raw_df = Store(spark, data_dir).table(table)
    return cleaning.drop_header_rows(raw_df, *cleaning.HEADER_MARKERS[table])


def canonicalize_authors(
    spark: SparkSession, data_dir: str, rules: SpellingRules = CATALOG_RULES
) -> DataFrame:
    """Canonicalize only the raw catalog's author names, to preview spelling rules."""
    return cleaning.canonicalize_authors(
        Store(spark, data_dir).books_raw, rules.authors
    )


def canonicalize_formats(
    spark: SparkSession, data_dir: str, rules: SpellingRules = CATALOG_RULES
) -> DataFrame:
    """Canonicalize only the raw catalog's formats, to preview spelling rules."""
    return cleaning.canonicalize_formats(
        Store(spark, data_dir).books_raw, rules.formats
    )


def replace_sentinel(
    spark: SparkSession, data_dir: str, stand_in: str = cleaning.DEFAULT_DATE
) -> DataFrame:
    """Replace unknown publication dates in the raw catalog with `stand_in`, without parsing."""
    books_raw = Store(spark, data_dir).books_raw
    return cleaning.replace_sentinel(
        books_raw, "publication_date", cleaning.UNKNOWN_DATE, stand_in
    )


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each price in the price list as a number, keeping the original string."""
    return cast_decimals_to_double(
        cleaning.clean_prices(Store(spark, data_dir).prices_raw)
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the format, parsed date and row count of each distinct date string in raw sales."""
    date_counts = (
        Store(spark, data_dir)
        .sales_raw.groupBy(*aliased_exprs(date_text="sale_date"))
        .agg(*aliased_exprs(row_count="count(*)"))
    )
    parsed = cleaning.parse_dates(date_counts, "date_text", into="sale_date")
    return parsed.selectExpr("date_text", "date_form", "sale_date", "row_count")


def cast_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "books_raw",
    types: Mapping[str, tuple[str, str]] = PAGE_TYPES,
) -> DataFrame:
    """Cast columns of a raw table to the named types, and quarantine the rows that fail."""
    store = Store(spark, data_dir, out_dir)
    typed = cleaning.cast_columns(
        store.table(table).selectExpr("*", "struct(*) AS raw"), types
    )
    with store.change() as txn:
        rejected = typed.filter("failed IS NOT NULL").selectExpr(
            "raw.*", "failed AS reason"
        )
        txn.replace(f"rejected_{table}_casts", rejected)
    return typed.select(*types, "failed")


def audit_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, malformed and duplicate keys, dates and prices before a load."""
    store = Store(spark, data_dir)
    return delivery_checks.audit_delivery(
        {table: store.table(table) for table in RAW_COLUMNS}
    )


def delivery_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ISBNs that a load would leave without an edition, with reasons and affected sales."""
    store = Store(spark, data_dir)
    return delivery_checks.find_dropped_isbns(
        cleaning.clean_catalog(store.books_raw),
        cleaning.clean_prices(store.prices_raw),
        store.sales_raw,
    )
