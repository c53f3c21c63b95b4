"""Data quality checks that run on a delivery before it is loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfwork.functions.columns import aliased_exprs
from shelfwork.functions.parsing import parse_date, parse_id, parse_isbn, parse_price
from shelfwork.operators.cleaning import HEADER_MARKERS, drop_header_rows
from shelfwork.operators.joins import skew_join
from shelfwork.operators.normalize import (
    TITLE_AND_DATE,
    books_by_isbn,
    with_title_column,
)
from shelfwork.operators.outcomes import first_match_sql, union_all

# The key, date and price columns of each raw table, mapped to the parser that validates them.
AUDITED_COLUMNS = {
    "books_raw": {"isbn": parse_isbn, "publication_date": parse_date},
    "prices_raw": {"isbn": parse_isbn, "price": parse_price},
    "users_raw": {"uid": parse_id, "expiration": parse_date},
    "sales_raw": {
        "invoiceid": parse_id,
        "user_id": parse_id,
        "isbn": parse_isbn,
        "sale_date": parse_date,
    },
}


def audit_delivery(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing, malformed, distinct and duplicate values per column, in one scan per table."""
    unpivoted_dfs = []
    for table, parsers in AUDITED_COLUMNS.items():
        df = raw_tables[table]
        if table in HEADER_MARKERS:
            df = drop_header_rows(df, *HEADER_MARKERS[table])
        stack_args = ", ".join(
            f"'{column}', {column} IS NULL, CAST(typed_{column} AS string)"
            for column in parsers
        )
        parsed_columns = {
            f"typed_{column}": parse(column) for column, parse in parsers.items()
        }
        unpivoted_dfs.append(
            df.withColumns(parsed_columns).selectExpr(
                f"'{table}' AS table_name",
                f"stack({len(parsers)}, {stack_args}) AS (column_name, is_missing, value)",
            )
        )
    value_counts = (
        union_all(unpivoted_dfs)
        .groupBy("table_name", "column_name", "is_missing", "value")
        .agg(*aliased_exprs(n="count(*)"))
    )
    # Add a zero count per column so that empty tables still appear in the report.
    zeros = ", ".join(
        f"('{t}', '{c}', 0L)" for t, parsers in AUDITED_COLUMNS.items() for c in parsers
    )
    defaults = value_counts.sparkSession.sql(
        f"VALUES {zeros} AS audited(table_name, column_name, n)"
    )
    return (
        union_all([value_counts, defaults])
        .groupBy("table_name", "column_name")
        .agg(
            *aliased_exprs(
                row_count="sum(n)",
                missing="sum(if(is_missing, n, 0))",
                malformed="sum(if(NOT is_missing AND value IS NULL, n, 0))",
                distinct_values="count(value)",
                repeated_values="count_if(value IS NOT NULL AND n > 1)",
            )
        )
    )


def find_dropped_isbns(
    catalog: DataFrame, prices: DataFrame, sales_raw: DataFrame
) -> DataFrame:
    """Return the ISBNs a load would create no edition for, with the reason and sales row count."""
    books = (
        books_by_isbn(catalog).selectExpr(*TITLE_AND_DATE, "true AS matched").distinct()
    )
    catalog_keys = with_title_column(catalog).select(*TITLE_AND_DATE, "isbn")
    isbn_sources = [
        skew_join(catalog_keys, books, TITLE_AND_DATE, "left").selectExpr(
            "isbn",
            "title IS NOT NULL AND publication_date IS NOT NULL AS complete",
            "matched",
        ),
        prices.selectExpr("isbn", "true AS listed"),
        sales_raw.selectExpr("rtrim(isbn) AS isbn", "true AS sold"),
    ]
    reason = first_match_sql(
        not_in_catalog="count(complete) = 0",
        incomplete="count_if(complete) = 0",
        no_book="count(matched) = 0",
        unlisted="count(listed) = 0",
    )
    return (
        union_all(isbn_sources)
        .groupBy("isbn")
        .agg(*aliased_exprs(reason=reason, sales_rows="count(sold)"))
        .filter("isbn IS NOT NULL AND reason IS NOT NULL")
    )
