"""Row-level cleaning and type casting for a delivery's raw tables. No step requires a shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions import parsing
from shelfwork.functions.columns import pushdown_barrier
from shelfwork.functions.spelling import CATALOG_RULES, Rule, SpellingRules, standardize
from shelfwork.operators.outcomes import first_match_sql, if_rejected_sql
from shelfwork.schemas import RAW_COLUMNS

# The column and value that identify a header row in each raw table. The sales file has no marker.
HEADER_MARKERS = {
    "books_raw": ("author_name", "Autor"),
    "prices_raw": ("isbn", "ISBN"),
    "users_raw": ("uid", "uid"),
}
# The catalogue's sentinel for an unknown publication date, and the default that replaces it.
UNKNOWN_DATE = "0000-00-00"
DEFAULT_DATE = "2017-10-31"


def drop_header_rows(df: DataFrame, column: str, marker: str) -> DataFrame:
    """Drop rows where `column` equals `marker`. Nulls are retained."""
    return df.filter(~F.col(column).eqNullSafe(marker))


def canonicalize_authors(
    catalog: DataFrame, rules: Sequence[Rule] = CATALOG_RULES.authors
) -> DataFrame:
    """Replace known variants in `author_name` with the canonical name."""
    return catalog.withColumn("author_name", standardize("author_name", rules))


def canonicalize_formats(
    catalog: DataFrame, rules: Sequence[Rule] = CATALOG_RULES.formats
) -> DataFrame:
    """Replace known variants in `format` with the canonical format."""
    return catalog.withColumn("format", standardize("format", rules))


def replace_sentinel(
    df: DataFrame, column: str, sentinel: str, value: str
) -> DataFrame:
    """Replace exact matches of `sentinel` in `column` with `value`."""
    return df.replace(sentinel, value, [column])


def parse_prices(df: DataFrame, column: str) -> DataFrame:
    """Parse a column of price strings. Invalid values become null."""
    return df.withColumn(column, parsing.parse_price(column))


def parse_dates(df: DataFrame, column: str, into: str) -> DataFrame:
    """Parse year-first or day-first dates as column `into`, recording the format in `date_form`."""
    date_form_sql = first_match_sql(
        missing=f"`{column}` IS NULL",
        year_first="_year_first IS NOT NULL",
        day_first="_day_first IS NOT NULL",
        malformed="true",
    )
    parsed_dates = {
        "_year_first": parsing.parse_date(column),
        "_day_first": parsing.parse_day_first_date(column),
    }
    return df.withColumns(parsed_dates).selectExpr(
        "* EXCEPT (_year_first, _day_first)",
        f"{date_form_sql} AS date_form",
        f"coalesce(_year_first, _day_first) AS `{into}`",
    )


def cast_columns(df: DataFrame, types: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Cast string columns according to `{output column: (source column, type name)}`.

    `failed` lists the type names for which a non-null value failed to parse, or is null if none did.
    """
    typed_columns = {name: parsing.parse_typed(*spec) for name, spec in types.items()}
    cast_failures = [
        F.when(F.isnotnull(source_column) & F.isnull(typed_columns[name]), type_name)
        for name, (source_column, type_name) in types.items()
    ]
    return df.withColumns(
        {
            **typed_columns,
            "failed": F.nullif(F.concat_ws(",", *cast_failures), F.lit("")),
        }
    )


def clean_catalog(
    books_raw: DataFrame, rules: SpellingRules = CATALOG_RULES
) -> DataFrame:
    """Drop header rows, canonicalize spellings, parse dates and trim ISBN padding."""
    catalog = drop_header_rows(books_raw, *HEADER_MARKERS["books_raw"])
    catalog = canonicalize_formats(
        canonicalize_authors(catalog, rules.authors), rules.formats
    )
    catalog = replace_sentinel(catalog, "publication_date", UNKNOWN_DATE, DEFAULT_DATE)
    return catalog.withColumns(
        {
            "publication_date": parsing.parse_date("publication_date"),
            "isbn": F.rtrim("isbn"),
        }
    )


def clean_prices(prices_raw: DataFrame) -> DataFrame:
    """Drop header rows, trim `isbn` and parse `price`, keeping the raw value in `price_text`."""
    prices = drop_header_rows(prices_raw, *HEADER_MARKERS["prices_raw"])
    prices = prices.selectExpr("rtrim(isbn) AS isbn", "price", "price AS price_text")
    return parse_prices(prices, "price")


def clean_users(users_raw: DataFrame) -> DataFrame:
    """Drop header rows and parse a numeric `id`, setting `reason` to `bad_id` on failure."""
    return (
        drop_header_rows(users_raw, *HEADER_MARKERS["users_raw"])
        .withColumn("id", parsing.parse_id("uid"))
        .selectExpr("*", f"{first_match_sql(bad_id='id IS NULL')} AS reason")
    )


def clean_sales(sales_raw: DataFrame) -> DataFrame:
    """Parse historical sales. Malformed rows get a rejection `reason` and keep their `raw` fields.

    Null fields are allowed. Any extra columns are passed through.
    """
    reason = first_match_sql(
        bad_invoiceid="raw.invoiceid IS NOT NULL AND invoiceid IS NULL",
        bad_user_id="raw.user_id IS NOT NULL AND user_id IS NULL",
        bad_date="raw.sale_date IS NOT NULL AND sale_date IS NULL",
    )
    typed_columns = pushdown_barrier(
        invoiceid=parsing.parse_id("invoiceid"),
        user_id=parsing.parse_id("user_id"),
        isbn=F.rtrim("isbn"),
        sale_date=parsing.parse_date("sale_date"),
    )
    raw = F.expr("struct(invoiceid, user_id, isbn, sale_date) AS raw")
    extra_columns = [
        name for name in sales_raw.columns if name not in RAW_COLUMNS["sales_raw"]
    ]
    return sales_raw.select(typed_columns, raw, *extra_columns).selectExpr(
        "* EXCEPT (raw)", f"{reason} AS reason", if_rejected_sql("raw")
    )
