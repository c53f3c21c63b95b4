"""Build the store's normalised tables from a cleaned delivery.

Each ISBN produces one book, with its minimum title and earliest date. Catalogue rows match books
on title and date. Any number of ISBNs can share that join key, so each side is aggregated or
deduplicated first to avoid a many-to-many row explosion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwork import sizing
from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.joins import HotKeys, fan_out_join, skew_join
from shelfwork.operators.numbering import Serial, assign_ids, with_serial_columns
from shelfwork.operators.outcomes import filter_accepted
from shelfwork.operators.ranges import downsample
from shelfwork.schemas import CARD_PAYMENT_ID, RAW_COLUMNS, SALE_PRICE_TYPE
from shelfwork.scratch import materialize

TITLE_AND_DATE = ["title", "publication_date"]


def with_title_column(catalog: DataFrame) -> DataFrame:
    """Rename `book_name` to `title` to match the books table."""
    return catalog.withColumnRenamed("book_name", "title")


def books_by_isbn(catalog: DataFrame) -> DataFrame:
    """Return one book per ISBN, including null. Title and date may come from different rows."""
    return catalog.groupBy("isbn").agg(
        *aliased_exprs(title="min(book_name)", publication_date="min(publication_date)")
    )


def lowest_prices(prices: DataFrame) -> DataFrame:
    """Return the minimum price of each ISBN in the price list, or null if it has no price."""
    return (
        prices.filter("isbn IS NOT NULL")
        .groupBy("isbn")
        .agg(*aliased_exprs(price="min(price)"))
    )


def build_authors(catalog: DataFrame) -> DataFrame:
    """Build one row per distinct author name, including null, with ids from 1 in name order."""
    return assign_ids(catalog.selectExpr("author_name AS name").distinct(), ["name"])


def build_books(catalog: DataFrame) -> DataFrame:
    """Build the books table, with ids from 1 in ISBN order."""
    return assign_ids(books_by_isbn(catalog), ["isbn"])


def build_relations(
    catalog: DataFrame, books: DataFrame, authors: DataFrame
) -> DataFrame:
    """Link each book to the authors of its matching rows, with ids from 1 by book and author."""
    title_authors = (
        with_title_column(catalog)
        .selectExpr(*TITLE_AND_DATE, "author_name AS name")
        .distinct()
    )
    title_authors = skew_join(
        title_authors, authors.selectExpr("name", "id AS author_id"), "name"
    )
    pairs = fan_out_join(
        books.selectExpr(*TITLE_AND_DATE, "id AS book_id"),
        title_authors.drop("name"),
        TITLE_AND_DATE,
    )
    return assign_ids(pairs.select("book_id", "author_id"), ["book_id", "author_id"])


def build_editions(
    catalog: DataFrame, books: DataFrame, prices: DataFrame
) -> DataFrame:
    """Build one edition per price-list ISBN that matches a book, using the lowest book id."""
    min_book_ids = books.groupBy(*TITLE_AND_DATE).agg(*aliased_exprs(book_id="min(id)"))
    details = with_title_column(catalog).select(
        *TITLE_AND_DATE, "isbn", "editorial", "language", "format"
    )
    return (
        skew_join(details, min_book_ids, TITLE_AND_DATE)
        .groupBy("isbn")
        .agg(
            *aliased_exprs(
                book_id="min(book_id)",
                editorial_name="min(editorial)",
                language="min(language)",
                info="min(format)",
            )
        )
        .join(lowest_prices(prices), "isbn")
        .selectExpr("isbn", "book_id", "editorial_name", "language", "price", "info")
    )


def build_users(users: DataFrame) -> DataFrame:
    """Map the cleaned user file to the users schema. Duplicates are kept for validation to flag."""
    return users.selectExpr("id", "name", "nick", "ccard AS card", "reason")


def build_sales(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Build valid historical sales at list price, one per matching price row, with ids from 1."""
    raw_columns = RAW_COLUMNS["sales_raw"]
    valid_sales = filter_accepted(sales).select(*raw_columns)
    list_prices = prices.select("isbn", "price")
    # Sampling before the join saves a shuffle, but can miss a rare sale that fans out in the join.
    sample_before_join = (
        not sizing.is_small(list_prices) and not HotKeys(list_prices, "isbn").tiles
    )
    sample = (
        materialize(downsample(valid_sales).join(list_prices, "isbn"))
        if sample_before_join
        else None
    )
    priced = fan_out_join(valid_sales, list_prices, "isbn")
    return with_serial_columns(
        priced, [*raw_columns, "price"], [Serial("id")], like=sample
    ).selectExpr(
        "id",
        "invoiceid",
        "user_id",
        "isbn",
        f"CAST(price AS {SALE_PRICE_TYPE}) AS price",
        "CAST(NULL AS bigint) AS discount_id",
        f"{CARD_PAYMENT_ID} AS payment_method",
        "sale_date",
    )


def author_revenue_from_delivery(
    catalog: DataFrame, prices: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute the same copies and revenue per author as a full load, without building tables."""
    sale_counts = (
        filter_accepted(sales).groupBy("isbn").agg(*aliased_exprs(sold="count(*)"))
    )
    price_totals = prices.groupBy("isbn").agg(
        *aliased_exprs(listings="count(*)", listed="sum(price)")
    )
    isbn_totals = sale_counts.join(price_totals, "isbn").selectExpr(
        "isbn", "sold * listings AS copies", "sold * listed AS revenue"
    )
    # Book ids are assigned in ISBN order with nulls first, which is how min() orders a struct.
    first_books = (
        books_by_isbn(catalog)
        .groupBy(*TITLE_AND_DATE)
        .agg(*aliased_exprs(first_book="min(struct(isbn))"))
    )
    catalog_rows = with_title_column(catalog)
    book_totals = (
        skew_join(
            catalog_rows.select(*TITLE_AND_DATE, "isbn"), first_books, TITLE_AND_DATE
        )
        .groupBy("isbn")
        .agg(*aliased_exprs(book="min_by(struct(title, publication_date), first_book)"))
        .join(isbn_totals, "isbn")
        .groupBy("book.title", "book.publication_date")
        .agg(*aliased_exprs(copies="sum(copies)", revenue="sum(revenue)"))
    )
    title_authors = (
        catalog_rows.selectExpr(*TITLE_AND_DATE, "author_name AS name")
        .dropna()
        .distinct()
    )
    return (
        skew_join(title_authors, book_totals, TITLE_AND_DATE)
        .groupBy("name")
        .agg(*aliased_exprs(copies="sum(copies)", revenue="sum(revenue)"))
    )
