"""Incrementally merge a new delivery into the existing store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.joins import skew_join
from shelfwork.operators.normalize import TITLE_AND_DATE, lowest_prices
from shelfwork.operators.numbering import assign_ids
from shelfwork.operators.outcomes import filter_accepted, first_match_sql
from shelfwork.scratch import materialize


def merge_price_list(editions: DataFrame, prices: DataFrame) -> DataFrame:
    """Return every edition and price list ISBN with its `old_price`, new `price` and `status`.

    The new price is the ISBN's lowest valid listed price. Without one, the edition keeps its price.
    """
    status = first_match_sql(
        unknown="is_edition IS NULL",
        updated="offer IS NOT NULL AND NOT offer <=> price",
        kept="true",
    )
    return (
        editions.selectExpr("*", "true AS is_edition")
        .join(lowest_prices(prices).withColumnRenamed("price", "offer"), "isbn", "full")
        .selectExpr(
            "* EXCEPT (price, offer, is_edition)",
            "price AS old_price",
            "CASE WHEN is_edition THEN coalesce(offer, price) END AS price",
            f"{status} AS status",
        )
    )


def merge_users(users: DataFrame, incoming_users: DataFrame) -> DataFrame:
    """Upsert the incoming users and return all users with a `status`.

    Incoming rows are deduplicated by id, keeping the row with the latest join date, nulls included.
    """
    latest_users = (
        filter_accepted(incoming_users)
        .groupBy("id")
        .agg(*aliased_exprs(new="max(struct(join_date, ccard AS card, nick, name))"))
    )
    update_cols = ("name", "nick", "card")
    unchanged = " AND ".join(f"new.{column} <=> {column}" for column in update_cols)
    status = first_match_sql(
        inserted="is_stored IS NULL", kept=f"new IS NULL OR {unchanged}", updated="true"
    )
    return (
        users.selectExpr("*", "true AS is_stored")
        .join(latest_users, "id", "full")
        .selectExpr(
            "id",
            *(
                f"if(new IS NULL, {column}, new.{column}) AS {column}"
                for column in update_cols
            ),
            "expenses",
            f"{status} AS status",
        )
    )


def build_new_editions(
    catalog: DataFrame,
    prices: DataFrame,
    books: DataFrame,
    editions: DataFrame,
    last_book_id: int,
) -> DataFrame:
    """Build editions for price list ISBNs not yet stored, with a `book_id` and a `new_book` flag.

    Each ISBN maps to the lowest existing book id with the same title and date. Unmatched ISBNs get
    one new book per title and date, with ids starting after `last_book_id`.
    """
    existing_books = books.groupBy(*TITLE_AND_DATE).agg(
        *aliased_exprs(stored_id="min(id)")
    )
    new_editions = (
        catalog.groupBy("isbn")
        .agg(
            *aliased_exprs(
                title="min(book_name)",
                publication_date="min(publication_date)",
                editorial_name="min(editorial)",
                language="min(language)",
                info="min(format)",
            )
        )
        .dropna(subset=TITLE_AND_DATE)
        .join(lowest_prices(prices), "isbn")
        .join(editions, "isbn", "left_anti")
    )
    new_editions = materialize(
        skew_join(new_editions, existing_books, TITLE_AND_DATE, "left")
    )
    new_books = (
        new_editions.filter("stored_id IS NULL").select(*TITLE_AND_DATE).distinct()
    )
    new_book_ids = assign_ids(
        new_books, TITLE_AND_DATE, last_book_id + 1, name="new_id"
    )
    return skew_join(new_editions, new_book_ids, TITLE_AND_DATE, "left").selectExpr(
        "isbn",
        "coalesce(stored_id, new_id) AS book_id",
        "stored_id IS NULL AS new_book",
        *TITLE_AND_DATE,
        "editorial_name",
        "language",
        "price",
        "info",
    )


def build_new_credits(
    catalog: DataFrame,
    new_editions: DataFrame,
    book_authors: DataFrame,
    last_credit_id: int,
) -> DataFrame:
    """Build the author credits for `new_editions` that are not already in `book_authors`."""
    authors = catalog.select("isbn", "author_name").dropna()
    new_credits = (
        skew_join(authors, new_editions.select("isbn", "book_id"), "isbn")
        .selectExpr("book_id", "author_name", "false AS is_stored")
        .unionByName(
            book_authors.selectExpr("book_id", "author_name", "true AS is_stored")
        )
        .groupBy("book_id", "author_name")
        .agg(*aliased_exprs(is_stored="max(is_stored)"))
        .filter("NOT is_stored")
        .drop("is_stored")
    )
    return assign_ids(new_credits, ["book_id", "author_name"], last_credit_id + 1)


def find_unmatched_catalog_rows(
    catalog: DataFrame, prices: DataFrame, editions: DataFrame
) -> DataFrame:
    """Return the catalog rows whose ISBN is not in the merged editions, with a `reason`."""
    unmatched = skew_join(catalog, editions.select("isbn"), "isbn", "left_anti")
    listed_isbns = prices.selectExpr("isbn", "true AS is_listed").distinct()
    reason = first_match_sql(
        no_isbn="isbn IS NULL", unlisted="is_listed IS NULL", no_title_or_date="true"
    )
    flagged = skew_join(unmatched, listed_isbns, "isbn", "left")
    return flagged.selectExpr(*catalog.columns, f"{reason} AS reason")


def delivery_report(editions: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Return each edition's `isbn` and `status`, with `copies` and `revenue` from the new sales."""
    totals = new_sales.groupBy("isbn").agg(
        *aliased_exprs(copies="count(*)", revenue="sum(price)")
    )
    return editions.join(totals, "isbn", "left").selectExpr(
        "isbn", "status", "coalesce(copies, 0) AS copies", "revenue"
    )
