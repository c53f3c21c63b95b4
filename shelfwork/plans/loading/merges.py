"""Idempotent jobs that merge a new delivery into the live store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.functions.money import cast_decimals_to_double
from shelfwork.functions.spelling import CATALOG_RULES, SpellingRules
from shelfwork.operators import merging
from shelfwork.operators.cleaning import clean_catalog, clean_prices, clean_users
from shelfwork.operators.joins import skew_join
from shelfwork.operators.outcomes import first_match_sql, filter_rejected
from shelfwork.scratch import materialize
from shelfwork.sources.store import StoreTransaction, Store


def merge_price_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update edition prices from the price list and return each ISBN's old and new price."""
    store = Store(spark, data_dir, out_dir)
    with store.change() as transaction:
        merged = ingest_prices(
            transaction, store.editions, clean_prices(store.prices_raw)
        )
    return cast_decimals_to_double(
        merged.selectExpr("isbn", "old_price", "price", "status")
    )


def merge_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the raw users into the users table and return every user with a merge status."""
    store = Store(spark, data_dir, out_dir)
    with store.change() as transaction:
        merged = ingest_users(transaction, clean_users(store.users_raw))
        transaction.replace("users", merged.drop("status"))
    return cast_decimals_to_double(merged)


def merge_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: SpellingRules = CATALOG_RULES,
) -> DataFrame:
    """Insert new catalog ISBNs, with any new books and author credits; return the new editions."""
    store = Store(spark, data_dir, out_dir)
    catalog = clean_catalog(store.books_raw, rules)
    prices = clean_prices(store.prices_raw)
    with store.change() as transaction:
        transaction.adopt("editions")
        new_editions = ingest_catalog(transaction, catalog, prices)
        transaction.append(
            "editions", new_editions.drop("new_book", "title", "publication_date")
        )
    return cast_decimals_to_double(new_editions)


def ingest_catalog(
    transaction: StoreTransaction, catalog: DataFrame, prices: DataFrame
) -> DataFrame:
    """Append books and credits for new ISBNs; return their editions for the caller to write."""
    store = transaction.store
    for table in ("books", "book_authors"):
        transaction.adopt(table)
    (last_book_id,) = transaction.last_used("books")
    new_editions_plan = merging.build_new_editions(
        catalog, prices, store.books, store.editions, last_book_id
    )
    new_editions = materialize(new_editions_plan)
    new_books = new_editions.filter("new_book").selectExpr(
        "book_id AS id", "title", "publication_date"
    )
    transaction.append("books", new_books.distinct())
    (last_credit_id,) = transaction.last_used("book_authors")
    new_credits = merging.build_new_credits(
        catalog, new_editions, store.book_authors, last_credit_id
    )
    transaction.append("book_authors", new_credits)
    return new_editions


def ingest_prices(
    transaction: StoreTransaction, editions: DataFrame, prices: DataFrame
) -> DataFrame:
    """Write repriced editions, quarantine invalid price rows and return each ISBN's status."""
    known_isbns = editions.selectExpr("isbn", "true AS is_edition")
    reason_sql = first_match_sql(
        unknown_isbn="is_edition IS NULL",
        bad_price="price_text IS NOT NULL AND price IS NULL",
    )
    validated_prices = skew_join(prices, known_isbns, "isbn", "left").selectExpr(
        "isbn", "price_text AS price", f"{reason_sql} AS reason"
    )
    transaction.replace("rejected_prices_raw", filter_rejected(validated_prices))
    merged = materialize(merging.merge_price_list(editions, prices))
    transaction.rewrite(
        "editions", merged.filter("status != 'unknown'").selectExpr(*editions.columns)
    )
    return merged


def ingest_users(transaction: StoreTransaction, incoming_users: DataFrame) -> DataFrame:
    """Quarantine users without an id; return all users, with a status, for the caller to write."""
    transaction.replace(
        "rejected_users_raw", filter_rejected(incoming_users).drop("id")
    )
    return materialize(merging.merge_users(transaction.store.users, incoming_users))
