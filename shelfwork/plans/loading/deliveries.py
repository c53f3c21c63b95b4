"""Apply a full delivery to the live store in a single transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork import files
from shelfwork.functions.money import cast_decimals_to_double
from shelfwork.functions.spelling import CATALOG_RULES, SpellingRules
from shelfwork.operators import merging
from shelfwork.operators.cleaning import clean_catalog, clean_prices, clean_users
from shelfwork.operators.outcomes import filter_accepted, filter_rejected, union_all
from shelfwork.operators.reports import refresh_expenses
from shelfwork.operators.requests import to_sales_rows
from shelfwork.plans.loading.merges import ingest_catalog, ingest_prices, ingest_users
from shelfwork.plans.trading.feed import ingest_feed
from shelfwork.schemas import RAW_COLUMNS
from shelfwork.scratch import discarding_steps, materialize, run_concurrently
from shelfwork.sources import tsv
from shelfwork.sources.feed import feed_lines, profile_feed, select_lines_with_file_path
from shelfwork.sources.store import StoreTransaction, Store

REPORT = "delivery_report"

_REPORTED_DELIVERY_KEY = f"{REPORT}.of"
_RAW_TABLES = ("books_raw", "prices_raw", "users_raw")


def apply_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_dir: str | None = None,
    rules: SpellingRules = CATALOG_RULES,
) -> DataFrame:
    """Merge a delivery's catalog, prices and users, then append its sales and refresh expenses.

    This order lets sales reference editions, prices and buyers from the same delivery. Returns
    every edition with its price, status (inserted, updated or kept), and added copies and revenue.

    `delivery_dir` contains the four `.tsv` files that `load_bookstore` reads, or the equivalent raw
    tables, and defaults to `data_dir`. All changes are committed atomically. The job is idempotent:
    reapplying the same delivery changes nothing and returns the same rows.
    """
    store = Store(spark, data_dir, out_dir)
    delivery_dir = files.qualify_path(spark, str(delivery_dir or data_dir))
    with discarding_steps(), store.change() as transaction:
        books_raw, prices_raw, users_raw, feed_lines = _read_delivery(
            transaction, delivery_dir
        )
        transaction.adopt("sales")
        editions, users, feed, (last_sale_id, _) = run_concurrently(
            lambda: _upsert_editions(
                transaction, clean_catalog(books_raw, rules), prices_raw
            ),
            lambda: ingest_users(transaction, clean_users(users_raw)).drop("status"),
            lambda: profile_feed(feed_lines),
            lambda: transaction.last_used("sales"),
        )
        new_sales = to_sales_rows(
            ingest_feed(transaction, feed, last_sale_id, editions, users)
        )
        transaction.append("sales", new_sales)
        transaction.replace(
            "users", refresh_expenses(users, transaction.read("sales")).drop("copies")
        )

        report = materialize(merging.delivery_report(editions, new_sales))
        is_rerun = store.mark(_REPORTED_DELIVERY_KEY) == delivery_dir
        if not (is_rerun and report.filter("status != 'kept' OR copies > 0").isEmpty()):
            transaction.replace(REPORT, report)
            transaction.set_mark(_REPORTED_DELIVERY_KEY, delivery_dir)
    edition_report = store.editions.select("isbn", "price").join(
        store.table(REPORT), "isbn", "left"
    )
    return cast_decimals_to_double(
        edition_report.fillna({"status": "kept", "copies": 0})
    )


def _read_delivery(transaction: StoreTransaction, delivery_dir: str) -> list[DataFrame]:
    """Read `_RAW_TABLES` and the feed lines, quarantining raw table lines with missing fields."""
    spark = transaction.store.spark
    if not files.exists(spark, f"{delivery_dir}/sales_raw.tsv"):
        source_store = Store(spark, delivery_dir)
        return [
            *map(source_store.table, _RAW_TABLES),
            feed_lines(source_store.sales_raw, with_file=True),
        ]
    staged = {
        t: tsv.read_staging_tsv(spark, f"{delivery_dir}/{t}.tsv", RAW_COLUMNS[t])
        for t in _RAW_TABLES
    }
    for table, df in staged.items():
        transaction.replace(
            f"rejected_{table}_lines", filter_rejected(df).select("line", "reason")
        )
    sales = tsv.read_lines(spark, f"{delivery_dir}/sales_raw.tsv").withColumnRenamed(
        "line", "value"
    )
    return [
        *(filter_accepted(df).drop("line") for df in staged.values()),
        select_lines_with_file_path(sales),
    ]


def _upsert_editions(
    transaction: StoreTransaction, catalog: DataFrame, prices_raw: DataFrame
) -> DataFrame:
    """Write books, author credits and repriced editions; return the editions with a `status`."""
    prices = clean_prices(prices_raw)
    existing_editions = transaction.store.editions
    new_editions = ingest_catalog(transaction, catalog, prices)
    editions = union_all([existing_editions, new_editions]).select(
        *existing_editions.columns
    )
    repriced = ingest_prices(transaction, editions, prices).filter(
        "status != 'unknown'"
    )
    transaction.replace(
        "rejected_books_raw",
        merging.find_unmatched_catalog_rows(catalog, prices, editions),
    )
    return repriced.join(
        new_editions.selectExpr("isbn", "true AS is_new"), "isbn", "left"
    ).selectExpr("isbn", "price", "if(is_new, 'inserted', status) AS status")
