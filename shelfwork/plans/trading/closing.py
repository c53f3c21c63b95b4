"""Jobs that refresh user expenses and close a trading period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.functions.money import cast_decimals_to_double
from shelfwork.operators import reports
from shelfwork.operators.requests import to_sales_rows
from shelfwork.plans.ledger import claim_requests
from shelfwork.plans.trading.feed import open_feed, ingest_feed
from shelfwork.plans.trading.requests import get_high_water_marks, ingest_baskets
from shelfwork.schemas import CANCEL_COMMAND
from shelfwork.scratch import discarding_steps
from shelfwork.sources.feed import profile_feed
from shelfwork.sources.store import Store


def refresh_expenses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Set each buyer's stored expenses to the sum of their sales and return the updated users."""
    store = Store(spark, data_dir, out_dir)
    with discarding_steps(), store.change() as change:
        change.replace(
            "users", reports.refresh_expenses(store.users, store.sales).drop("copies")
        )
    return cast_decimals_to_double(store.users)


def close_trading_period(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_path: str | None = None,
) -> DataFrame:
    """Apply cancellations, the feed and baskets in order; return each user's copies and expenses.

    Cancellations affect only sales from before the period. The updated sales and users tables are
    committed atomically.
    """
    store = Store(spark, data_dir, out_dir)
    with discarding_steps() as retain, store.change() as change:
        cancellations = claim_requests(change, store.requests, CANCEL_COMMAND)
        change.delete("sales", cancellations.select("invoiceid"))
        last_id, last_invoice = change.last_used("sales")

        feed = profile_feed(open_feed(store, feed_path))
        feed_outcomes = ingest_feed(change, feed, last_id, store.editions, store.users)
        change.append("sales", to_sales_rows(feed_outcomes))
        last_id, last_invoice = get_high_water_marks(
            feed_outcomes, last_id, last_invoice
        )
        basket_outcomes = ingest_baskets(change, store.requests, last_id, last_invoice)
        change.append("sales", to_sales_rows(basket_outcomes))

        users = retain(reports.refresh_expenses(store.users, change.read("sales")))
        change.replace("users", users.drop("copies"))
    return cast_decimals_to_double(users.select("id", "copies", "expenses"))
