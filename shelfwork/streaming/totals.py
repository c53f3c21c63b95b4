"""Running totals, upserted into a table after each micro-batch.

Rows are partially aggregated before the shuffle, so a skewed key, such as the anonymous buyer,
contributes only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.outcomes import union_all
from shelfwork.operators.reports import daily_sales
from shelfwork.schemas import CANCEL_COMMAND
from shelfwork.sources.store import StoreTransaction, Store
from shelfwork.streaming.runner import RUN_ONCE, Pace, start


def stream_user_expenses(
    spark: SparkSession, sales_inbox: str, out_dir: str, pace: Pace = RUN_ONCE
) -> StreamingQuery:
    """Maintain `user_expenses` with each buyer's copy count, total spend and last sale date."""
    totals = (
        pace.arriving(spark, sales_inbox, "sales")
        .groupBy("user_id")
        .agg(
            *aliased_exprs(
                copies="count(*)", total="sum(price)", last_sale_date="max(sale_date)"
            )
        )
    )
    return _start_upsert_stream(
        totals, Store(spark, out_dir, out_dir), "user_expenses", ["user_id"], pace
    )


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    sales_inbox: str,
    out_dir: str,
    pace: Pace = RUN_ONCE,
) -> StreamingQuery:
    """Maintain `daily_sales` by day and language, updating past days when late sales arrive.

    The table has only one row per day and language, so it doubles as the aggregation state. This
    allows the join to editions to handle skewed ISBNs separately for each batch.
    """
    store = Store(spark, data_dir, out_dir)
    table = "daily_sales"
    key = ["sale_date", "language"]

    def upsert_totals(transaction: StoreTransaction, sales: DataFrame) -> None:
        totals = daily_sales(sales, store.editions)
        if table in store.warehouse:
            sums = {
                name: f"CAST(sum({name}) AS {dtype})"
                for name, dtype in totals.drop(*key).dtypes
            }
            totals = (
                union_all(
                    [totals.selectExpr("*", "true AS is_changed"), store.table(table)]
                )
                .groupBy(*key)
                .agg(*aliased_exprs(**sums, is_changed="max(is_changed)"))
                .filter("is_changed")
                .drop("is_changed")
            )
        transaction.upsert(table, totals, key)

    return start(
        pace.arriving(spark, sales_inbox, "sales"), store, table, upsert_totals, pace
    )


def stream_cancellations(
    spark: SparkSession,
    sales_inbox: str,
    requests_inbox: str,
    out_dir: str,
    pace: Pace = RUN_ONCE,
) -> StreamingQuery:
    """Maintain `refunds` with the copy count and refund amount of each cancelled invoice.

    A cancellation may arrive at any time before or after the invoice's lines. Aggregating the union
    of both streams keeps one state row per invoice; a stream-stream join would retain every line.
    """
    lines = pace.arriving(spark, sales_inbox, "sales").select(
        "invoiceid", "id", "price"
    )
    cancellations = (
        pace.arriving(spark, requests_inbox, "requests")
        .filter(f"command = '{CANCEL_COMMAND}'")
        .select("invoiceid", "seq")
        .dropDuplicates()
    )
    refunds = (
        union_all([lines, cancellations])
        .filter("invoiceid IS NOT NULL")
        .groupBy("invoiceid")
        .agg(
            *aliased_exprs(
                first_seq="min(seq)",
                requests="count(seq)",
                copies="count(id)",
                refund="sum(price)",
            )
        )
        .filter("requests > 0")
    )
    return _start_upsert_stream(
        refunds, Store(spark, out_dir, out_dir), "refunds", ["invoiceid"], pace
    )


def _start_upsert_stream(
    totals: DataFrame, store: Store, table: str, key: Sequence[str], pace: Pace
) -> StreamingQuery:
    """Start a query that upserts the updated rows of a stateful aggregation into `table`."""
    return start(
        totals,
        store,
        table,
        lambda transaction, batch: transaction.upsert(table, batch, key),
        pace,
    )
