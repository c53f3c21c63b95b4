"""Jobs that apply the request log to the sales and discounts tables.

Each job commits its tables atomically and skips requests that were already processed. Jobs that
return outcomes read them from the stored log, so a rerun returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.functions.columns import aliased_exprs
from shelfwork.functions.money import cast_decimals_to_double
from shelfwork.operators import lookups, requests
from shelfwork.operators.outcomes import filter_accepted, union_all
from shelfwork.plans.ledger import (
    HANDLED_REQUESTS,
    claim_requests,
    filter_unprocessed_requests,
)
from shelfwork.schemas import BUY_COMMAND, CAMPAIGN_COMMAND, CANCEL_COMMAND
from shelfwork.scratch import discarding_steps, materialize_if_needed
from shelfwork.sources.layout import TableLayout
from shelfwork.sources.store import StoreTransaction, Store

CAMPAIGN_LOG = "campaign_log"
PURCHASE_LOG = "purchase_log"
REPLAY_LOG = "replay_log"

# The key column that requests use to reference rows in each table.
LOOKUP_KEYS = {"discounts": "isbn", "editions": "isbn", "users": "nick"}


def add_discounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add one discount per ISBN in each campaign; return each line's ID or rejection reason."""
    store = Store(spark, data_dir, out_dir)
    with discarding_steps(), store.change() as change:
        change.adopt("discounts")
        campaigns = claim_requests(change, store.requests, CAMPAIGN_COMMAND)
        (last_id,) = change.last_used("discounts")
        editions = store.narrowed(
            "editions", requests.explode_isbns(campaigns).select("isbn")
        )
        lines = requests.add_discounts(campaigns, editions, last_id)
        percent = lines["discount"].cast(change.columns("discounts")["discount"])
        new_discounts = (
            filter_accepted(lines).drop("seq", "pos").withColumn("discount", percent)
        )
        change.append("discounts", new_discounts)
        change.append(CAMPAIGN_LOG, lines)
        change.quarantine("campaigns", lines)
    return store.table(CAMPAIGN_LOG)


def add_purchases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Invoice each basket at list prices; return each line's IDs or rejection reason."""
    store = Store(spark, data_dir, out_dir)
    with discarding_steps(), store.change() as change:
        record_purchases(change, store.requests)
    return cast_decimals_to_double(store.table(PURCHASE_LOG))


def delete_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete all lines of the cancelled invoices and return the remaining sales."""
    store = Store(spark, data_dir, out_dir)
    with discarding_steps(), store.change() as change:
        cancellations = claim_requests(change, store.requests, CANCEL_COMMAND)
        change.delete("sales", cancellations.select("invoiceid"))
    return cast_decimals_to_double(store.sales)


def preview_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales to refund for pending cancellations, without modifying the store."""
    store = Store(spark, data_dir)
    pending = filter_unprocessed_requests(
        requests.filter_by_command(store.requests, CANCEL_COMMAND),
        store,
        HANDLED_REQUESTS,
        "seq",
    )
    return cast_decimals_to_double(requests.cancelled_lines(store.sales, pending))


def replay_buy_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply purchases and cancellations in request order and return each request's outcome."""
    store = Store(spark, data_dir, out_dir)
    with discarding_steps(), store.change() as change:
        cancellations = claim_requests(change, store.requests, CANCEL_COMMAND)
        last_ids = change.last_used("sales")
        purchases = ingest_baskets(change, store.requests, *last_ids)
        log_write = change.append(
            REPLAY_LOG, requests.replay(purchases, cancellations, store.sales)
        )
        change.use_up("sales", *get_high_water_marks(purchases, *last_ids))
        deleted = log_write.result().filter("status = 'deleted'").select("invoiceid")
        change.delete("sales", deleted)
        change.append(
            "sales",
            requests.delete_invoices(requests.to_sales_rows(purchases), deleted),
        )
    return cast_decimals_to_double(store.table(REPLAY_LOG))


def lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices, discounts and users referenced by purchase requests, one row per match.

    For tables bucketed by `lookup_clustered`, only the buckets for the requested keys are read.
    """
    return _lookup_referenced_rows(Store(spark, data_dir))


def lookup_clustered(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int = 16
) -> DataFrame:
    """Bucket editions and discounts by ISBN and users by nick, then return the `lookup` result.

    The tables are written only once, and later changes preserve their layout. Subsequent lookups,
    purchases and campaigns read only the buckets that their requests reference.
    """
    if buckets < 1:
        raise ValueError(f"a table needs at least 1 bucket, not {buckets}")
    store = Store(spark, data_dir, out_dir)
    layouts = {table: TableLayout(key, buckets) for table, key in LOOKUP_KEYS.items()}
    if to_rewrite := [
        table for table, layout in layouts.items() if store.layout(table) != layout
    ]:
        with store.change() as change:
            for table in to_rewrite:
                change.adopt(table, layouts[table])
    return _lookup_referenced_rows(store)


def record_purchases(change: StoreTransaction, log: DataFrame) -> None:
    """Append the sales from the new baskets in a request log."""
    change.adopt("sales")
    lines = ingest_baskets(change, log, *change.last_used("sales"))
    change.append("sales", requests.to_sales_rows(lines))


def ingest_baskets(
    change: StoreTransaction, log: DataFrame, last_id: int, last_invoice: int
) -> DataFrame:
    """Price, assign IDs to and log the lines of new baskets; quarantine rejected lines."""
    store = change.store
    baskets = materialize_if_needed(claim_requests(change, log, BUY_COMMAND))
    users = store.narrowed("users", baskets.select("nick"))
    editions = store.narrowed(
        "editions", requests.explode_isbns(baskets).select("isbn")
    )
    lines = requests.add_purchases(baskets, users, editions, last_id, last_invoice)
    lines = change.append(PURCHASE_LOG, lines).result()
    change.quarantine("purchases", lines.drop("id", "invoiceid", "price"))
    return lines


def get_high_water_marks(
    lines: DataFrame, last_id: int, last_invoice: int
) -> tuple[int, int]:
    """Return the highest sale ID and invoice ID after including the accepted lines."""
    return tuple(
        filter_accepted(lines)
        .selectExpr(
            f"greatest(max(id), {last_id})", f"greatest(max(invoiceid), {last_invoice})"
        )
        .first()
    )


def _lookup_referenced_rows(store: Store) -> DataFrame:
    baskets = store.requests.filter(f"command = '{BUY_COMMAND}'")
    key_sources = {"isbn": requests.explode_isbns(baskets), "nick": baskets}

    def find_matches(kind: str, table: str, **output_columns: str) -> DataFrame:
        key = LOOKUP_KEYS[table]
        columns = list(output_columns.values())
        if store.is_arranged(table, key):
            df = store.lookup(table, key_sources[key].select(key))
        else:
            df = lookups.lookup(
                store.table(table), key, key_sources[key].select(key), columns
            )
        return df.select(
            *aliased_exprs(kind=f"'{kind}'", key_value=key, **output_columns)
        )

    matches = [
        find_matches("discount", "discounts", id="id", amount="discount"),
        find_matches("price", "editions", amount="price"),
        find_matches("user", "users", id="id"),
    ]
    return cast_decimals_to_double(union_all(matches))
