"""Jobs that preview and ingest the sales feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.functions.money import cast_decimals_to_double
from shelfwork.operators import pricing
from shelfwork.operators.key_sets import filter_by_keys
from shelfwork.operators.outcomes import first_match_sql, if_rejected_sql
from shelfwork.operators.requests import to_sales_rows
from shelfwork.plans.ledger import claim_feed_files, feed_file_statuses
from shelfwork.schemas import TABLES
from shelfwork.scratch import discarding_steps, run_concurrently
from shelfwork.sources.feed import (
    Feed,
    feed_lines,
    parse_valid_records,
    profile_feed,
    parse_feed,
    read_feed,
    extract_raw_keys,
)
from shelfwork.sources.store import StoreTransaction, Store

FEED_LOG = "feed_log"


def read_sales_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    """Parse each feed line into typed fields, flagging unparseable lines as `malformed`."""
    reason = first_match_sql(malformed="sale_date IS NULL")
    parsed = parse_feed(read_feed(spark, feed_path).drop("file"))
    return parsed.selectExpr("*", f"{reason} AS reason")


def price_sales_feed(
    spark: SparkSession, data_dir: str, feed_path: str | None = None
) -> DataFrame:
    """Preview each feed record's list price, discount and final price without storing them.

    Reads the text feed at `feed_path`, or the delivery's raw sales if no path is given.
    """
    store = Store(spark, data_dir)
    lines = open_feed(store, feed_path)
    records = parse_valid_records(lines)
    keys = extract_raw_keys(lines)
    return cast_decimals_to_double(
        pricing.price_sales_feed(records, store.editions, store.discounts, keys)
    )


def price_sales_by_date(
    spark: SparkSession, data_dir: str, feed_path: str | None = None
) -> DataFrame:
    """Preview feed prices, taking discount periods and store-wide discounts into account."""
    store = Store(spark, data_dir)
    records = parse_valid_records(open_feed(store, feed_path))
    return cast_decimals_to_double(
        pricing.price_sales_by_date(records, store.editions, store.discounts)
    )


def append_sales_feed(
    spark: SparkSession, data_dir: str, feed_path: str, out_dir: str | None = None
) -> DataFrame:
    """Price and append the sales from unprocessed feed files; return each line's outcome.

    Outcomes for previously processed files come from the stored log, so a rerun returns the same
    rows.
    """
    store = Store(spark, data_dir, out_dir)
    has_history = store.is_committed(FEED_LOG)
    with discarding_steps() as retain, store.change() as change:
        feed = record_feed(change, read_feed(spark, feed_path))
        input_files = retain(feed.files.select("file")) if has_history else None
    outcomes = store.table(FEED_LOG)
    if has_history:
        outcomes = filter_by_keys(outcomes, "file", input_files)
    return cast_decimals_to_double(outcomes.selectExpr(*TABLES["sales"], "reason"))


def list_feed_files(spark: SparkSession, data_dir: str, feed_path: str) -> DataFrame:
    """List each non-empty feed file with its line count, digest and status (new, read or changed).

    `append_sales_feed` fails on changed files but reports only the first; this lists them all.
    """
    with discarding_steps() as retain:
        feed = profile_feed(read_feed(spark, feed_path))
        return retain(feed_file_statuses(Store(spark, data_dir), feed))


def open_feed(store: Store, feed_path: str | None) -> DataFrame:
    """Read lines and their source files from `feed_path`, or the delivery's raw sales if unset."""
    if feed_path:
        return read_feed(store.spark, feed_path)
    return feed_lines(store.sales_raw, with_file=True)


def record_feed(change: StoreTransaction, lines: DataFrame) -> Feed:
    """Append the sales from unprocessed feed files and return the full, profiled input feed."""
    change.adopt("sales")
    feed, (last_id, _) = run_concurrently(
        lambda: profile_feed(lines), lambda: change.last_used("sales")
    )
    store = change.store
    change.append(
        "sales",
        to_sales_rows(ingest_feed(change, feed, last_id, store.editions, store.users)),
    )
    return feed


def ingest_feed(
    change: StoreTransaction,
    feed: Feed,
    last_id: int,
    editions: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Price, assign IDs to and log the lines of unprocessed feed files; quarantine rejected lines.

    This scans those files one more time and parses their lines once.
    """
    new_feed = claim_feed_files(change, feed)
    parsed = parse_feed(new_feed.lines)
    sample = parse_feed(new_feed.sample)
    validated = pricing.validate_and_price_feed(
        parsed, editions, change.store.discounts, users, sample
    )
    # Keep the raw text only for rejected lines, to reduce the data being sorted.
    validated = validated.selectExpr("* EXCEPT (line)", if_rejected_sql("line"))
    outcomes = change.append(
        FEED_LOG, pricing.assign_sale_ids(validated, last_id, sample)
    ).result()
    change.quarantine("feed_lines", outcomes.select("line", "reason"))
    return outcomes
