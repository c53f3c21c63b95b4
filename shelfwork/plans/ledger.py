"""Tracking of processed requests and feed files to keep jobs idempotent.

Request sequence numbers and feed file paths and digests are committed in the same transaction as
their effects. Reruns, extended logs, retried requests and replayed micro-batches are therefore all
deduplicated the same way, including across different jobs on one store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwork.operators.outcomes import first_match_sql
from shelfwork.operators.requests import filter_by_command
from shelfwork.scratch import materialize
from shelfwork.sources.feed import Feed
from shelfwork.sources.store import StoreTransaction, Store

HANDLED_REQUESTS = "handled_requests"
READ_FEED_FILES = "read_feed_files"


def claim_requests(
    txn: StoreTransaction, requests: DataFrame, command: str
) -> DataFrame:
    """Return the unprocessed requests for `command` and mark them as handled in `txn`."""
    new_requests = filter_unprocessed_requests(
        filter_by_command(requests, command), txn.store, HANDLED_REQUESTS, "seq"
    )
    txn.append(HANDLED_REQUESTS, new_requests.select("seq"))
    return new_requests


def claim_feed_files(txn: StoreTransaction, feed: Feed) -> Feed:
    """Restrict the feed to unprocessed files and mark them as read in `txn`.

    A file may be touched or redelivered. If its contents have changed since it was read, raise
    ValueError, because new sales cannot be distinguished from those already ingested.
    """
    if txn.store.is_committed(READ_FEED_FILES):
        file_statuses = materialize(feed_file_statuses(txn.store, feed))
        if changed := file_statuses.filter("status = 'changed'").first():
            raise ValueError(
                f"{changed.file} has changed since it was read; new lines need a new file"
            )
        feed = feed.only(file_statuses.filter("status = 'new'"))
    txn.append(READ_FEED_FILES, feed.files.select("file", "digest"))
    return feed


def feed_file_statuses(store: Store, feed: Feed) -> DataFrame:
    """Return the feed's files with a `status`: `new`, `read`, or `changed` since being read."""
    if not store.is_committed(READ_FEED_FILES):
        return feed.files.selectExpr("*", "'new' AS status")
    processed_files = store.table(READ_FEED_FILES).selectExpr(
        "file", "digest AS as_read"
    )
    status_sql = first_match_sql(
        new="as_read IS NULL", read="digest = as_read", changed="true"
    )
    joined = feed.files.join(processed_files, "file", "left")
    return joined.selectExpr(*feed.files.columns, f"{status_sql} AS status")


def filter_unprocessed_requests(
    requests: DataFrame, store: Store, table: str, column: str
) -> DataFrame:
    """Drop requests whose `seq` already appears in `column` of `table`, if the table exists."""
    if not store.is_committed(table):
        return requests
    # Sequence numbers increase over time, so this bound lets Parquet skip most of the history.
    min_seq = requests.selectExpr("coalesce(min(seq), 0)").first()[0]
    processed = (
        store.table(table).selectExpr(f"{column} AS seq").filter(f"seq >= {min_seq}")
    )
    return requests.join(processed.distinct(), "seq", "left_anti")
