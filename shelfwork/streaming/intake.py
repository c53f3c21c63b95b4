"""Streaming ingestion of feed lines and requests, reusing the batch jobs' processing steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwork.operators.outcomes import filter_accepted
from shelfwork.operators.requests import filter_by_command
from shelfwork.operators.scores import add_scores
from shelfwork.operators.suggestions import same_author_books
from shelfwork.plans.ledger import filter_unprocessed_requests
from shelfwork.plans.scoring.scores import SCORE_LOG, record_scores
from shelfwork.plans.trading.feed import record_feed
from shelfwork.plans.trading.requests import record_purchases
from shelfwork.schemas import SCORE_COMMAND, MAX_SCORE
from shelfwork.scratch import materialize
from shelfwork.sources.feed import select_lines_with_file_path
from shelfwork.sources.store import StoreTransaction, Store
from shelfwork.streaming.runner import RUN_ONCE, Pace, start


def stream_sales_feed(
    spark: SparkSession,
    data_dir: str,
    feed_inbox: str,
    out_dir: str,
    pace: Pace = RUN_ONCE,
) -> StreamingQuery:
    """Price incoming feed lines, append them to the sales table and quarantine rejected lines."""
    lines = select_lines_with_file_path(pace.reader(spark).text(feed_inbox))
    return start(lines, Store(spark, data_dir, out_dir), "feed", record_feed, pace)


def stream_purchases(
    spark: SparkSession,
    data_dir: str,
    requests_inbox: str,
    out_dir: str,
    pace: Pace = RUN_ONCE,
) -> StreamingQuery:
    """Record purchases as invoices in the sales table and `purchase_log`, skipping retries."""
    requests = pace.arriving(spark, requests_inbox, "requests")
    return start(
        requests, Store(spark, data_dir, out_dir), "purchases", record_purchases, pace
    )


def stream_scores(
    spark: SparkSession,
    data_dir: str,
    requests_inbox: str,
    out_dir: str,
    pace: Pace = RUN_ONCE,
) -> StreamingQuery:
    """Validate incoming scores and append them to the score table, skipping retries."""
    requests = pace.arriving(spark, requests_inbox, "requests")
    return start(
        requests, Store(spark, data_dir, out_dir), "scores", record_scores, pace
    )


def stream_suggestions(
    spark: SparkSession,
    data_dir: str,
    requests_inbox: str,
    out_dir: str,
    pace: Pace = RUN_ONCE,
) -> StreamingQuery:
    """Append titles by the same author to `suggestions` for each new top score.

    Only scores that did not originate from a request count as existing, so the result is the same
    whether other jobs process these requests before, after or concurrently with this one.
    """
    store = Store(spark, data_dir, out_dir)

    def record_suggestions(transaction: StoreTransaction, requests: DataFrame) -> None:
        # Reprocessing a request that produced no suggestions is safe: it produces none again.
        unprocessed = filter_unprocessed_requests(
            filter_by_command(requests, SCORE_COMMAND), store, "suggestions", "seed_seq"
        )
        books, existing_scores = store.books, store.scores
        if store.is_committed(SCORE_LOG):
            existing_scores = existing_scores.join(
                filter_accepted(store.table(SCORE_LOG)).select("seq"),
                "seq",
                "left_anti",
            )
        seeds = filter_accepted(
            add_scores(unprocessed, books, store.editions, existing_scores)
        )
        seeds = materialize(seeds.selectExpr("seq AS seed_seq", "book_id"))
        transaction.append(
            "suggestions", same_author_books(seeds, store.book_authors, books)
        )

    top_scores = pace.arriving(spark, requests_inbox, "requests").filter(
        f"score = {MAX_SCORE}"
    )
    return start(top_scores, store, "suggestions", record_suggestions, pace)
