"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import os
import random
import shutil
from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfwork import files
from shelfwork.functions.money import cast_decimals_to_double
from shelfwork.plans.trading.feed import append_sales_feed
from shelfwork.sources.store import Store
from shelfwork.specs import load_spec_sql
from shelfwork.streaming import intake, runner, totals
from shelfwork.streaming.runner import Pace
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    failing_commits,
    collect_row_counts,
    write_table,
)


class Inbox:
    """A streaming source directory that receives Parquet files for one table."""

    def __init__(self, base_dir: Path, table: str):
        self.path, self._table = base_dir / table, table
        self.path.mkdir()

    def deliver(self, *rows) -> Path:
        file_path = self.path / f"{len(list(self.path.iterdir()))}.parquet"
        write_table(file_path, self._table, rows)
        return file_path


@pytest.fixture
def sales(tmp_path):
    return Inbox(tmp_path, "sales")


@pytest.fixture
def requests(tmp_path):
    return Inbox(tmp_path, "requests")


def run_with_restart(start_query, after_commit: bool) -> None:
    """Fail the streaming query just before or just after its next commit, then restart it."""
    with failing_commits(after_commit), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def stream_requests(job, spark, awkward_dir, requests, out_dir) -> Store:
    request_rows = generate_edge_case_tables(seed=1)["requests"]
    random.Random(0).shuffle(request_rows)
    start_query = partial(
        job, spark, awkward_dir, str(requests.path), out_dir, Pace(files_per_batch=1)
    )
    requests.deliver(*request_rows[:120])
    requests.deliver(*request_rows[120:], *request_rows[:40])
    run_with_restart(start_query, after_commit=True)
    return Store(spark, awkward_dir, out_dir)


@pytest.mark.parametrize("after_commit", [False, True])
def test_user_expenses_are_updated_after_each_batch(
    spark, sales, out_dir, after_commit
):
    start_query = partial(totals.stream_user_expenses, spark, str(sales.path), out_dir)
    sales.deliver((1, 1, 1, "A", 5, None, 0, "2018-01-02"), (2, 1, None, "A", None))
    run_with_restart(start_query, after_commit)
    assert_rows(
        Store(spark, out_dir).table("user_expenses"),
        [(1, 1, 5, date(2018, 1, 2)), (None, 1, None, None)],
    )
    late_file = sales.deliver(
        (3, 2, 1, "A", 2, None, 0, "1999-01-01"), (4, 2, 2, "A", 1)
    )
    os.utime(late_file, (10**9, 10**9))
    start_query().awaitTermination()
    assert_rows(
        Store(spark, out_dir).table("user_expenses"),
        [(1, 2, 7, date(2018, 1, 2)), (2, 1, 1, None), (None, 1, None, None)],
    )


def test_stream_fails_on_store_copied_without_checkpoint(
    spark, sales, out_dir, tmp_path
):
    sales.deliver((1, 1, 1, "A", 5))
    totals.stream_user_expenses(spark, str(sales.path), out_dir).awaitTermination()
    copy_dir = shutil.copytree(
        out_dir, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        totals.stream_user_expenses(
            spark, str(sales.path), str(copy_dir)
        ).awaitTermination()


def test_late_arriving_sale_updates_totals_for_its_sale_date(
    spark, large, export, sales, out_dir
):
    data_dir = export(editions=[{"isbn": "A", "language": "Inglés"}])
    query = totals.stream_daily_sales(
        spark, data_dir, str(sales.path), out_dir, Pace("1 second")
    )
    try:
        sales.deliver(
            (1, 1, 1, "A", 5, 3, 0, "2001-01-01"),
            (2, 2, 1, "Z", 1, None, 0, "2018-01-01"),
        )
        query.processAllAvailable()
        sales.deliver((3, 3, None, "A", 2, None, 0, "2001-01-01"), (4, 4, 1, "A", 9))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        Store(spark, out_dir).table("daily_sales"),
        [
            (date(2001, 1, 1), "Inglés", 2, 1, 1, 7),
            (date(2018, 1, 1), None, 1, 1, 0, 1),
        ],
    )


def test_cancellations_match_invoice_lines_in_either_arrival_order(
    spark, sales, requests, out_dir
):
    def make_cancellation(seq, invoice_id):
        return {"seq": seq, "command": "buy del", "invoiceid": invoice_id}

    source_dirs = str(sales.path), str(requests.path)
    start_query = partial(totals.stream_cancellations, spark, *source_dirs, out_dir)
    requests.deliver(
        make_cancellation(5, 100), make_cancellation(6, 300), make_cancellation(7, None)
    )
    sales.deliver((1, 200, 1, "A", 3), (2, 400, 1, "A", 9), (3, None, 1, "A", 9))
    start_query().awaitTermination()
    requests.deliver(
        make_cancellation(5, 100), make_cancellation(4, 100), make_cancellation(8, 200)
    )
    sales.deliver((4, 100, 1, "A", 2), (5, 200, 1, "A", None))
    run_with_restart(start_query, after_commit=True)
    assert_rows(
        Store(spark, out_dir).table("refunds"),
        [(100, 4, 2, 1, 2), (200, 8, 1, 2, 3), (300, 6, 1, 0, None)],
    )


def test_sales_feed_keeps_duplicate_lines_and_ingests_each_file_once(
    spark, export, tmp_path, out_dir
):
    data_dir = export(
        editions=[{"isbn": "A", "price": 10}], discounts=[(1, "A", 25)], users=[(1,)]
    )
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for name in "ab":
        (feed_dir / name).write_text("7 1 A 2018-1-1\n7 1 A 2018-1-1\n7 2 A 2018-1-1\n")
    trigger_config = Pace(files_per_batch=1)
    start_query = partial(
        intake.stream_sales_feed,
        spark,
        data_dir,
        str(feed_dir),
        out_dir,
        trigger_config,
    )
    run_with_restart(start_query, after_commit=True)
    store = Store(spark, out_dir)
    assert_rows(
        store.sales, [(n, 7, 1, "A", 7.5, 1, 0, date(2018, 1, 1)) for n in range(1, 5)]
    )
    assert_rows(
        store.table("rejected_feed_lines"), [("7 2 A 2018-1-1", "unknown_user")] * 2
    )
    assert append_sales_feed(spark, data_dir, str(feed_dir), out_dir).count() == 6
    assert Store(spark, out_dir).sales.count() == 4


def test_streamed_purchases_each_get_unique_new_invoice_id(
    spark, awkward_dir, requests, out_dir
):
    store = stream_requests(
        intake.stream_purchases, spark, awkward_dir, requests, out_dir
    )
    log_df = store.table("purchase_log")
    expected_sql = (
        f"SELECT * EXCLUDE (id, invoiceid) FROM ({load_spec_sql('add_purchases')})"
    )
    assert_matches_sql(
        cast_decimals_to_double(log_df.drop("id", "invoiceid")),
        expected_sql,
        awkward_dir,
    )

    seq_invoice_pairs = set(
        collect_row_counts(log_df.filter("reason IS NULL"), "seq", "invoiceid")
    )
    assert (
        len(seq_invoice_pairs)
        == len(dict(seq_invoice_pairs))
        == len({invoice_id for _, invoice_id in seq_invoice_pairs})
    )
    (max_existing_invoice_id,) = (
        Store(spark, awkward_dir).sales.selectExpr("max(invoiceid)").first()
    )
    assert (
        min(invoice_id for _, invoice_id in seq_invoice_pairs) > max_existing_invoice_id
    )
    existing_ids = collect_row_counts(Store(spark, awkward_dir).sales, "id")
    new_ids = collect_row_counts(log_df.filter("reason IS NULL"), "id")
    assert (
        collect_row_counts(store.sales, "id")
        == existing_ids + new_ids
        == Counter(set(existing_ids + new_ids))
    )


def test_streamed_scores_match_batch_result_after_compaction(
    spark, awkward_dir, requests, out_dir, monkeypatch
):
    monkeypatch.setattr(runner, "_BATCHES_PER_COMPACTION", 2)
    store = stream_requests(intake.stream_scores, spark, awkward_dir, requests, out_dir)
    assert len(store.warehouse.parts("scores")) == 1
    expected_sql = f"""
        FROM scores UNION ALL
        SELECT * EXCLUDE (reason) FROM ({load_spec_sql("add_scores")}) WHERE reason IS NULL
    """
    assert_matches_sql(store.scores, expected_sql, awkward_dir)


def test_concurrent_streams_on_same_store_do_not_lose_updates(
    spark, export, sales, requests, tmp_path, out_dir
):
    data_dir = export(editions=[("A",)], users=[(1, "Ana", "ana")], sales=[(10, 100)])
    requests.deliver(
        {"seq": 1, "command": "buy add", "nick": "ana", "isbns": ["A", "A"]}
    )
    sales.deliver((1, 1, 1, "A", 5))
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    (feed_dir / "a").write_text("7 1 A 2018-1-1\n")
    queries = [
        intake.stream_purchases(spark, data_dir, str(requests.path), out_dir),
        intake.stream_sales_feed(spark, data_dir, str(feed_dir), out_dir),
        totals.stream_user_expenses(spark, str(sales.path), out_dir),
    ]
    for query in queries:
        query.awaitTermination()
    store = Store(spark, out_dir)
    assert_rows(store.sales.select("id"), [(10,), (11,), (12,), (13,)])
    assert_rows(store.table("user_expenses"), [(1, 1, 5, None)])


def test_batch_retried_after_commit_conflict_updates_state_once(
    spark, sales, out_dir, monkeypatch
):
    original_publish = files.publish_text
    conflicts = []

    def publish_with_one_conflict(*args):
        if not conflicts:
            conflicts.append(True)
            raise FileExistsError
        original_publish(*args)

    monkeypatch.setattr(files, "publish_text", publish_with_one_conflict)
    for n in (1, 2):
        sales.deliver((n, n, 1, "A", 5))
        totals.stream_user_expenses(spark, str(sales.path), out_dir).awaitTermination()
    assert_rows(Store(spark, out_dir).table("user_expenses"), [(1, 2, 10, None)])


def test_stream_fails_after_max_commit_attempts(spark, sales, out_dir, monkeypatch):
    def raise_commit_conflict(*args):
        raise FileExistsError

    monkeypatch.setattr(files, "publish_text", raise_commit_conflict)
    monkeypatch.setattr(runner, "_ATTEMPTS", 2)
    sales.deliver((1, 1, 1, "A", 5))
    with pytest.raises(StreamingQueryException, match="overtaken 2 times"):
        totals.stream_user_expenses(spark, str(sales.path), out_dir).awaitTermination()


def test_stream_uses_rocksdb_state_store_in_new_session(spark, sales, out_dir):
    sales.deliver((1, 1, 1, "A", 5))
    query = totals.stream_user_expenses(spark.newSession(), str(sales.path), out_dir)
    query.awaitTermination()
    assert "rocksdb" in str(query.lastProgress["stateOperators"])


@pytest.mark.parametrize("order", ["before", "after", "beside"])
def test_suggestions_do_not_depend_on_when_scores_are_recorded(
    spark, export, requests, out_dir, order
):
    data_dir = export(
        books=[(1, "Alpha"), (2, "Beta")],
        editions=[("A", 1)],
        book_authors=[(1, 1, "Ana"), (2, 2, "Ana")],
        scores=[(5, "A", "Alpha", 100, 1)],
    )
    top_score = {"command": "score", "title": "Alpha", "score": 100}
    requests.deliver({"seq": 5, **top_score}, {"seq": 6, **top_score})
    jobs = [intake.stream_scores, intake.stream_suggestions]
    queries = []
    for job in reversed(jobs) if order == "after" else jobs:
        queries.append(job(spark, data_dir, str(requests.path), out_dir))
        if order != "beside":
            queries[-1].awaitTermination()
    for query in queries:
        query.awaitTermination()
    suggestions_df = Store(spark, out_dir).table("suggestions")
    assert_rows(suggestions_df, [(6, "Ana", "Alpha"), (6, "Ana", "Beta")])


def test_retried_top_score_does_not_duplicate_suggestions(
    spark, awkward_dir, requests, out_dir
):
    store = stream_requests(
        intake.stream_suggestions, spark, awkward_dir, requests, out_dir
    )
    expected_sql = f"""
        SELECT seq AS seed_seq, name, shelf.title
        FROM ({load_spec_sql("add_scores")}) JOIN ({load_spec_sql("author_shelves")}) shelf USING (book_id)
        WHERE score = 100 AND reason IS NULL
    """
    assert not store.table("suggestions").isEmpty()
    assert_matches_sql(store.table("suggestions"), expected_sql, awkward_dir)
