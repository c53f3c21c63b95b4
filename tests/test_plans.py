"""Tests that physical plans prune columns, push down filters and avoid unbounded broadcasts."""

from __future__ import annotations

import re

import pytest

from shelfwork import scratch
from shelfwork.plans.discovery.baskets import bought_together
from shelfwork.plans.reports import discounts, questions, sales
from shelfwork.plans.scoring import scores, suggestions
from shelfwork.plans.trading.feed import price_sales_feed
from tests.support import plan_of, sample_dir, settings


def get_scan_plan_line(spark, job, table: str) -> str:
    """Return the single line of the job's physical plan that scans the table."""
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(job(spark, sample_dir("sf0.001")))
    (scan_line,) = [line for line in plan.splitlines() if f"/{table}.parquet" in line]
    return scan_line


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (sales.author_sales, "isbn price discount_id"),
        (sales.feature_sales, "isbn price"),
        (sales.language_sales, "user_id isbn price"),
        (sales.monthly_bestsellers, "isbn sale_date"),
        (questions.users_never_bought, "user_id isbn"),
    ],
)
def test_reports_scan_sales_once_with_column_pruning(spark, job, columns):
    read_schema = get_scan_plan_line(spark, job, "sold_copies").partition(
        "ReadSchema: "
    )[2]
    assert re.findall(r"(\w+):", read_schema) == columns.split()


@pytest.mark.parametrize(
    ("job", "table", "condition"),
    [
        (questions.author_revenue, "book_authors", "EqualTo(author_name,"),
        (questions.language_revenue, "editions", "EqualTo(language,"),
        (discounts.discount_audit, "sold_copies", "IsNotNull(discount_id)"),
        (scores.validate_scores, "store_requests", "EqualTo(command,score)"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(spark, job, table, condition):
    assert (
        condition
        in get_scan_plan_line(spark, job, table).partition("PushedFilters: ")[2]
    )


@pytest.mark.parametrize(
    "job",
    [
        sales.sales_summary,
        discounts.discount_overlaps,
        discounts.discount_performance,
        price_sales_feed,
        scores.score_match,
        suggestions.same_author_books,
        bought_together,
    ],
)
def test_only_hot_keys_are_broadcast_for_large_tables(spark, large, awkward_dir, job):
    broadcast_inputs = re.findall(
        r"BroadcastExchange [^\n]*\n\W*(\w+)", plan_of(job(spark, awkward_dir))
    )
    assert set(broadcast_inputs) <= {"LocalTableScan"}


def test_materialize_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.materialize(spark.range(1))
