"""Tests for importing a legacy export with physical copies and fractional discount percentages."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwork.operators.outcomes import filter_accepted, filter_rejected
from shelfwork.operators.physical_copies import with_due_prices, resolve_copies
from shelfwork.plans.reports.questions import business_questions_by_copy
from shelfwork.plans.trading.requests import add_discounts
from tests.support import collect_row_counts, settings, work_done, write_table

ONE_THIRD_AS_PERCENT = 100 / 3


@pytest.fixture
def earlier_dir(export):
    export_dir = Path(
        export(
            books=[(1, "T")],
            book_authors=[(1, 1, "Ana")],
            editions=[{"isbn": "A", "book_id": 1, "price": 30}, ("B", 1)],
            discounts=[(1, "B", 0)],
            sales=[
                {"id": n, "price": 5, "discount_id": d}
                for n, d in enumerate([1, 7, 1, 1, 1])
            ],
        )
    )
    write_table(
        export_dir / "product.parquet", "product", [(10, "A"), (11, "A"), (12, "B")]
    )
    sales = pq.read_table(export_dir / "sold_copies.parquet").drop_columns(
        ["invoiceid", "isbn"]
    )
    sales = sales.append_column("product_id", pa.array([10, 11, 12, None, 99]))
    pq.write_table(sales, export_dir / "sold_copies.parquet")
    discounts = pq.read_table(export_dir / "discounts.parquet").set_column(
        2, "discount", [[ONE_THIRD_AS_PERCENT]]
    )
    pq.write_table(discounts, export_dir / "discounts.parquet")
    return str(export_dir)


def test_skewed_sales_are_validated_and_priced_without_being_shuffled(spark):
    sales = spark.range(60_000, numPartitions=4).selectExpr(
        "element_at(array(0L, 1L, -1L, NULL), int(id % 4) + 1) AS product_id",
        "string(id % 2) AS isbn",
        "if(id % 2 = 0, 50L, NULL) AS discount_id",
    )
    base_df = spark.range(10_000)
    product = base_df.selectExpr("id", "string(id) AS edition_id")
    editions = base_df.selectExpr("string(id) AS isbn", "id + 10 AS price")
    discounts = base_df.selectExpr("id", "double(id) AS discount")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}), work_done(
        spark
    ) as metrics:
        resolved_df = resolve_copies(sales, product)
        accepted = collect_row_counts(
            filter_accepted(resolved_df), "product_id", "isbn"
        )
        rejected = collect_row_counts(
            filter_rejected(resolved_df), "product_id", "isbn", "reason"
        )
        due_prices = collect_row_counts(
            with_due_prices(sales, editions, discounts), "discount", "due_price"
        )
    assert accepted == {(0, "0"): 15_000, (1, "1"): 15_000, (None, None): 15_000}
    assert rejected == {(-1, None, "unknown_copy"): 15_000}
    assert due_prices == {(50, 5): 30_000, (None, 11): 30_000}
    assert metrics["shuffled"] < 60_000
