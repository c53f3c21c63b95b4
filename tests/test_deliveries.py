"""Tests that applying a delivery in one transaction matches merging its four files in sequence."""

from __future__ import annotations

import pytest

from shelfwork.plans.loading import merges
from shelfwork.plans.loading.deliveries import apply_delivery
from shelfwork.plans.trading.closing import refresh_expenses
from shelfwork.plans.trading.feed import append_sales_feed
from shelfwork.sources.feed import feed_lines
from shelfwork.sources.store import Store
from shelfwork.sources.warehouse import Warehouse
from tests.support import assert_rows, failing_commits, collect_row_counts

RAW_DELIVERY = {
    "books_raw": [
        "Inés\tÑu\tEspiral\t9\tCasa\t2001-01-01\tES\tNEW ",
        "Inés\tSin precio\tEspiral\t9\tCasa\t2001-01-01\tES\tUNLISTED",
        "Inés\tSin fecha\tEspiral\t9\tCasa\t\tES\tUNDATED",
        "too\tshort",
    ],
    "prices_raw": ["NEW\t8", "OLD\t20,00", "UNDATED\t1"],
    "users_raw": ["2\tbo\tBo\t\t\t"],
    "sales_raw": ["7\t2\tNEW\t2018-1-1", "7\t1\tOLD\t2018-1-1", "8\t3\tOLD\t2018-1-1"],
}


def test_delivery_matches_running_individual_jobs_in_sequence(
    spark, awkward_dir, tmp_path
):
    combined_dir, sequential_dir, feed_dir = (str(tmp_path / name) for name in "abc")
    apply_delivery(spark, awkward_dir, combined_dir)
    for job in (merges.merge_catalog, merges.merge_price_list, merges.merge_users):
        job(spark, awkward_dir, sequential_dir)
    feed_lines(Store(spark, awkward_dir).sales_raw).write.text(feed_dir)
    append_sales_feed(spark, awkward_dir, feed_dir, sequential_dir)
    refresh_expenses(spark, awkward_dir, sequential_dir)

    actual = Warehouse(spark, combined_dir)
    expected = Warehouse(spark, sequential_dir)
    assert actual.version == 1
    for table in set(expected.tables()) - {"feed_log", "read_feed_files"}:
        assert collect_row_counts(actual.read(table)) == collect_row_counts(
            expected.read(table)
        ), table


def test_delivery_is_atomic_and_idempotent(spark, export, tmp_path, out_dir):
    data_dir = export(
        editions=[{"isbn": "OLD", "price": 10}, {"isbn": "IDLE"}],
        discounts=[(1, "OLD", 25)],
        users=[(1, "Ana", "ana")],
        sales=[(5, 1, 1, "OLD", 10)],
    )
    for table, lines in RAW_DELIVERY.items():
        (tmp_path / f"{table}.tsv").write_text("\n".join(lines), encoding="latin-1")
    with failing_commits(), pytest.raises(OSError, match="stopped"):
        apply_delivery(spark, data_dir, out_dir, str(tmp_path))
    assert Warehouse(spark, out_dir).tables() == []

    for _ in range(2):
        assert_rows(
            apply_delivery(spark, data_dir, out_dir, str(tmp_path)),
            [
                ("NEW", 8, "inserted", 1, 8),
                ("OLD", 20, "updated", 1, 15),
                ("IDLE", None, "kept", 0, None),
            ],
        )
    store = Store(spark, out_dir)
    assert_rows(store.sales.select("id", "price"), [(5, 10), (6, 15), (7, 8)])
    assert_rows(store.users.select("id", "expenses"), [(1, 25), (2, 8)])
    assert_rows(store.book_authors, [(1, 1, "Inés")])
    rejection_reasons = {
        "books_raw": ["unlisted", "no_title_or_date"],
        "books_raw_lines": ["field_count"],
        "prices_raw": ["unknown_isbn"],
        "feed_lines": ["unknown_user"],
    }
    for table, expected in rejection_reasons.items():
        assert_rows(store.table(f"rejected_{table}").select("reason"), zip(expected))
