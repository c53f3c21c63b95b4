"""Tests that repair jobs are atomic across tables, lossless and idempotent."""

from __future__ import annotations

from datetime import date

import pytest

from shelfwork.plans.loading.load import check_constraints, generate_store
from shelfwork.plans.loading.repairs import enforce_constraints, merge_duplicate_books
from shelfwork.plans.scoring.scores import BY_SCORE, add_scores_clustered
from shelfwork.sources.store import Store
from shelfwork.sources.warehouse import Warehouse
from tests.support import assert_rows, failing_commits, collect_row_counts


@pytest.fixture
def broken_dir(export):
    return export(
        books=[(1, "t" * 513), (2, "t" * 512)],
        book_authors=[(1, 1, "Ana"), (2, 2, None), (3, 2, "Ana"), (4, 9, "Ana")],
        editions=[("A", 1), ("B", 2), ("C", None)],
        discounts=[(1, "A", 10), (2, None, 10)],
        sales=[
            (1, 1, None, "B", 5, 2, 0),
            (2, 2, None, "B", 5, 1),
            (3, 3, 7, "A"),
            (4, 9, None, "C", 5, None, 3),
        ],
    )


@pytest.fixture
def doubled_dir(export):
    book_author_pairs = [
        (1, "Ana"),
        (1, "Bo"),
        (2, "Bo"),
        (2, "Ana"),
        (2, "Ana"),
        (2, None),
        (3, "Ana"),
    ]
    return export(
        books=[(1, "T"), (2, "T", "2001-02-03"), (3, "T"), (4, "T"), (5, "T")],
        book_authors=[(n, *pair) for n, pair in enumerate(book_author_pairs)],
        editions=[("A", 1), ("B", 2), ("C", None), ("D", 9)],
        scores=[(1, "B", "T", 50, 2), (2, "D", "U", 60, 9)],
    )


def test_enforce_constraints_cascades_to_dependent_rows_and_is_idempotent(
    spark, broken_dir, out_dir
):
    assert_rows(
        enforce_constraints(spark, broken_dir, out_dir),
        [
            ("books", "1", "too_long"),
            ("book_authors", "1", "dependent"),
            ("book_authors", "2", "missing"),
            ("book_authors", "4", "dangling"),
            ("editions", "A", "dependent"),
            ("discounts", "1", "dependent"),
            ("sold_copies", "2", "dependent"),
            ("sold_copies", "3", "dangling"),
            ("sold_copies", "4", "dangling"),
        ],
    )
    assert check_constraints(spark, out_dir).filter("violations > 0").isEmpty()
    assert enforce_constraints(spark, broken_dir, out_dir).isEmpty()
    store = Store(spark, out_dir)
    rejected_df = store.table("rejected_stored_sales").drop("reason")
    assert collect_row_counts(store.sales) + collect_row_counts(
        rejected_df
    ) == collect_row_counts(Store(spark, broken_dir).sales)
    assert (store.mark("sales.id"), store.mark("sales.invoiceid")) == (4, 9)


def test_merge_duplicate_books_remaps_foreign_keys_and_preserves_scores_layout(
    spark, doubled_dir, tmp_path, out_dir
):
    clustered_dir = str(tmp_path / "clustered")
    add_scores_clustered(spark, doubled_dir, clustered_dir)
    for original_ids in ([1, 2], [1]):
        merged_df = merge_duplicate_books(spark, clustered_dir, out_dir)
        unmerged_rows = [(book, book, None, 0, 0) for book in (3, 4, 5)]
        assert_rows(
            merged_df,
            [
                *((book, 1, date(2001, 2, 3), 2, 1) for book in original_ids),
                *unmerged_rows,
            ],
        )
        store = Store(spark, out_dir)
        assert collect_row_counts(store.editions, "book_id") == {
            (1,): 2,
            (None,): 1,
            (9,): 1,
        }
        assert collect_row_counts(store.book_authors, "book_id") == {(1,): 6, (3,): 1}
        assert_rows(store.scores.select("seq", "book_id"), [(1, 1), (2, 9)])
        assert store.layout("scores") == BY_SCORE


def test_repairs_preserve_schema_of_store_with_author_ids(spark, out_dir):
    generate_store(spark, out_dir, size=30, seed=1, today=date(2017, 10, 31))
    store = Store(spark, out_dir, out_dir)
    min_author_id = store.table("authors").selectExpr("min(id)").first()[0]
    with store.change() as transaction:
        transaction.replace(
            "books", store.books.selectExpr("id", "'T' AS title", "publication_date")
        )
        relations_df = store.books.selectExpr(
            "id", "id AS book_id", f"{min_author_id}L AS author_id"
        )
        transaction.replace("relations", relations_df)
    merge_duplicate_books(spark, out_dir, out_dir)
    assert enforce_constraints(spark, out_dir, out_dir).isEmpty()
    store.refresh()
    assert store.has_author_ids
    assert store.books.count() == 1


@pytest.mark.parametrize("repair", [enforce_constraints, merge_duplicate_books])
def test_failed_repair_leaves_all_tables_unchanged(spark, doubled_dir, out_dir, repair):
    with failing_commits(), pytest.raises(OSError, match="stopped"):
        repair(spark, doubled_dir, out_dir)
    assert Warehouse(spark, out_dir).tables() == []
