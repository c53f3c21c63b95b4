"""Repair jobs for the live store. Each commits its tables atomically and is safe to rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators import constraints
from shelfwork.operators.duplicate_books import (
    find_duplicate_books,
    deduplicate_books,
    remap_book_ids,
)
from shelfwork.operators.joins import skew_join
from shelfwork.operators.outcomes import filter_accepted, union_all
from shelfwork.scratch import discarding_steps
from shelfwork.sources.store import EXPORT_NAMES, Store


def enforce_constraints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every row that violates a declared constraint, cascading to dependent rows.

    Full rows are appended to `rejected_stored_<table>`. Returns `table_name`, `row_key` and
    `reason` for this run's rejected rows. Duplicate keys are left for `check_constraints` to report.
    """
    store = Store(spark, data_dir, out_dir)
    rules = (
        constraints.LOADED_RULES if store.has_author_ids else constraints.STORE_RULES
    )
    accepted_futures, quarantined_futures = {}, {}
    with discarding_steps(), store.change() as transaction:
        for table in constraints.sort_tables_topologically(rules):
            broken_references = {
                column: constraints.find_broken_references(
                    store.table(table).select(column),
                    accepted_futures[parent].result().select(rules[parent].primary_key),
                    quarantined_futures[parent]
                    .result()
                    .select(rules[parent].primary_key),
                )
                for column, parent in rules[table].foreign_keys.items()
            }
            validated_rows = constraints.validate_rows(
                store.table(table), rules[table], broken_references
            )
            accepted_futures[table] = transaction.rewrite(
                table, filter_accepted(validated_rows)
            )
            quarantined_futures[table] = transaction.quarantine(
                f"stored_{table}", validated_rows
            )
    return union_all(
        future.result().selectExpr(
            f"'{EXPORT_NAMES.get(table, table)}' AS table_name",
            f"string({rules[table].primary_key}) AS row_key",
            "reason",
        )
        for table, future in quarantined_futures.items()
    )


def merge_duplicate_books(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate books by title and authors, keeping the book with the lowest id.

    The surviving book inherits the group's editions, credits, scores and earliest publication date.
    Returns each original `book_id`, its `kept_id`, and that book's date, edition and score counts.
    """
    store = Store(spark, data_dir, out_dir)
    books = store.books
    child_tables = ["editions", "scores"]
    child_tables += ["relations"] if store.is_committed("relations") else []
    child_tables += [] if store.has_author_ids else ["book_authors"]
    with discarding_steps() as materialize_result, store.change() as transaction:
        duplicates = materialize_result(find_duplicate_books(books, store.book_authors))
        transaction.rewrite("books", deduplicate_books(books, duplicates))
        for table in child_tables:
            transaction.rewrite(table, remap_book_ids(store.table(table), duplicates))

    summary_inputs = [
        store.books.selectExpr("id AS kept_id", "publication_date"),
        store.editions.selectExpr("book_id AS kept_id", "true AS is_edition"),
        store.scores.selectExpr("book_id AS kept_id", "true AS is_score"),
    ]
    agg_exprs = aliased_exprs(
        publication_date="min(publication_date)",
        num_editions="count(is_edition)",
        num_scores="count(is_score)",
    )
    id_mapping = books.selectExpr("id AS book_id").join(duplicates, "book_id", "left")
    id_mapping = id_mapping.selectExpr(
        "book_id", "coalesce(kept_id, book_id) AS kept_id"
    )
    merged = skew_join(
        id_mapping,
        union_all(summary_inputs).groupBy("kept_id").agg(*agg_exprs),
        "kept_id",
    )
    return merged.select(
        "book_id", "kept_id", "publication_date", "num_editions", "num_scores"
    )
