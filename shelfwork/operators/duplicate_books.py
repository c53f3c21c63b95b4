"""Deduplicate books and remap foreign keys to the canonical record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.columns import aliased_exprs, set_fingerprint_sql
from shelfwork.operators.joins import skew_join
from shelfwork.scratch import materialize_if_needed


def find_duplicate_books(books: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each `book_id` that has the same title and set of authors as another book.

    `kept_id` is the group's lowest id and `earliest` its earliest publication date. Books without
    authors never match. Author sets are compared by fingerprint to avoid collecting them.
    """
    author_fingerprints = (
        credits.select("book_id", "author_name")
        .dropna()
        .distinct()
        .groupBy("book_id")
        .agg(*aliased_exprs(authors=set_fingerprint_sql("author_name")))
    )
    candidates = materialize_if_needed(
        books.withColumnRenamed("id", "book_id").join(author_fingerprints, "book_id")
    )
    duplicate_groups = (
        candidates.groupBy("title", "authors")
        .agg(
            *aliased_exprs(
                kept_id="min(book_id)",
                earliest="min(publication_date)",
                books="count(*)",
            )
        )
        .filter("books > 1")
    )
    duplicates = skew_join(candidates, duplicate_groups, ["title", "authors"])
    return duplicates.select("book_id", "kept_id", "earliest")


def deduplicate_books(books: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Drop duplicate books, giving each canonical record its group's earliest publication date."""
    return (
        books.join(duplicates.withColumnRenamed("book_id", "id"), "id", "left")
        .filter("kept_id IS NULL OR kept_id = id")
        .withColumn("publication_date", F.coalesce("earliest", "publication_date"))
        .select(*books.columns)
    )


def remap_book_ids(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Replace each `book_id` with its canonical id. Null and unknown ids are left unchanged."""
    id_mapping = duplicates.filter("book_id != kept_id").select("book_id", "kept_id")
    joined = skew_join(df, id_mapping, "book_id", "left")
    return joined.withColumn("book_id", F.coalesce("kept_id", "book_id")).select(
        *df.columns
    )
