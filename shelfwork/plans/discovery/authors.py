"""Jobs that find related authors and books by name similarity or through the authorship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.functions.spelling import SpellingRules
from shelfwork.operators import author_names, authorship, distance
from shelfwork.operators.cleaning import clean_catalog
from shelfwork.plans.reports.questions import TITLE
from shelfwork.sources.store import Store


def author_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose spelling rules for names that differ only in case, accents, punctuation or order."""
    uncorrected_catalog = clean_catalog(
        Store(spark, data_dir).books_raw, SpellingRules()
    )
    return author_names.author_spelling_groups(uncorrected_catalog)


def similar_author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings that the rules miss: all name pairs within edit distance 2."""
    return author_names.similar_author_names(
        clean_catalog(Store(spark, data_dir).books_raw)
    )


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authors into connected components of the co-authorship graph."""
    return authorship.coauthor_groups(Store(spark, data_dir).book_authors)


def catalog_work_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the catalog's ISBNs into works to identify the duplicate books that a load creates."""
    return authorship.catalog_work_groups(
        clean_catalog(Store(spark, data_dir).books_raw)
    )


def authorship_distance(
    spark: SparkSession, data_dir: str, title: str = TITLE
) -> DataFrame:
    """Compute each book's distance from `title`, in hops through shared authors."""
    store = Store(spark, data_dir)
    return distance.authorship_distance(store.books, store.book_authors, title)
