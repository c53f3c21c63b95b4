"""Book recommendations based on scores and shared authorship."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwork.operators import buyer_suggestions, suggestions
from shelfwork.operators.authorship import personalized_pagerank
from shelfwork.operators.lookups import lookup
from shelfwork.operators.scores import books_with_score, require_score
from shelfwork.plans.scoring.scores import BY_SCORE
from shelfwork.schemas import MAX_SCORE
from shelfwork.sources.store import Store


def suggest(spark: SparkSession, data_dir: str, score: int = MAX_SCORE) -> DataFrame:
    """For each record with the given score, return all titles by its book's authors, in order."""
    store = Store(spark, data_dir)
    return suggestions.suggest(store.scores, store.book_authors, store.books, score)


def suggest_clustered(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scores: Sequence[int] = (31, 70),
) -> DataFrame:
    """Return suggestions for the given scores, using partition pruning on the score table.

    The table is first rewritten if it is not already partitioned by score.
    """
    seed_scores = [require_score(score) for score in scores]
    store = Store(spark, data_dir, out_dir)
    if store.warehouse.layout("scores") != BY_SCORE:
        with store.change() as change:
            change.adopt("scores", BY_SCORE)
    records = store.warehouse.lookup("scores", seed_scores)
    seeds = records.selectExpr("score", "seq AS seed_seq", "book_id")
    return suggestions.same_author_books(seeds, store.book_authors, store.books)


def same_author_books(
    spark: SparkSession, data_dir: str, book_ids: Sequence[int] = ()
) -> DataFrame:
    """Return all titles by the authors of each book in `book_ids` (every book by default)."""
    store = Store(spark, data_dir)
    books = lookup(store.books, "id", book_ids, []) if book_ids else store.books
    seeds = books.selectExpr("id AS seed_id", "id AS book_id")
    return suggestions.same_author_books(seeds, store.book_authors, store.books)


def suggest_for_buyers(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """For each buyer, return the top-scored unpurchased books by authors they have bought."""
    store = Store(spark, data_dir)
    return buyer_suggestions.suggest_for_buyers(
        store.sales, store.editions, store.book_authors, store.books, store.scores, top
    )


def suggest_by_walk(
    spark: SparkSession,
    data_dir: str,
    score: int = MAX_SCORE,
    steps: int = 10,
    restart: float = 0.15,
) -> DataFrame:
    """Run personalized PageRank on the authorship graph, seeded by books with the given score."""
    store = Store(spark, data_dir)
    seeds = books_with_score(store.scores, score)
    return personalized_pagerank(seeds, store.books, store.book_authors, steps, restart)
