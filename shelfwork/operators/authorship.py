"""Operations on the bipartite graph of books and authors.

Every traversal goes from books to authors and back. Books by the same author are never joined
pairwise, so each step is linear in the number of credits (book-author edges).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.columns import aliased_exprs
from shelfwork.functions.names import ascii_lower
from shelfwork.operators.components import group_connected_nodes
from shelfwork.operators.joins import HotKeys, skew_join
from shelfwork.scratch import materialize, materialize_if_needed

_CHECKPOINT_INTERVAL = 5


def get_distinct_credits(
    book_authors: DataFrame, books: DataFrame | None = None
) -> DataFrame:
    """Return distinct `book_id` and non-null `author_name` pairs, limited to `books` if given."""
    credits = book_authors.select("book_id", "author_name").filter(
        "author_name IS NOT NULL"
    )
    if books is not None:
        credits = skew_join(
            credits, books.selectExpr("id AS book_id"), "book_id", "left_semi"
        )
    return credits.distinct()


def coauthor_groups(book_authors: DataFrame) -> DataFrame:
    """Return each author with the minimum name and the size of their co-authorship component."""
    components = group_connected_nodes(
        get_distinct_credits(book_authors), "author_name", ["book_id"]
    )
    return components.selectExpr(
        "author_name", "leader AS group_name", "size AS group_size"
    )


def catalog_work_groups(catalog: DataFrame) -> DataFrame:
    """Return each ISBN with its work's minimum ISBN and ISBN count.

    A work is a connected component of ISBNs linked by rows with the same title and author,
    ignoring ASCII case and leading or trailing spaces.
    """
    normalized = catalog.filter("isbn IS NOT NULL").select(
        "isbn",
        ascii_lower(F.trim("book_name")).alias("title"),
        ascii_lower(F.trim("author_name")).alias("author"),
    )
    components = group_connected_nodes(
        normalized.distinct(), "isbn", ["title", "author"]
    )
    return components.selectExpr("isbn", "leader AS work_isbn", "size AS work_size")


def personalized_pagerank(
    seeds: DataFrame,
    books: DataFrame,
    book_authors: DataFrame,
    steps: int,
    restart: float,
) -> DataFrame:
    """Compute each book's personalized PageRank `weight` after `steps` iterations.

    The random walk restarts at the seeds with probability `restart`. A book's base weight is its
    share of the rows in `seeds`. In each iteration, books split their weight among their authors,
    and authors among their books.
    """
    if steps < 0 or not 0 <= restart <= 1:
        raise ValueError(
            "steps must not be negative, and restart must lie between 0 and 1"
        )
    seed_counts = seeds.groupBy("book_id").agg(*aliased_exprs(n="count(*)"))
    books_with_counts = books.selectExpr("id AS book_id").join(
        seed_counts, "book_id", "left"
    )
    total_seeds = books_with_counts.selectExpr("sum(n)").first()[0] or 1
    base_weights = books_with_counts.selectExpr(
        "book_id", f"coalesce(n, 0) / {total_seeds} AS base"
    )

    credits = materialize_if_needed(get_distinct_credits(book_authors, books))
    book_stats = (
        credits.groupBy("book_id")
        .agg(*aliased_exprs(authors="count(*)"))
        .join(base_weights, "book_id")
    )
    author_stats = credits.groupBy("author_name").agg(
        *aliased_exprs(written="count(*)")
    )
    edges = skew_join(credits, author_stats, "author_name")
    edges = materialize(
        skew_join(edges, book_stats, "book_id", hot=HotKeys(credits, "book_id"))
    )

    hot_authors = HotKeys(edges, "author_name")
    hot_books = HotKeys(edges, "book_id")
    book_weights = edges.groupBy("book_id").agg(*aliased_exprs(weight="max(base)"))
    for step in range(1, steps + 1):
        author_weights = (
            skew_join(edges, book_weights, "book_id", hot=hot_books)
            .groupBy("author_name")
            .agg(*aliased_exprs(held="sum(weight / authors)"))
        )
        weight_sql = f"{restart}D * max(base) + {1 - restart}D * sum(held / written)"
        book_weights = (
            skew_join(edges, author_weights, "author_name", hot=hot_authors)
            .groupBy("book_id")
            .agg(*aliased_exprs(weight=weight_sql))
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            book_weights = materialize(book_weights)
    # Books without authors (dangling nodes) act as self-loops, so they keep their base weight.
    return base_weights.join(book_weights, "book_id", "left").selectExpr(
        "book_id", "coalesce(weight, base) AS weight"
    )
