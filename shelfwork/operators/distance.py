"""Shortest-path distances from a title to other books through shared authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.joins import HotKeys, skew_join
from shelfwork.operators.outcomes import union_all
from shelfwork.operators.paths import SOURCE, distances_from_source
from shelfwork.scratch import discarding_steps, materialize, run_concurrently


def authorship_distance(
    books: DataFrame, book_authors: DataFrame, title: str
) -> DataFrame:
    """Return each book reachable from `title`, with its `hops` and lowest-id predecessor.

    Books and authors form a bipartite graph, in which the books with that title are the source.
    A predecessor is a neighbouring book one hop closer to the source.
    """
    source_books = books.filter(F.col("title") == title).selectExpr(
        "id AS book_id", "0 AS hops"
    )
    with discarding_steps() as keep_result:
        edges = materialize(_build_credit_edges(books, book_authors, title))
        hops = distances_from_source(edges).selectExpr(
            "node AS a", "int(distance / 2) AS hops"
        )
        reachable = keep_result(
            skew_join(edges, hops, "a").select("book_id", "b", "hops")
        )
    nearest_by_author = reachable.groupBy("b").agg(
        *aliased_exprs(nearest="min(struct(hops, book_id))")
    )
    connected_books = (
        skew_join(
            reachable.filter("hops > 0"),
            nearest_by_author,
            "b",
            hot=HotKeys(reachable, "b"),
        )
        .groupBy("book_id", "hops")
        .agg(*aliased_exprs(via_book_id="min(nearest).book_id"))
    )
    return union_all([source_books, connected_books])


def _build_credit_edges(
    books: DataFrame, book_authors: DataFrame, title: str
) -> DataFrame:
    """Build an edge from book node `a` to author node `b` for each credit that can link two books.

    Books matching `title` get node id `SOURCE`. Other books get higher ids, and authors lower ones.
    """
    id_offset = F.monotonically_increasing_id() + 1
    book_node_id = F.when(F.col("title") == title, SOURCE).otherwise(SOURCE + id_offset)
    credits = book_authors.select("book_id", "author_name").dropna()
    authors = credits.groupBy("author_name").agg(
        *aliased_exprs(links="min(book_id) < max(book_id)")
    )
    book_nodes, author_nodes = run_concurrently(
        lambda: materialize(
            books.select(F.col("id").alias("book_id"), book_node_id.alias("a"))
        ),
        lambda: materialize(
            authors.filter("links").withColumn("b", SOURCE - id_offset)
        ),
    )
    book_credits = skew_join(credits, book_nodes, "book_id")
    edges = skew_join(
        book_credits, author_nodes, "author_name", hot=HotKeys(credits, "author_name")
    )
    return edges.select("book_id", "a", "b")
