"""Book recommendations based on shared authors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.joins import HotKeys, fan_out_join, skew_join
from shelfwork.operators.numbering import rank_within, with_exclusive_running_total
from shelfwork.operators.scores import books_with_score
from shelfwork.scratch import discarding_steps


def same_author_books(
    seeds: DataFrame, book_authors: DataFrame, books: DataFrame
) -> DataFrame:
    """Join each seed row to every distinct (`name`, `title`) by the authors of its `book_id`."""
    authors, titles = _authors_and_titles(seeds, book_authors, books)
    suggestions = fan_out_join(fan_out_join(seeds, authors, "book_id"), titles, "name")
    return suggestions.selectExpr(*seeds.drop("book_id").columns, "name", "title")


def suggest(
    scores: DataFrame, book_authors: DataFrame, books: DataFrame, score: int
) -> DataFrame:
    """Suggest same-author titles for each record with `score`, sorted by `seed_seq` and `pos`.

    A title's position is its rank among its author's titles, offset by the title count of the
    seed's preceding authors. Both are computed before the fan-out joins.
    """
    seeds = books_with_score(scores, score).withColumnRenamed("seq", "seed_seq")
    authors, titles = _authors_and_titles(seeds, book_authors, books)
    with discarding_steps() as keep_result:
        titles = keep_result(rank_within(titles, ["name"], ["title"], "place"))
    authors = skew_join(
        authors, titles.groupBy("name").agg(*aliased_exprs(titles="count(*)")), "name"
    )
    authors = with_exclusive_running_total(
        authors, ["book_id"], ["name"], "titles", "earlier"
    )
    return (
        fan_out_join(fan_out_join(authors, seeds, "book_id"), titles, "name")
        .selectExpr("seed_seq", "CAST(earlier + place AS int) AS pos", "name", "title")
        .orderBy("seed_seq", "pos")
    )


def _authors_and_titles(
    seeds: DataFrame, book_authors: DataFrame, books: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the seed books' authors as (`book_id`, `name`) and their titles as (`name`, `title`)."""
    credits = book_authors.selectExpr("book_id", "author_name AS name").filter(
        "name IS NOT NULL"
    )
    authors = skew_join(
        credits, seeds.select("book_id").distinct(), "book_id", "left_semi"
    )
    authored_books = skew_join(
        credits, authors.select("name").distinct(), "name", "left_semi"
    )
    titles = books.selectExpr("id AS book_id", "title")
    titles = skew_join(
        authored_books, titles, "book_id", hot=HotKeys(credits, "book_id")
    )
    return authors.distinct(), titles.select("name", "title").distinct()
