"""Recommend each buyer's top unowned books by authors they have already purchased.

The result is exact without joining any buyer to all the books of a prolific author. A book that is
guaranteed to rank below `top` unowned books by the same author cannot be recommended, so each
author's books are ranked once and read only to a depth of `top` plus the number the buyer owns.

Buyers are not joined to all the authors of an anthology either. Buyers who own the same anthologies
form a cohort (`club`), and books by those authors are ranked once per cohort and pruned likewise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.columns import aliased_exprs, set_fingerprint_sql
from shelfwork.operators.authorship import get_distinct_credits
from shelfwork.operators.baskets import get_purchased_books
from shelfwork.operators.joins import fan_out_join, skew_join
from shelfwork.operators.numbering import join_top_ranked, rank_within, top_k
from shelfwork.operators.outcomes import union_all
from shelfwork.scratch import materialize, materialize_if_needed, run_concurrently

# A book with more authors than this is an anthology.
ANTHOLOGY_THRESHOLD = 64


def suggest_for_buyers(
    sales: DataFrame,
    editions: DataFrame,
    book_authors: DataFrame,
    books: DataFrame,
    scores: DataFrame,
    top: int = 5,
    anthology: int = ANTHOLOGY_THRESHOLD,
) -> DataFrame:
    """Return each buyer's `top` books by `best_score`, `shared_authors`, then lowest `book_id`.

    The `anthology` threshold affects only the execution strategy, never the result.
    """
    credits, owned_books = run_concurrently(
        lambda: materialize(_flag_anthology_credits(book_authors, anthology)),
        lambda: materialize(get_purchased_books(sales, editions, "user_id")),
    )
    ranked_books, followed_authors = run_concurrently(
        lambda: materialize(_rank_books_by_author(credits, books, scores)),
        lambda: materialize(
            _get_followed_authors(owned_books, credits.filter("NOT in_anthology"), top)
        ),
    )
    anthologies = credits.filter("in_anthology").select("book_id", "author_name")
    if anthologies.isEmpty():
        candidates = _get_unowned_candidates(
            [join_top_ranked(followed_authors, ranked_books, ["author_name"])],
            owned_books,
            followed_authors,
        )
    else:
        candidates = _get_unowned_candidates_with_anthologies(
            anthologies, ranked_books, owned_books, followed_authors, top
        )
    top_books = top_k(candidates, ["user_id"], _ranking_order("shared_authors"), top)
    return skew_join(
        top_books, books.selectExpr("id AS book_id", "title"), "book_id"
    ).selectExpr("user_id", "pos", "book_id", "title", "best_score", "shared_authors")


def _ranking_order(*count_columns: str) -> list[Column]:
    return [
        F.desc_nulls_last("best_score"),
        *map(F.desc, count_columns),
        F.asc("book_id"),
    ]


def _flag_anthology_credits(book_authors: DataFrame, anthology: int) -> DataFrame:
    credits = materialize_if_needed(get_distinct_credits(book_authors))
    flags = credits.groupBy("book_id").agg(
        *aliased_exprs(in_anthology=f"count(*) > {int(anthology)}")
    )
    return skew_join(credits, flags, "book_id")


def _get_followed_authors(
    owned_books: DataFrame, credits: DataFrame, top: int
) -> DataFrame:
    """Return each buyer's purchased authors, with the rank limit (`depth`) for their books."""
    return (
        fan_out_join(owned_books, credits, "book_id")
        .groupBy("user_id", "author_name")
        .agg(*aliased_exprs(depth=f"count(*) + {int(top)}"))
    )


def _rank_books_by_author(
    credits: DataFrame, books: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return each author's books with their best possible `rank` for a buyer of that author.

    `lead` is the hash of a book's most prolific author. If a buyer matches only that author, the
    book's rank is determined by score and id. When matched through any other author, it may outrank
    books with the same score, except those with the same authors and a lower id. `lead` is null if
    a buyer could match one of the book's co-authors through an anthology.
    """
    best_scores = scores.groupBy("book_id").agg(*aliased_exprs(best_score="max(score)"))
    author_stats = credits.groupBy("author_name").agg(
        *aliased_exprs(written="count(*)", is_anthologised="max(in_anthology)")
    )
    lead_author_sql = "xxhash64(max_by(author_name, struct(written, author_name)))"
    book_attributes = (
        skew_join(credits, author_stats, "author_name")
        .groupBy("book_id")
        .agg(
            *aliased_exprs(
                lead=f"if(count(*) > 1 AND max(is_anthologised), NULL, {lead_author_sql})",
                team=set_fingerprint_sql("author_name"),
            )
        )
        .join(books.selectExpr("id AS book_id"), "book_id")
        .join(best_scores, "book_id", "left")
    )
    entries = skew_join(
        credits.select("book_id", "author_name"), book_attributes, "book_id"
    )
    entries = rank_within(entries, ["author_name"], _ranking_order(), "place")
    entries = rank_within(
        entries, ["author_name", "best_score"], ["book_id"], "in_score"
    )
    entries = rank_within(
        entries, ["author_name", "best_score", "team"], ["book_id"], "in_team"
    )
    return entries.selectExpr(
        "author_name",
        "book_id",
        "best_score",
        "lead",
        "xxhash64(author_name) <=> lead AS is_lead",
        "if(is_lead, place, place - in_score + in_team) AS rank",
    )


def _get_unowned_candidates(
    matches: list[DataFrame], owned_books: DataFrame, followed_authors: DataFrame
) -> DataFrame:
    """Return matched books the buyer does not own, counting followed authors in `shared_authors`."""
    candidates = (
        union_all([*matches, owned_books.selectExpr("*", "true AS is_owned")])
        .groupBy("user_id", "book_id")
        .agg(
            *aliased_exprs(
                owned="count(is_owned)",
                best_score="max(best_score)",
                lead="max(lead)",
                others="count_if(NOT is_lead)",
            )
        )
        .filter("owned = 0")
    )
    # Check the lead author separately, since the book may fall outside that author's rank limit.
    lead_lookup = followed_authors.selectExpr(
        "user_id", "xxhash64(author_name) AS lead", "1 AS follows_lead"
    )
    return candidates.join(lead_lookup, ["user_id", "lead"], "left").selectExpr(
        "user_id",
        "book_id",
        "best_score",
        "others + coalesce(follows_lead, 0) AS shared_authors",
    )


def _get_unowned_candidates_with_anthologies(
    anthologies: DataFrame,
    ranked_books: DataFrame,
    owned_books: DataFrame,
    followed_authors: DataFrame,
    top: int,
) -> DataFrame:
    """Like `_get_unowned_candidates`, but match and count anthology authors per buyer cohort."""
    owners = skew_join(owned_books, anthologies.select("book_id").distinct(), "book_id")
    rank_limits = owned_books.groupBy("user_id").agg(
        *aliased_exprs(depth=f"count(*) + {int(top)}")
    )
    members = owners.groupBy("user_id").agg(
        *aliased_exprs(club=set_fingerprint_sql("book_id"))
    )
    members = materialize(members.join(rank_limits, "user_id"))
    user_cohorts = members.drop("depth")
    representatives = user_cohorts.groupBy("club").agg(
        *aliased_exprs(user_id="min(user_id)")
    )
    cohort_authors = fan_out_join(
        skew_join(owners, representatives, "user_id"), anthologies, "book_id"
    )
    cohort_authors = materialize(
        cohort_authors.select("club", "author_name").distinct()
    )
    cohort_books = (
        fan_out_join(cohort_authors, ranked_books, "author_name")
        .groupBy("club", "book_id", "best_score")
        .agg(*aliased_exprs(through_club="count(*)"))
    )
    cohort_books = materialize(
        rank_within(cohort_books, ["club"], _ranking_order("through_club"), "rank")
    )

    followed_authors = skew_join(followed_authors, user_cohorts, "user_id", "left")
    followed_authors = materialize(
        skew_join(
            followed_authors, cohort_authors, ["club", "author_name"], "left_anti"
        )
    )
    matches = [
        join_top_ranked(followed_authors, ranked_books, ["author_name"]),
        join_top_ranked(members, cohort_books, ["club"]),
    ]
    candidates = materialize(
        _get_unowned_candidates(matches, owned_books, followed_authors)
    )
    candidates = skew_join(candidates, user_cohorts, "user_id", "left")
    author_counts = cohort_books.select("club", "book_id", "through_club")
    return skew_join(candidates, author_counts, ["club", "book_id"], "left").withColumn(
        "shared_authors", F.expr("shared_authors + coalesce(through_club, 0)")
    )
