"""Validation, matching and aggregation of reader scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.joins import fan_out_join, skew_join
from shelfwork.operators.outcomes import first_match_sql, if_accepted
from shelfwork.operators.reports import book_totals
from shelfwork.schemas import MIN_SCORE, MAX_SCORE

_INVALID_CONDITIONS = {
    "bad_score": f"score IS NULL OR score NOT BETWEEN {MIN_SCORE} AND {MAX_SCORE}"
}
_UNRESOLVED_CONDITIONS = {"no_book": "book_id IS NULL", "no_edition": "isbn IS NULL"}


def require_score(score: int) -> int:
    """Return `score` if it is an integer in the valid range; otherwise raise ValueError."""
    if not isinstance(score, int) or not MIN_SCORE <= score <= MAX_SCORE:
        raise ValueError(f"a score runs from {MIN_SCORE} to {MAX_SCORE}, not {score!r}")
    return score


def validate_scores(requests: DataFrame) -> DataFrame:
    """Add a `reason` column, set to `bad_score` where the score is null or out of range."""
    return requests.selectExpr(
        "*", f"{first_match_sql(**_INVALID_CONDITIONS)} AS reason"
    )


def resolve_titles(
    requests: DataFrame, books: DataFrame, editions: DataFrame
) -> DataFrame:
    """Add each title's lowest `book_id` and that book's lowest `isbn`, or a rejection `reason`.

    If that book has no edition the request fails, even when another book with the title has one.
    """
    first_editions = editions.groupBy("book_id").agg(*aliased_exprs(isbn="min(isbn)"))
    first_books = books.groupBy("title").agg(*aliased_exprs(book_id="min(id)"))
    title_lookup = first_books.join(first_editions, "book_id", "left")
    return skew_join(requests, title_lookup, "title", "left").selectExpr(
        *requests.columns,
        "book_id",
        "isbn",
        f"{first_match_sql(**_UNRESOLVED_CONDITIONS)} AS reason",
    )


def add_scores(
    requests: DataFrame, books: DataFrame, editions: DataFrame, scores: DataFrame
) -> DataFrame:
    """Convert each request to a score table record, with a `reason` if it is rejected."""
    reason_sql = first_match_sql(
        seen="is_seen", **_INVALID_CONDITIONS, **_UNRESOLVED_CONDITIONS
    )
    flagged = requests.join(scores.selectExpr("seq", "true AS is_seen"), "seq", "left")
    return (
        resolve_titles(flagged, books, editions)
        .withColumn("reason", F.expr(reason_sql))
        .selectExpr(
            "seq",
            if_accepted("isbn"),
            "title",
            "score",
            if_accepted("book_id"),
            "reason",
        )
    )


def books_with_score(scores: DataFrame, score: int) -> DataFrame:
    """Return the `seq` and `book_id` of every record with the given score."""
    return scores.filter(f"score = {require_score(score)}").select("seq", "book_id")


def score_match(scores: DataFrame, title: str) -> DataFrame:
    """Match each record of `title` to every record with the same score, including itself."""
    seeds = scores.filter(F.col("title") == title).selectExpr(
        "seq AS seed_seq", "score"
    )
    return join_on_score(scores, seeds)


def join_on_score(
    scores: DataFrame, seeds: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join each `seed_seq` to every record with its `score`, keeping any `extra_columns`."""
    columns = ["seq", "title", "score", *extra_columns]
    return fan_out_join(scores.select(*columns), seeds, "score").selectExpr(
        "seed_seq", *columns
    )


def with_prior_score_stats(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Add the count, mean score and latest score of the `records` for each request's title."""
    title_stats = records.groupBy("title").agg(
        *aliased_exprs(
            records="count(*)",
            mean_score="avg(score)",
            latest_score="max_by(score, seq)",
        )
    )
    return skew_join(requests, title_stats, "title", "left").selectExpr(
        *requests.columns,
        "coalesce(records, 0) AS records",
        "mean_score",
        "latest_score",
    )


def score_match_counts(scores: DataFrame) -> DataFrame:
    """Compute the size of `score_match` for every title without generating the matching pairs."""
    per_title = scores.groupBy("title", "score").agg(*aliased_exprs(own="count(*)"))
    per_score = scores.groupBy("score").agg(*aliased_exprs(everyone="count(*)"))
    return (
        skew_join(per_title, per_score, "score")
        .groupBy("title")
        .agg(
            *aliased_exprs(
                seeds="sum(own)",
                distinct_scores="count(*)",
                matches="sum(own * everyone)",
                matched_records="sum(everyone)",
            )
        )
    )


def book_score_summary(
    scores: DataFrame, editions: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return each book's score count, mean, exact median and latest score, plus copies and revenue.

    The median is computed from a histogram with one row per book and score value, regardless of
    how often the book is scored.
    """
    histogram = (
        scores.groupBy("book_id", "score")
        .agg(*aliased_exprs(n="count(*)", last_seq="max(seq)"))
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY book_id ORDER BY score) AS so_far",
            "sum(n) OVER (PARTITION BY book_id) AS total",
        )
    )
    lower_median = "min(score) FILTER (WHERE 2 * so_far >= total)"
    upper_median = "min(score) FILTER (WHERE 2 * so_far > total)"
    return (
        histogram.groupBy("book_id")
        .agg(
            *aliased_exprs(
                records="sum(n)",
                mean_score="sum(score * n) / sum(n)",
                median_score=f"(CAST({lower_median} AS double) + {upper_median}) / 2",
                latest_score="max_by(score, last_seq)",
            )
        )
        .join(book_totals(editions, sales).drop("discounted"), "book_id", "left")
        .fillna(0, ["copies"])
    )
