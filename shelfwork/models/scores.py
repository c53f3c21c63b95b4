"""Score prediction from a book's own scores and those of its authors' other books.

Scores follow a random effects model: global mean + author effect + book effect + noise. The three
variance components are estimated from the data and determine how a book's own scores are weighted
against those of its authors' other books.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.authorship import get_distinct_credits
from shelfwork.operators.joins import skew_join
from shelfwork.schemas import MIN_SCORE, MAX_SCORE
from shelfwork.scratch import materialize

_MIN_VARIANCE = 1.0


def predict_scores(
    train_df: DataFrame, book_authors: DataFrame, predict_df: DataFrame
) -> DataFrame:
    """Fit on `train_df` and add a `predicted_score` for each `book_id` in `predict_df`."""
    moments = aliased_exprs(n="count(*)", mean="avg(score)", spread="var_samp(score)")
    book_stats = materialize(train_df.groupBy("book_id").agg(*moments))
    global_mean, noise_var, between_book_var = book_stats.selectExpr(
        f"coalesce(avg(mean), {(MIN_SCORE + MAX_SCORE) / 2}D)",
        "coalesce(avg(spread), 0)",
        "coalesce(var_pop(mean) - coalesce(avg(spread), 0) * avg(1 / n), 0)",
    ).first()
    book_stats = book_stats.selectExpr("book_id", "n", f"mean - {global_mean}D AS lead")

    credits = materialize(
        skew_join(get_distinct_credits(book_authors), book_stats, "book_id", "left")
    )
    author_var = max(_covariance_within_authors(credits), _MIN_VARIANCE)
    book_var = max(between_book_var - author_var, _MIN_VARIANCE)
    precision = f"coalesce(1 / ({book_var}D + {noise_var}D / n), 0)"

    credits = credits.selectExpr(
        "book_id",
        "author_name",
        f"{precision} AS trust",
        f"coalesce({precision} * lead, 0) AS evidence",
    )
    author_totals = credits.groupBy("author_name").agg(
        *aliased_exprs(all_trust="sum(trust)", all_evidence="sum(evidence)")
    )
    leave_one_out_effect = (
        f"(all_evidence - evidence) / (all_trust - trust + 1 / {author_var}D)"
    )
    effects = (
        skew_join(credits, author_totals, "author_name")
        .groupBy("book_id")
        .agg(*aliased_exprs(expected=f"avg({leave_one_out_effect})"))
        .join(book_stats, "book_id", "full")
        .fillna(0.0, ["expected", "lead"])
        .selectExpr(
            "book_id",
            f"expected + (lead - expected) * {book_var}D * {precision} AS effect",
        )
    )
    prediction = f"least(greatest({global_mean}D + coalesce(effect, 0), {MIN_SCORE}), {MAX_SCORE})"
    return skew_join(predict_df, effects, "book_id", "left").selectExpr(
        *predict_df.columns, f"round({prediction}, 4) AS predicted_score"
    )


def _covariance_within_authors(credits: DataFrame) -> float:
    """Estimate the score covariance between books by the same author.

    Uses per-author sums to avoid enumerating pairs of books.
    """
    return (
        credits.groupBy("author_name")
        .agg(
            *aliased_exprs(
                books="count(lead)", total="sum(lead)", squares="sum(lead * lead)"
            )
        )
        .filter("books > 1")
        .selectExpr(
            "coalesce(sum((total * total - squares) / (books - 1)) / sum(books), 0)"
        )
        .first()[0]
    )
