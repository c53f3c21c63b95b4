"""Prediction jobs designed so that their accuracy can be evaluated on held-out data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.money import cast_decimals_to_double
from shelfwork.functions.spelling import SpellingRules
from shelfwork.models import demand, identities, prices, scores, tastes
from shelfwork.operators.cleaning import clean_catalog
from shelfwork.scratch import materialize
from shelfwork.sources.store import Store


def predict_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for every unpriced edition (`missing`) and for held-out ones (`test`).

    Priced editions whose ISBN ends in 0 or 5 are held out.
    """
    editions = Store(spark, data_dir).editions
    is_target = "price IS NULL OR right(isbn, 1) IN ('0', '5')"
    training = editions.filter(f"NOT ({is_target})")
    targets = editions.filter(is_target)
    predictions = prices.predict_prices(training, targets)
    return cast_decimals_to_double(
        predictions.selectExpr(
            "isbn",
            "if(price IS NULL, 'missing', 'test') AS subset",
            "price",
            "predicted_price",
        )
    )


def predict_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every fifth score record from the rest, returning predicted and actual scores."""
    store = Store(spark, data_dir)
    records = store.scores.select("seq", "book_id", "score")
    training = records.filter("seq % 5 != 0")
    held_out = records.filter("seq % 5 = 0")
    return scores.predict_scores(training, store.book_authors, held_out)


def recommend_from_purchases(
    spark: SparkSession, data_dir: str, before: date = date(2017, 7, 1), top: int = 10
) -> DataFrame:
    """Recommend books each reader has not bought, based on purchases before a cutoff date."""
    store = Store(spark, data_dir)
    training = store.sales.filter(F.col("sale_date") < before)
    return tastes.recommend_from_purchases(training, store.editions, top)


def forecast_daily_copies(
    spark: SparkSession,
    data_dir: str,
    month: date = date(2017, 12, 1),
    level_weeks: int = demand.LEVEL_WEEKS,
) -> DataFrame:
    """Forecast a month's daily copies per language from earlier sales, alongside the actuals.

    The demand level comes from the last `level_weeks`, and seasonality from all earlier years.
    """
    store = Store(spark, data_dir)
    daily_copies = materialize(
        demand.aggregate_daily_copies(store.sales, store.editions)
    )
    return (
        demand.forecast_month(daily_copies, month, level_weeks)
        .join(daily_copies, ["language", "sale_date"], "left")
        .selectExpr(
            "language", "sale_date", "coalesce(copies, 0) AS copies", "forecast"
        )
    )


def resolve_author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every author spelling in the catalog to a person, without hand-written rules."""
    uncorrected_catalog = clean_catalog(
        Store(spark, data_dir).books_raw, SpellingRules()
    )
    return identities.resolve_author_identities(uncorrected_catalog)
