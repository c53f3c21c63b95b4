"""A multiplicative list price model with factors for format, features, language and publisher."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.joins import HotKeys, skew_join
from shelfwork.scratch import release_materialized, materialize

_INFO_PARTS_SQL = "split(lower(coalesce(info, '')), '_')"
_FEATURE_EXPRS = {
    "_format": f"{_INFO_PARTS_SQL}[0]",
    "_publisher": "coalesce(editorial_name, '')",
    "_language": "coalesce(language, '')",
    "_features": f"array_join(array_sort(filter({_INFO_PARTS_SQL}, (piece, nth) -> nth > 0)), '_')",
}
_BACKFIT_ITERATIONS = 3
# Pseudo-count of zero-effect editions used to shrink each effect toward zero.
_SHRINKAGE = 0.25
# Round log values to bound the median's memory use, however many editions share a feature value.
_ROUNDING_DIGITS = 3


def predict_prices(train_df: DataFrame, predict_df: DataFrame) -> DataFrame:
    """Fit on the priced editions in `train_df` and add `predicted_price` to `predict_df`.

    Log price is modeled as a sum of feature effects, fitted by backfitting to minimize absolute
    error: for each feature in turn, each value's effect is the median residual given the other
    features. Effects are stored as DataFrames, so features can have any cardinality. Unseen values
    have zero effect, and predictions are clipped to the range of the training data.
    """
    examples = materialize(
        train_df.filter("price IS NOT NULL")
        .groupBy(*aliased_exprs(**_FEATURE_EXPRS, label="log1p(greatest(price, 0))"))
        .agg(*aliased_exprs(editions="count(*)"))
    )
    label_stats = examples.selectExpr(
        "min(label)", _weighted_median_sql("label"), "max(label)"
    )
    min_label, median_label, max_label = label_stats.first()
    if min_label == max_label:
        return predict_df.selectExpr(
            "*", f"round(expm1({min_label or 0}D), 2) AS predicted_price"
        )

    hot_keys = {feature: HotKeys(examples, feature) for feature in _FEATURE_EXPRS}
    effects: dict[str, DataFrame] = {}
    for feature in [*_FEATURE_EXPRS] * _BACKFIT_ITERATIONS:
        stale_effects = [effects.pop(feature)] if feature in effects else []
        median_residual = _weighted_median_sql(f"label - {median_label}D - _explained")
        effects[feature] = materialize(
            _sum_feature_effects(examples, effects, hot_keys)
            .groupBy(feature)
            .agg(
                *aliased_exprs(
                    _effect=f"{median_residual} * sum(editions) / (sum(editions) + {_SHRINKAGE}D)"
                )
            )
        )
        release_materialized(*stale_effects)
    release_materialized(examples)

    features_df = predict_df.select("*", *aliased_exprs(**_FEATURE_EXPRS))
    log_price = (
        f"least(greatest({median_label}D + _explained, {min_label}D), {max_label}D)"
    )
    return _sum_feature_effects(
        features_df, effects, {c: HotKeys(features_df, c) for c in _FEATURE_EXPRS}
    ).selectExpr(
        *predict_df.columns, f"round(expm1({log_price}), 2) AS predicted_price"
    )


def _weighted_median_sql(expr: str) -> str:
    return f"percentile(round({expr}, {_ROUNDING_DIGITS}), 0.5, editions)"


def _sum_feature_effects(
    df: DataFrame, effects: dict[str, DataFrame], hot_keys: dict[str, HotKeys]
) -> DataFrame:
    """Add an `_explained` column with the sum of each row's feature effects."""
    columns = df.columns
    df = df.selectExpr("*", "0D AS _explained")
    for feature, effect_df in effects.items():
        df = skew_join(df, effect_df, feature, "left", hot_keys[feature]).selectExpr(
            *columns, "_explained + coalesce(_effect, 0) AS _explained"
        )
    return df
