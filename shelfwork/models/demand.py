"""Daily demand forecasting from a recent level times monthly and weekday seasonal factors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.joins import skew_join
from shelfwork.scratch import materialize

LEVEL_WEEKS = 26
# Weight of each year relative to the following year when estimating the monthly factor.
_YEARLY_DECAY = 0.8
# Prior strength: above this many copies, a language's own seasonality outweighs the store's.
_SEASONALITY_PRIOR_COPIES = 2000


def aggregate_daily_copies(sales: DataFrame, editions: DataFrame) -> DataFrame:
    """Count the `copies` sold per non-null `language` and `sale_date`."""
    dated_sales = sales.select("isbn", "sale_date").filter("sale_date IS NOT NULL")
    return (
        skew_join(dated_sales, editions.select("isbn", "language").dropna(), "isbn")
        .groupBy("language", "sale_date")
        .agg(*aliased_exprs(copies="count(*)"))
    )


def forecast_month(
    daily_sales: DataFrame, month: date, level_weeks: int = LEVEL_WEEKS
) -> DataFrame:
    """Return a `forecast` per language and day of `month`, using only earlier `daily_sales`.

    The level is the daily mean over the last `level_weeks`. The monthly factor compares the same
    month with the `level_weeks` preceding it, across all prior years. For languages with few sales,
    the monthly and weekday factors shrink toward the store-wide values.
    """
    if not 1 <= level_weeks <= 52:
        raise ValueError(f"the level must rest on 1 to 52 weeks, not {level_weeks}")
    month, level_days = month.replace(day=1), 7 * level_weeks
    history = materialize(_winsorize(daily_sales.filter(f"sale_date < DATE '{month}'")))
    first_sale_date = history.selectExpr("min(sale_date)").first()[0] or month

    def decayed_sum_sql(start: str, condition: str, scale: str = "1") -> str:
        """Build SQL for a decay-weighted sum of the copies matching `condition`.

        Only prior years with a complete lookback window before `start` are included.
        """
        has_history = f"{start} < DATE '{month}' AND datediff({start}, '{first_sale_date}') >= {level_days}"
        weight = f"pow({_YEARLY_DECAY}, {month.year - 1} - year({start})) * {scale}"
        return f"sum(if({has_history} AND {condition}, n * {weight}, 0))"

    next_start = (
        f"try_to_date((year(sale_date) + int(month(sale_date) >= {month.month}))"
    )
    next_start += f" || '-{month.month}-1')"
    agg_exprs = {
        "recent": f"sum(if(datediff('{month}', sale_date) <= {level_days}, n, 0))",
        "past_months": decayed_sum_sql(
            "trunc(sale_date, 'MM')", f"month(sale_date) = {month.month}"
        ),
        "past_levels": decayed_sum_sql(
            next_start,
            f"datediff({next_start}, sale_date) <= {level_days}",
            f"day(last_day({next_start})) / {level_days}",
        ),
        "all_days": "sum(n) / 7",
        **{
            f"weekday_{i}": f"sum(if(weekday(sale_date) = {i}, n, 0))" for i in range(7)
        },
    }
    store_totals = history.agg(*aliased_exprs(**agg_exprs)).first()

    def smoothed_factor_sql(observed: str, expected: str) -> str:
        store_factor = (
            store_totals[observed] / store_totals[expected]
            if store_totals[expected]
            else 1
        )
        prior_copies = _SEASONALITY_PRIOR_COPIES
        return f"({observed} + {store_factor * prior_copies}D) / ({expected} + {prior_copies})"

    level = f"recent / {min(level_days, max((month - first_sale_date).days, 1))}"
    weekday_factors = ", ".join(
        smoothed_factor_sql(f"weekday_{i}", "all_days") for i in range(7)
    )
    return (
        history.groupBy("language")
        .agg(*aliased_exprs(**agg_exprs))
        .selectExpr(
            "language",
            f"{level} * {smoothed_factor_sql('past_months', 'past_levels')} AS average_day",
            f"array({weekday_factors}) AS weekdays",
            f"explode(sequence(DATE '{month}', last_day(DATE '{month}'))) AS sale_date",
        )
        .selectExpr(
            "language",
            "sale_date",
            "average_day * weekdays[weekday(sale_date)] AS forecast",
        )
    )


def _winsorize(daily_sales: DataFrame) -> DataFrame:
    """Return `copies` as `n`, capped at the second-highest daily value per language and month.

    This neutralizes a single-day outlier of any size while preserving seasonal peaks.
    """
    window_spec = (
        "PARTITION BY language, trunc(sale_date, 'MM') ORDER BY copies DESC, sale_date"
    )
    is_peak_day = f"row_number() OVER ({window_spec}) = 1"
    second_highest = f"coalesce(lead(copies) OVER ({window_spec}), copies)"
    return daily_sales.selectExpr(
        "language", "sale_date", f"if({is_peak_day}, {second_highest}, copies) AS n"
    )
