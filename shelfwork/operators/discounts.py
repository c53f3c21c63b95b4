"""Discount analysis: eligibility checks, overlapping periods and sales performance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwork import sizing
from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.joins import HotKeys, skew_join
from shelfwork.operators.outcomes import first_match_sql, union_all
from shelfwork.operators.periods import (
    day_to_date_sql,
    day_number_sql,
    join_covering_periods,
    merge_periods,
    with_day_bounds,
)
from shelfwork.scratch import materialize


def discount_audit(sales: DataFrame, discounts: DataFrame) -> DataFrame:
    """Return the sales that were not eligible for their discount, with the reason in `finding`."""
    columns = ("id", "isbn", "discount_id", "sale_date", "price")
    discount_terms = discounts.selectExpr(
        "id AS discount_id",
        "isbn AS meant_for",
        "start_date",
        "end_date",
        "true AS is_known",
    )
    finding = first_match_sql(
        unknown_discount="is_known IS NULL",
        other_isbn="meant_for IS NOT NULL AND NOT isbn <=> meant_for",
        undated="sale_date IS NULL",
        outside_period="sale_date < start_date OR sale_date > end_date",
    )
    discounted_sales = sales.filter("discount_id IS NOT NULL").selectExpr(*columns)
    return (
        skew_join(discounted_sales, discount_terms, "discount_id", "left")
        .selectExpr(*columns, f"{finding} AS finding")
        .filter("finding IS NOT NULL")
    )


def discount_overlaps(discounts: DataFrame) -> DataFrame:
    """Return pairs of discounts that overlap for an edition, with the overlapping date range.

    Two periods overlap exactly when the later start falls inside the other, so each start is joined
    to the periods that cover it. Cost scales with the number of overlaps, not of possible pairs.
    """
    periods = with_day_bounds(discounts.drop("discount"))
    # `scope` is the join key. Store-wide periods can match any start. Other periods are keyed by
    # ISBN, and replicated to a 'pool' scope that only store-wide starts match.
    scope_sql = "if(isbn IS NULL, 'pool', concat('isbn ', isbn))"
    starts = periods.selectExpr(
        "id AS later_id",
        "isbn AS later_isbn",
        "first_day AS day",
        "last_day AS later_last_day",
        f"explode(array('store-wide', {scope_sql})) AS scope",
    )
    scoped_periods = periods.selectExpr(
        "*",
        f"explode(if(isbn IS NULL, array('store-wide'), array('pool', {scope_sql}))) AS scope",
    )
    return (
        join_covering_periods(starts, scoped_periods, ["scope"])
        .filter("first_day < day OR id < later_id")
        .selectExpr(
            "least(id, later_id) AS first_id",
            "greatest(id, later_id) AS second_id",
            "coalesce(isbn, later_isbn) AS isbn",
            f"{day_to_date_sql('day')} AS start_date",
            f"{day_to_date_sql('least(last_day, later_last_day)')} AS end_date",
        )
    )


def discount_performance(discounts: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare sales in each bounded discount period with the preceding period of equal length.

    Sales are aggregated into daily running totals, per ISBN and store-wide. A period's sales are
    the difference between two totals, which avoids joining each sale to every applicable discount.
    """
    periods = with_day_bounds(
        discounts.dropna(subset=["start_date", "end_date"])
    ).selectExpr(
        "id", "isbn", "first_day", "last_day", "last_day - first_day + 1 AS days"
    )
    boundaries = periods.selectExpr(
        "id",
        "isbn",
        "days",
        # The signs add or subtract each boundary's total for the discount and preceding periods.
        "stack(3, last_day, 1, 0, first_day - 1, -1, 1, first_day - 1 - days, 0, -1)"
        " AS (day, during, before)",
    )
    dated = sales.filter("sale_date IS NOT NULL")
    dated = dated.selectExpr("*", f"{day_number_sql('sale_date')} AS day")
    discounted_sales = dated.filter("discount_id IS NOT NULL").selectExpr(
        "discount_id AS id", "isbn AS sold_isbn", "day"
    )
    redemptions = (
        skew_join(discounted_sales, periods, "id")
        .filter(
            "(isbn IS NULL OR isbn = sold_isbn) AND day BETWEEN first_day AND last_day"
        )
        .selectExpr("id", "days", "true AS is_used")
    )

    def revenue_sql(sign_col: str) -> str:
        signed_sum = f"sum(CASE {sign_col} WHEN 1 THEN paid WHEN -1 THEN -paid END)"
        return f"CASE WHEN sum({sign_col} * priced) > 0 THEN {signed_sum} END"

    return (
        union_all(
            [
                _with_running_totals(boundaries, dated.select("isbn", "day", "price")),
                redemptions,
            ]
        )
        .groupBy("id", "days")
        .agg(
            *aliased_exprs(
                copies="sum(during * sold)",
                used="count(is_used)",
                revenue=revenue_sql("during"),
                copies_before="sum(before * sold)",
                revenue_before=revenue_sql("before"),
            )
        )
    )


def _with_running_totals(boundaries: DataFrame, sales: DataFrame) -> DataFrame:
    """Add running totals `sold`, `priced` and `paid` to each boundary, per `isbn` or store-wide.

    An ISBN's totals start at its first boundary, since only differences matter. Sales are
    pre-aggregated by day, so a running total has at most one row per calendar day.
    """
    day_ranges = boundaries.groupBy("isbn").agg(
        *aliased_exprs(earliest="min(day)", latest="max(day)")
    )
    if not sizing.is_small(sales):
        # If Spark underestimates this side, it cancels the broadcast and leaves hot ISBNs unsplit.
        day_ranges = materialize(day_ranges)
    daily_aggs = aliased_exprs(
        sold="count(*)", priced="count(price)", paid="sum(price)"
    )
    daily_dfs = [
        skew_join(sales, day_ranges, "isbn")
        .filter("day BETWEEN earliest AND latest")
        .groupBy("isbn", "day")
        .agg(*daily_aggs),
        sales.groupBy("day").agg(*daily_aggs),
        boundaries.selectExpr("isbn", "day", "true AS is_read").distinct(),
    ]
    window_exprs = [
        f"coalesce(sum({metric}) OVER (PARTITION BY isbn ORDER BY day), 0) AS {metric}"
        for metric in ("sold", "priced", "paid")
    ]
    # A struct key makes the join null-safe, so store-wide rows (null ISBN) match too.
    totals = union_all(daily_dfs).selectExpr(
        "struct(isbn, day) AS key", "is_read", *window_exprs
    )
    keyed_boundaries = boundaries.selectExpr(
        "struct(isbn, day) AS key", "* EXCEPT (isbn, day)"
    )
    # Force a sort-merge join. Spark estimates the boundaries' size from the discount files, though
    # each discount has three. Broadcasting either side would use dozens of times that per task.
    boundary_totals = totals.filter("is_read").hint("merge")
    return skew_join(
        keyed_boundaries, boundary_totals, "key", hot=HotKeys(keyed_boundaries, "key")
    )


def publisher_discount_days(discounts: DataFrame, editions: DataFrame) -> DataFrame:
    """Merge the discount periods of each publisher's editions into contiguous date ranges."""
    publishers = editions.filter("editorial_name IS NOT NULL").select(
        "isbn", "editorial_name"
    )
    periods = skew_join(
        discounts.select("isbn", "start_date", "end_date"), publishers, "isbn"
    )
    return merge_periods(periods, "editorial_name").selectExpr(
        "editorial_name",
        "start_date",
        "end_date",
        "periods AS num_discounts",
        "datediff(end_date, start_date) + 1L AS days",
    )
