"""Apply list prices and discounts to sales feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwork.functions.columns import aliased_exprs
from shelfwork.functions.money import apply_percent_discount
from shelfwork.operators.joins import HotKeys, skew_join
from shelfwork.operators.numbering import Serial, with_serial_columns
from shelfwork.operators.outcomes import first_match_sql, if_accepted, union_all
from shelfwork.operators.periods import (
    day_number_sql,
    join_covering_periods,
    with_day_bounds,
)
from shelfwork.schemas import CARD_PAYMENT_ID, RAW_COLUMNS, SALE_PRICE_TYPE
from shelfwork.scratch import materialize, run_concurrently

_RECORD_COLUMNS = RAW_COLUMNS["sales_raw"]
_LOWEST_ID_DISCOUNT_AGGS = {
    "discount_id": "min(discount_id)",
    "discount": "min_by(discount, discount_id)",
}


def price_sales_feed(
    records: DataFrame,
    editions: DataFrame,
    discounts: DataFrame,
    key_sample: DataFrame | None = None,
) -> DataFrame:
    """Add `list_price`, the ISBN's lowest-id discount regardless of dates, and the final `price`.

    `key_sample` is a table with roughly the same ISBNs that is cheaper to scan for hot keys.
    """
    hot_isbns = None if key_sample is None else HotKeys(key_sample, "isbn")
    return _with_final_price(
        _join_prices_and_discounts(records, editions, discounts, hot_isbns),
        records.columns,
    )


def price_sales_by_date(
    records: DataFrame, editions: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Price records like `price_sales_feed`, but use the discount valid on the sale date.

    Use the lowest-id valid discount for the ISBN, falling back to the lowest-id valid store-wide
    one. The discount is resolved once per ISBN and day, not once per sale.
    """
    dated_sales = materialize(
        records.selectExpr("*", f"{day_number_sql('sale_date')} AS day")
    )
    periods = with_day_bounds(discounts.withColumnRenamed("id", "discount_id"))
    periods = periods.groupBy("isbn", "first_day", "last_day").agg(
        *aliased_exprs(**_LOWEST_ID_DISCOUNT_AGGS)
    )
    store_discounts = (
        join_covering_periods(
            dated_sales.select("day").distinct(),
            periods.filter("isbn IS NULL").drop("isbn"),
        )
        .groupBy("day")
        .agg(
            *aliased_exprs(
                general_id=_LOWEST_ID_DISCOUNT_AGGS["discount_id"],
                general=_LOWEST_ID_DISCOUNT_AGGS["discount"],
            )
        )
    )
    hot_isbns = HotKeys(dated_sales, "isbn")
    day_bounds = periods.groupBy("isbn").agg(
        *aliased_exprs(earliest="min(first_day)", latest="max(last_day)")
    )
    isbn_days = (
        skew_join(dated_sales.select("isbn", "day"), day_bounds, "isbn", hot=hot_isbns)
        .filter("day BETWEEN earliest AND latest")
        .select("isbn", "day")
        .distinct()
    )
    isbn_discounts = (
        join_covering_periods(isbn_days, periods, ["isbn"])
        .groupBy("isbn", "day")
        .agg(*aliased_exprs(**_LOWEST_ID_DISCOUNT_AGGS))
    )

    isbn_discounts, store_discounts = run_concurrently(
        lambda: materialize(isbn_discounts), lambda: materialize(store_discounts)
    )
    list_prices = editions.selectExpr("isbn", "price AS list_price")
    enriched = skew_join(dated_sales, list_prices, "isbn", "left", hot_isbns)
    for lookup, join_keys in (
        (isbn_discounts, ["isbn", "day"]),
        (store_discounts, ["day"]),
    ):
        enriched = skew_join(
            enriched, lookup, join_keys, "left", HotKeys(dated_sales, join_keys)
        )
    enriched = enriched.selectExpr(
        *records.columns,
        "list_price",
        "coalesce(discount_id, general_id) AS discount_id",
        "coalesce(discount, general) AS discount",
    )
    return _with_final_price(enriched, records.columns)


def validate_and_price_feed(
    parsed: DataFrame,
    editions: DataFrame,
    discounts: DataFrame,
    users: DataFrame,
    sample: DataFrame,
) -> DataFrame:
    """Convert parsed feed lines to priced sales, setting a rejection `reason` on invalid lines.

    Hot ISBNs and user ids are detected from `sample`, a sample of the parsed lines.
    """
    enriched = _join_prices_and_discounts(
        parsed, editions, discounts, HotKeys(parsed, "isbn", sample)
    )
    known_users = users.selectExpr("id AS user_id", "true AS is_user")
    reason_sql = first_match_sql(
        malformed="sale_date IS NULL",
        unknown_isbn="is_edition IS NULL",
        unknown_user="is_user IS NULL",
    )
    return (
        skew_join(
            enriched, known_users, "user_id", "left", HotKeys(parsed, "user_id", sample)
        )
        .withColumn(
            "price",
            apply_percent_discount("list_price", "discount").cast(SALE_PRICE_TYPE),
        )
        .selectExpr(
            "*", f"{CARD_PAYMENT_ID} AS payment_method", f"{reason_sql} AS reason"
        )
        .selectExpr(
            *parsed.columns,
            *map(if_accepted, ("price", "discount_id", "payment_method")),
            "reason",
        )
    )


def assign_sale_ids(
    validated: DataFrame, last_id: int, sample: DataFrame | None = None
) -> DataFrame:
    """Assign ids after `last_id` to accepted lines, ordered by invoice, buyer, ISBN and date."""
    return with_serial_columns(
        validated,
        _RECORD_COLUMNS,
        [Serial("id", last_id + 1)],
        "reason IS NULL",
        sample,
    )


def _join_prices_and_discounts(
    records: DataFrame,
    editions: DataFrame,
    discounts: DataFrame,
    hot_isbns: HotKeys | None,
) -> DataFrame:
    """Look up price and discount together, so that the records are shuffled by ISBN only once."""
    lookup_sources = [
        editions.selectExpr("isbn", "price", "true AS is_edition"),
        discounts.selectExpr("isbn", "id AS discount_id", "discount"),
    ]
    price_lookup = (
        union_all(lookup_sources)
        .groupBy("isbn")
        .agg(
            *aliased_exprs(
                is_edition="max(is_edition)",
                list_price="max(price)",
                **_LOWEST_ID_DISCOUNT_AGGS,
            )
        )
    )
    return skew_join(records, price_lookup, "isbn", "left", hot_isbns)


def _with_final_price(enriched: DataFrame, columns: list[str]) -> DataFrame:
    price = apply_percent_discount("list_price", "discount").alias("price")
    return enriched.select(*columns, "list_price", "discount_id", "discount", price)
