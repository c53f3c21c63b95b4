"""Sales in the store's legacy schema, which reference a physical copy of an edition."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwork.operators.joins import HotKeys, long_tail_join, skew_join
from shelfwork.operators.outcomes import union_all
from shelfwork.scratch import materialize_if_needed


def resolve_copies(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Look up each sale's `isbn` from its copy, or reject it with the `reason` `unknown_copy`.

    A sale with a null `product_id` is accepted with a null ISBN. Rejected sales are derived from
    the distinct unknown ids, so reading only those rows does not shuffle the accepted sales.
    """
    copies = product.selectExpr(
        "id AS product_id", "edition_id AS isbn", "true AS is_copy"
    )
    sales_without_isbn = sales.drop("isbn")
    hot_keys = HotKeys(sales, "product_id")
    referenced_ids = sales.select("product_id").dropna().distinct()
    unknown_ids = materialize_if_needed(
        referenced_ids.join(copies, "product_id", "left_anti")
    )
    resolved = long_tail_join(
        sales_without_isbn, copies, "product_id", "left", hot_keys
    )
    unresolved = skew_join(
        sales_without_isbn, unknown_ids, "product_id", "left_semi", hot_keys
    )
    parts = [
        resolved.filter("product_id IS NULL OR is_copy"),
        unresolved.selectExpr("*", "'unknown_copy' AS reason"),
    ]
    return union_all(parts).select(*sales.columns, "reason")


def with_due_prices(
    sales: DataFrame, editions: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Add the referenced `discount` percentage and the resulting `due_price` to each sale.

    `due_price` is the unrounded discounted list price, ignoring the discount's ISBN and dates. It
    is the list price if the discount is null or unknown, and null without a priced edition.
    """
    list_prices = editions.selectExpr("isbn", "double(price) AS list_price")
    discount_rates = discounts.selectExpr("id AS discount_id", "discount")
    priced = long_tail_join(sales, list_prices, "isbn", "left", HotKeys(sales, "isbn"))
    priced = long_tail_join(
        priced, discount_rates, "discount_id", "left", HotKeys(sales, "discount_id")
    )
    due_price_sql = (
        "coalesce(list_price * (100 - discount) / 100, list_price) AS due_price"
    )
    return priced.selectExpr(*sales.columns, "discount", due_price_sql)
