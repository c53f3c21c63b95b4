"""Sales reports over the whole store.

Where possible, sales are pre-aggregated by ISBN before joining other tables. The joins then
process one row per edition, so bestsellers do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.joins import HotKeys, long_tail_join, skew_join
from shelfwork.operators.numbering import top_k
from shelfwork.operators.outcomes import union_all
from shelfwork.schemas import PAYMENT_METHODS, TOTAL_TYPE

_SALES_AGGS = {"copies": "coalesce(sum(copies), 0)", "revenue": "sum(revenue)"}


def edition_totals(editions: DataFrame, sales: DataFrame) -> DataFrame:
    """Add `copies`, `discounted` copies and `revenue` to each edition; null if it has no sales."""
    totals = sales.groupBy("isbn").agg(
        *aliased_exprs(
            copies="count(*)", discounted="count(discount_id)", revenue="sum(price)"
        )
    )
    return editions.join(totals, "isbn", "left")


def book_totals(editions: DataFrame, sales: DataFrame) -> DataFrame:
    """Sum `copies`, `discounted` copies and `revenue` over all editions of each `book_id`."""
    return (
        edition_totals(editions, sales)
        .groupBy("book_id")
        .agg(*aliased_exprs(discounted="sum(discounted)", **_SALES_AGGS))
    )


def sales_with_editions(sales: DataFrame, editions: DataFrame) -> DataFrame:
    """Enrich sales with edition details and `list_price`, dropping sales of unknown editions."""
    sale_columns = (
        "id",
        "invoiceid",
        "user_id",
        "isbn",
        "price",
        "discount_id",
        "sale_date",
    )
    edition_columns = ("book_id", "editorial_name", "language", "info")
    edition_details = editions.selectExpr(
        "isbn", *edition_columns, "price AS list_price"
    )
    # Detect hot keys from the ISBN column alone, so sales from a join are not fully materialized.
    enriched = long_tail_join(
        sales.selectExpr(*sale_columns),
        edition_details,
        "isbn",
        hot=HotKeys(sales, "isbn"),
    )
    return enriched.selectExpr(*sale_columns, *edition_columns, "list_price")


def sales_via_product(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Look up each sale's `isbn` by `product_id` (a physical copy); null if there is no match."""
    product_isbns = product.selectExpr("id AS product_id", "edition_id AS isbn")
    return long_tail_join(sales.drop("isbn"), product_isbns, "product_id", "left")


def edition_language_counts(books: DataFrame, editions: DataFrame) -> DataFrame:
    """Count editions and distinct languages per title."""
    edition_counts = editions.groupBy("book_id", "language").agg(
        *aliased_exprs(n="count(*)")
    )
    return (
        books.selectExpr("id AS book_id", "title")
        .join(edition_counts, "book_id", "left")
        .groupBy("title")
        .agg(
            *aliased_exprs(
                num_editions="coalesce(sum(n), 0)",
                num_languages="count(DISTINCT language)",
            )
        )
    )


def author_sales(
    book_authors: DataFrame, books: DataFrame, editions: DataFrame, sales: DataFrame
) -> DataFrame:
    """Total books, copies, discounted copies and revenue per author. Co-authors get full credit."""
    totals = books.selectExpr("id AS book_id", "true AS is_book").join(
        book_totals(editions, sales), "book_id", "left"
    )
    credits = book_authors.select("book_id", "author_name").dropna().distinct()
    return (
        skew_join(credits, totals, "book_id", "left")
        .groupBy("author_name")
        .agg(
            *aliased_exprs(
                num_books="count(is_book)",
                copies=_SALES_AGGS["copies"],
                discounted_copies="coalesce(sum(discounted), 0)",
                revenue=_SALES_AGGS["revenue"],
            )
        )
    )


def publisher_editor_revenue(editions: DataFrame, sales: DataFrame) -> DataFrame:
    """Sum copies and revenue per publisher and per editor, distinguished by `role`."""
    unpivot_sql = (
        "stack(2, 'publisher', editorial_name, 'editor', editor_name) AS (role, name)"
    )
    return (
        edition_totals(editions, sales)
        .selectExpr(unpivot_sql, "copies", "revenue")
        .groupBy("role", "name")
        .agg(*aliased_exprs(**_SALES_AGGS))
    )


def feature_sales(editions: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate editions, copies and revenue per underscore-delimited feature in `info`."""
    features_sql = (
        "explode(array_remove(array_distinct(split(info, '_')), '')) AS feature"
    )
    return (
        edition_totals(editions, sales)
        .selectExpr(features_sql, "copies", "revenue")
        .groupBy("feature")
        .agg(*aliased_exprs(num_editions="count(*)", **_SALES_AGGS))
    )


def language_sales(editions: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate copies, registered copies, exact distinct buyers and revenue per language."""
    languages = editions.select("isbn", "language")
    sales_with_language = skew_join(
        sales.select("isbn", "user_id", "price"), languages, "isbn"
    )
    return (
        union_all([sales_with_language, editions.select("language")])
        .groupBy("language")
        .agg(
            *aliased_exprs(
                copies="count(isbn)",
                registered_copies="count(user_id)",
                buyers="count(DISTINCT user_id)",
                revenue="sum(price)",
            )
        )
    )


def sales_summary(sales: DataFrame, editions: DataFrame) -> DataFrame:
    """Roll up sales by year, language and payment method, with subtotals at each `depth` down to 0.

    A distinct count in a rollup would shuffle every buyer once per depth. Instead, a window sorts
    each buyer's groups, which are bounded in number. The buyer counts as new from the depth at
    which a group first differs from the previous one, which makes the counts additive.
    """
    payment_cases = " ".join(
        f"WHEN {i} THEN '{name}'" for i, name in enumerate(PAYMENT_METHODS)
    )
    sales_with_year = sales.selectExpr(
        "isbn", "user_id", "price", "payment_method", "year(sale_date) AS sale_year"
    )
    group_keys = ("sale_year", "language", "payment")
    buyer_window = f"OVER (PARTITION BY user_id ORDER BY {', '.join(group_keys)})"
    key_change_cases = " ".join(
        f"WHEN NOT {column} <=> lag({column}) {buyer_window} THEN {depth}"
        for depth, column in enumerate(("user_id", *group_keys))
    )
    depths = range(len(group_keys) + 1)
    buyers_by_depth = ", ".join(
        f"sum(if(new_from <= {depth}, buyers, 0))" for depth in depths
    )
    return (
        skew_join(sales_with_year, editions.select("isbn", "language"), "isbn", "left")
        .selectExpr("*", f"CASE payment_method {payment_cases} END AS payment")
        .groupBy(*group_keys, "user_id")
        .agg(*aliased_exprs(n="count(*)", paid="sum(price)"))
        .selectExpr("*", f"CASE {key_change_cases} END AS new_from")
        .groupBy(*group_keys, "new_from")
        .agg(
            *aliased_exprs(
                copies="sum(n)",
                registered="sum(if(user_id IS NULL, 0, n))",
                buyers="count(user_id)",
                paid="sum(paid)",
            )
        )
        .rollup(*group_keys)
        .agg(
            *aliased_exprs(
                depth=f"{len(group_keys)} - bit_count(grouping_id())",
                copies="sum(copies)",
                registered_copies="sum(registered)",
                buyers=f"array({buyers_by_depth})",
                revenue="sum(paid)",
            )
        )
        .selectExpr(
            "depth",
            *group_keys,
            "copies",
            "registered_copies",
            "buyers[depth] AS buyers",
            "revenue",
        )
    )


def daily_sales(sales: DataFrame, editions: DataFrame) -> DataFrame:
    """Aggregate copies and revenue of dated sales by day and language (null if unknown)."""
    dated_sales = sales.filter("sale_date IS NOT NULL")
    dated_sales = dated_sales.select(
        "isbn", "sale_date", "user_id", "discount_id", "price"
    )
    return (
        skew_join(dated_sales, editions.select("isbn", "language"), "isbn", "left")
        .groupBy("sale_date", "language")
        .agg(
            *aliased_exprs(
                copies="count(*)",
                registered_copies="count(user_id)",
                discounted_copies="count(discount_id)",
                revenue="sum(price)",
            )
        )
    )


def monthly_bestsellers(
    sales: DataFrame, editions: DataFrame, books: DataFrame, top: int = 10
) -> DataFrame:
    """Return the `top` books by copies per month and language; ties go to the lower `book_id`."""
    # Rows per join key are bounded by the number of months and languages, which limits skew.
    monthly_totals = (
        sales.filter("sale_date IS NOT NULL")
        .selectExpr("isbn", "trunc(sale_date, 'month') AS sale_month")
        .groupBy("isbn", "sale_month")
        .agg(*aliased_exprs(copies="count(*)"))
        .join(editions.filter("language IS NOT NULL"), "isbn")
        .groupBy("sale_month", "language", "book_id")
        .agg(*aliased_exprs(copies="sum(copies)"))
        .join(books.selectExpr("id AS book_id", "title"), "book_id")
    )
    ranked = top_k(
        monthly_totals,
        ["sale_month", "language"],
        [monthly_totals.copies.desc(), "book_id"],
        top,
    )
    return ranked.selectExpr(
        "sale_month", "language", "pos", "book_id", "title", "copies"
    )


def invoice_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales per invoice, taking buyer, payment method and date from its first line."""
    by_invoice = sales.filter("invoiceid IS NOT NULL").groupBy("invoiceid")
    header_aggs = {
        name: f"min_by({name}, id)"
        for name in ("user_id", "payment_method", "sale_date")
    }
    total_aggs = {
        "unpriced": "count_if(price IS NULL)",
        "discounted": "count(discount_id)",
        "total": "sum(price)",
    }
    # Count distinct ISBNs separately, or the other measures would be shuffled per invoice and ISBN.
    return (
        by_invoice.agg(*aliased_exprs(copies="count(*)", **header_aggs, **total_aggs))
        .join(by_invoice.agg(*aliased_exprs(isbns="count(DISTINCT isbn)")), "invoiceid")
        .selectExpr("invoiceid", *header_aggs, "copies", "isbns", *total_aggs)
    )


def user_expenses(sales: DataFrame) -> DataFrame:
    """Return the `total` paid by each buyer; anonymous sales form the null group."""
    return sales.groupBy("user_id").agg(*aliased_exprs(total="sum(price)"))


def refresh_expenses(users: DataFrame, sales: DataFrame) -> DataFrame:
    """Recompute each user's `expenses` from sales and add their `copies`.

    A user whose sales are all unpriced gets null. Only a user without sales keeps the old value.
    """
    user_totals = sales.groupBy("user_id").agg(
        *aliased_exprs(copies="count(*)", total="sum(price)")
    )
    expenses_sql = (
        f"if(copies IS NULL, expenses, CAST(total AS {TOTAL_TYPE})) AS expenses"
    )
    return skew_join(
        users, user_totals.withColumnRenamed("user_id", "id"), "id", "left"
    ).selectExpr(
        *(expenses_sql if column == "expenses" else column for column in users.columns),
        "coalesce(copies, 0) AS copies",
    )


def next_invoice_id(sales: DataFrame) -> DataFrame:
    """Return one row with the highest stored invoice ID plus one, or 1 if there are no invoices."""
    return sales.selectExpr("coalesce(max(invoiceid), 0) + 1 AS invoiceid")
