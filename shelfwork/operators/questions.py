"""Queries for the store's nine business questions, run individually or in one pass over sales.

String matching is exact. With no matching sales, counts are 0 and sums are null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.joins import skew_join
from shelfwork.operators.outcomes import union_all
from shelfwork.scratch import materialize


@dataclass(frozen=True)
class QuestionParams:
    """Parameters for the sales questions. Question 4a needs exactly one of `publisher` or `editor`."""

    author: str
    buyer_language: str
    revenue_language: str
    feature: str
    publisher: str | None = None
    editor: str | None = None

    def __post_init__(self) -> None:
        if (self.publisher is None) == (self.editor is None):
            raise ValueError("ask about either a publisher or an editor")


def author_books(book_authors: DataFrame, books: DataFrame, author: str) -> DataFrame:
    """Return the `id` of each book by the author."""
    book_ids = (
        _filter_equals(book_authors, "author_name", author)
        .selectExpr("book_id AS id")
        .distinct()
    )
    return book_ids.join(books, "id", "left_semi")


def author_editions(
    book_authors: DataFrame, books: DataFrame, editions: DataFrame, author: str
) -> DataFrame:
    """Return the `isbn` of each edition of the author's books."""
    book_ids = author_books(book_authors, books, author).selectExpr("id AS book_id")
    return skew_join(editions.select("isbn", "book_id"), book_ids, "book_id").select(
        "isbn"
    )


def editions_with_feature(editions: DataFrame, feature: str) -> DataFrame:
    """Return the editions whose `info` contains `feature` as a case-sensitive substring."""
    return editions.filter(F.col("info").contains(feature))


def title_editions(books: DataFrame, editions: DataFrame, title: str) -> DataFrame:
    """Question 1: count the editions and distinct languages of books with this title."""
    book_ids = _filter_equals(books, "title", title).selectExpr("id AS book_id")
    return skew_join(
        editions.select("book_id", "language"), book_ids, "book_id"
    ).selectExpr(
        "count(*) AS num_editions", "count(DISTINCT language) AS num_languages"
    )


def copies_sold(sales: DataFrame, editions: DataFrame) -> DataFrame:
    """Question 2: count the `copies` sold, given an author's editions."""
    return _sum_per_isbn(sales, editions, "count(*)").selectExpr(
        "coalesce(total, 0) AS copies"
    )


def discounted_copies_sold(sales: DataFrame, editions: DataFrame) -> DataFrame:
    """Question 3: count the `copies` of the given editions sold at a discount."""
    return copies_sold(sales.filter("discount_id IS NOT NULL"), editions)


def revenue(sales: DataFrame, editions: DataFrame) -> DataFrame:
    """Question 4b: sum the `revenue`, given an author's editions."""
    return _sum_per_isbn(sales, editions, "sum(price)").selectExpr("total AS revenue")


def publisher_revenue(
    sales: DataFrame, editions: DataFrame, publisher: str
) -> DataFrame:
    """Question 4a: sum the `revenue` from a publisher's editions."""
    return revenue(sales, _filter_equals(editions, "editorial_name", publisher))


def editor_revenue(sales: DataFrame, editions: DataFrame, editor: str) -> DataFrame:
    """Question 4a, by editor: sum the `revenue` from the editions that person edited."""
    return revenue(sales, _filter_equals(editions, "editor_name", editor))


def registered_sales_count(sales: DataFrame) -> DataFrame:
    """Question 5: count the `copies` sold to registered users."""
    return sales.selectExpr("count(user_id) AS copies")


def language_buyer_count(
    sales: DataFrame, editions: DataFrame, language: str
) -> DataFrame:
    """Question 6: count the distinct registered `buyers` of editions in the language."""
    isbns = _filter_equals(editions, "language", language).select("isbn")
    purchases = sales.select("isbn", "user_id").filter("user_id IS NOT NULL")
    return skew_join(purchases, isbns, "isbn").selectExpr(
        "count(DISTINCT user_id) AS buyers"
    )


def language_revenue(sales: DataFrame, editions: DataFrame, language: str) -> DataFrame:
    """Question 7: sum the `revenue` from editions in the language."""
    return revenue(sales, _filter_equals(editions, "language", language))


def publisher_discount_periods(
    discounts: DataFrame, editions: DataFrame, publisher: str
) -> DataFrame:
    """Question 8: return the date range of every discount on the publisher's editions."""
    isbns = _filter_equals(editions, "editorial_name", publisher).select("isbn")
    return skew_join(
        discounts.select("isbn", "start_date", "end_date"), isbns, "isbn"
    ).drop("isbn")


def users_never_bought(
    users: DataFrame, sales: DataFrame, editions: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Question 9: per `feature`, return the `id` of each user who bought no edition with it."""
    feature_array = F.lit(list(dict.fromkeys(features))).cast("array<string>")
    edition_features = editions.select(
        "isbn", F.filter(feature_array, F.col("info").contains).alias("features")
    )
    purchases = sales.select("isbn", "user_id").filter("user_id IS NOT NULL")
    purchased_pairs = (
        skew_join(purchases, edition_features.filter("size(features) > 0"), "isbn")
        .selectExpr("user_id AS id", "explode(features) AS feature")
        .distinct()
    )
    all_pairs = users.select(F.explode(feature_array).alias("feature"), "id")
    return all_pairs.join(purchased_pairs, ["feature", "id"], "left_anti")


def answer_catalog_questions(
    books: DataFrame,
    editions: DataFrame,
    discounts: DataFrame,
    title: str,
    publisher: str,
) -> DataFrame:
    """Answer questions 1 and 8, which do not involve sales, as rows labelled by `question`."""
    counts = title_editions(books, editions, title).selectExpr(
        "stack(2, '1a', num_editions, '1b', num_languages) AS (question, number)"
    )
    periods = publisher_discount_periods(discounts, editions, publisher)
    return union_all([counts, periods.selectExpr("'8' AS question", "*")])


def answer_sales_questions(
    sales: DataFrame,
    editions: DataFrame,
    books: DataFrame,
    book_authors: DataFrame,
    users: DataFrame,
    params: QuestionParams,
) -> DataFrame:
    """Answer questions 2 to 7 and 9 as rows of `question`, `number` and `amount`.

    Editions are flagged with the question filters they match. A single pass then aggregates sales
    per buyer and flag, and every answer is derived from that much smaller table.
    """
    author_book_ids = author_books(book_authors, books, params.author)
    if params.editor is None:
        matches_publisher_or_editor = F.col("editorial_name") == params.publisher
    else:
        matches_publisher_or_editor = F.col("editor_name") == params.editor
    edition_flags = editions.select(
        "isbn",
        "book_id",
        matches_publisher_or_editor.alias("by_maker"),
        (F.col("language") == params.buyer_language).alias("counts_buyers"),
        (F.col("language") == params.revenue_language).alias("counts_revenue"),
        F.col("info").contains(params.feature).alias("has_feature"),
    )
    author_flags = author_book_ids.selectExpr("id AS book_id", "true AS by_author")
    edition_flags = skew_join(edition_flags, author_flags, "book_id", "left")
    purchases = sales.select("isbn", "user_id", "price", "discount_id")
    buyer_totals = materialize(
        skew_join(purchases, edition_flags, "isbn", "left")
        .groupBy("user_id")
        .agg(
            *aliased_exprs(
                copies="count(*)",
                author_copies="count_if(by_author)",
                author_discounted="count_if(by_author AND discount_id IS NOT NULL)",
                author_revenue="sum(price) FILTER (WHERE by_author)",
                maker_revenue="sum(price) FILTER (WHERE by_maker)",
                language_copies="count_if(counts_buyers)",
                language_revenue="sum(price) FILTER (WHERE counts_revenue)",
                feature_copies="count_if(has_feature)",
            )
        )
    )
    totals = buyer_totals.selectExpr("""stack(7,
            '2', coalesce(sum(author_copies), 0), NULL,
            '3', coalesce(sum(author_discounted), 0), NULL,
            '4a', NULL, sum(maker_revenue),
            '4b', NULL, sum(author_revenue),
            '5', coalesce(sum(copies) FILTER (WHERE user_id IS NOT NULL), 0), NULL,
            '6', count(user_id) FILTER (WHERE language_copies > 0), NULL,
            '7', NULL, sum(language_revenue)
        ) AS (question, number, amount)""")
    feature_buyers = buyer_totals.filter("feature_copies > 0").selectExpr(
        "user_id AS id"
    )
    non_buyers = users.join(feature_buyers, "id", "left_anti")
    return union_all([totals, non_buyers.selectExpr("'9' AS question", "id AS number")])


def _filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    return df.filter(F.col(column) == value)


def _sum_per_isbn(sales: DataFrame, editions: DataFrame, measure: str) -> DataFrame:
    per_isbn = sales.groupBy("isbn").agg(*aliased_exprs(subtotal=measure))
    return per_isbn.join(editions, "isbn", "left_semi").selectExpr(
        "sum(subtotal) AS total"
    )
