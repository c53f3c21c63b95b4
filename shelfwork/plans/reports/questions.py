"""Answer the nine standard business questions, together or individually."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwork.functions.money import cast_decimals_to_double
from shelfwork.operators import questions
from shelfwork.operators.outcomes import union_all
from shelfwork.operators.questions import QuestionParams
from shelfwork.operators.reports import sales_via_product
from shelfwork.sources.layout import TableLayout
from shelfwork.sources.store import Store

# Default query parameters. The trailing space in the publisher's name is intentional.
TITLE = "El faro de Quelmara"
AUTHOR = "Ordano Velquez-Brumar"
PUBLISHER = "Ediciones Brumalia "
DISCOUNTED_PUBLISHER = "Zarvelo"
EDITOR = "Belviro Gomelralzi"
LANGUAGE = "Inglés"
FEATURE = "Libro de bolsillo"
FEATURES = (FEATURE, "Tapa dura", "ILUSTRADO")


def business_questions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    title: str = TITLE,
    author: str = AUTHOR,
    publisher: str = PUBLISHER,
    discounted_publisher: str = DISCOUNTED_PUBLISHER,
    language: str = LANGUAGE,
    feature: str = FEATURE,
) -> DataFrame:
    """Answer all nine questions in one scan of the sales; save the answers partitioned by question.

    `number` holds the title's edition and language counts (1a, 1b), the author's total and
    discounted copies (2, 3), sales to registered users (5), buyers of the language (6) and each user
    who never bought the feature (9). `amount` holds revenue for the publisher (4a), author (4b) and
    language (7). The date columns hold each discount period of `discounted_publisher` (8).
    """
    store = Store(spark, data_dir, out_dir)
    books, editions = store.books, store.editions
    params = QuestionParams(author, language, language, feature, publisher=publisher)
    answers = [
        questions.answer_sales_questions(
            store.sales, editions, books, store.book_authors, store.users, params
        ),
        questions.answer_catalog_questions(
            books, editions, store.discounts, title, discounted_publisher
        ),
    ]
    with store.change() as transaction:
        transaction.replace("answers", union_all(answers), TableLayout("question"))
    return cast_decimals_to_double(store.table("answers")).orderBy(
        "question", "number", "start_date"
    )


def business_questions_by_copy(
    spark: SparkSession,
    data_dir: str,
    copies_dir: str | None = None,
    author: str = AUTHOR,
    editor: str = EDITOR,
    buyer_language: str = LANGUAGE,
    revenue_language: str = LANGUAGE,
    feature: str = FEATURE,
) -> DataFrame:
    """Answer the sales questions when each sale references a physical copy instead of an ISBN.

    Covers the questions that need edition data: 2, 3, 4, 6, 7 and 9, with 4a filtered by editor.
    `copies_dir` contains the `product` table and the sales that reference it, if another job has
    written them separately from the rest of the store.
    """
    store = Store(spark, data_dir, copies_dir)
    sales = sales_via_product(store.sales, store.table("product"))
    params = QuestionParams(
        author, buyer_language, revenue_language, feature, editor=editor
    )
    answers = questions.answer_sales_questions(
        sales, store.editions, store.books, store.book_authors, store.users, params
    )
    return cast_decimals_to_double(answers.filter("question != '5'"))


def author_books(spark: SparkSession, data_dir: str, author: str = AUTHOR) -> DataFrame:
    """Return the ids of the given author's books."""
    store = Store(spark, data_dir)
    return questions.author_books(store.book_authors, store.books, author)


def editions_with_feature(
    spark: SparkSession, data_dir: str, feature: str = FEATURE
) -> DataFrame:
    """Return the editions whose info contains the given format or feature."""
    return cast_decimals_to_double(
        questions.editions_with_feature(Store(spark, data_dir).editions, feature)
    )


def title_editions(spark: SparkSession, data_dir: str, title: str = TITLE) -> DataFrame:
    """Question 1: count the editions and distinct languages of the given title."""
    store = Store(spark, data_dir)
    return questions.title_editions(store.books, store.editions, title)


def author_sales_count(
    spark: SparkSession, data_dir: str, author: str = AUTHOR
) -> DataFrame:
    """Question 2: count the copies sold of the given author's books."""
    store = Store(spark, data_dir)
    return questions.copies_sold(store.sales, _get_author_editions(store, author))


def author_discounted_sales_count(
    spark: SparkSession, data_dir: str, author: str = AUTHOR
) -> DataFrame:
    """Question 3: count the copies of the given author's books sold at a discount."""
    store = Store(spark, data_dir)
    return questions.discounted_copies_sold(
        store.sales, _get_author_editions(store, author)
    )


def publisher_revenue(
    spark: SparkSession, data_dir: str, publisher: str = PUBLISHER
) -> DataFrame:
    """Question 4a: compute total revenue for the given publisher."""
    store = Store(spark, data_dir)
    return cast_decimals_to_double(
        questions.publisher_revenue(store.sales, store.editions, publisher)
    )


def editor_revenue(
    spark: SparkSession, data_dir: str, editor: str = EDITOR
) -> DataFrame:
    """Question 4a, editor variant: compute total revenue for the given editor (a person)."""
    store = Store(spark, data_dir)
    return cast_decimals_to_double(
        questions.editor_revenue(store.sales, store.editions, editor)
    )


def author_revenue(
    spark: SparkSession, data_dir: str, author: str = AUTHOR
) -> DataFrame:
    """Question 4b: compute total revenue for the given author's books."""
    store = Store(spark, data_dir)
    return cast_decimals_to_double(
        questions.revenue(store.sales, _get_author_editions(store, author))
    )


def registered_sales_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 5: count the copies sold to registered users."""
    return questions.registered_sales_count(Store(spark, data_dir).sales)


def language_buyer_count(
    spark: SparkSession, data_dir: str, language: str = LANGUAGE
) -> DataFrame:
    """Question 6: count the registered users who bought an edition in the given language."""
    store = Store(spark, data_dir)
    return questions.language_buyer_count(store.sales, store.editions, language)


def language_revenue(
    spark: SparkSession, data_dir: str, language: str = LANGUAGE
) -> DataFrame:
    """Question 7: compute total revenue for the given language."""
    store = Store(spark, data_dir)
    return cast_decimals_to_double(
        questions.language_revenue(store.sales, store.editions, language)
    )


def publisher_discount_periods(
    spark: SparkSession, data_dir: str, publisher: str = DISCOUNTED_PUBLISHER
) -> DataFrame:
    """Question 8: return the discount periods for the given publisher's editions."""
    store = Store(spark, data_dir)
    return questions.publisher_discount_periods(
        store.discounts, store.editions, publisher
    )


def users_never_bought(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Question 9: for each feature, return the users who never bought an edition with it."""
    store = Store(spark, data_dir)
    return questions.users_never_bought(
        store.users, store.sales, store.editions, features
    )


def _get_author_editions(store: Store, author: str) -> DataFrame:
    return questions.author_editions(
        store.book_authors, store.books, store.editions, author
    )
