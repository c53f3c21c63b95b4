"""Tests that operators which avoid generating all pairs match the brute-force results."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfwork.operators import baskets
from shelfwork.operators.buyer_suggestions import suggest_for_buyers
from shelfwork.operators.near_text import find_near_duplicate_pairs
from shelfwork.plans.discovery.authors import similar_author_names
from shelfwork.plans.discovery.baskets import bought_together, similar_books_by_buyers
from shelfwork.plans.loading.cleaning import clean_catalog
from shelfwork.sources.store import Store
from shelfwork.specs import load_spec_sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_row_counts,
    sample_dir,
    work_done,
)


def brute_force_near_pairs(texts_df):
    return (
        texts_df.toDF("first")
        .crossJoin(texts_df.toDF("second"))
        .selectExpr("*", "levenshtein(first, second) AS distance")
        .filter("first < second AND distance <= 2")
    )


def write_basket_export(
    export, basket_items: dict[int, list[int]], books: int, **tables
) -> str:
    """Write an export with one ISBN per book, using each basket ID as both invoice and user ID."""
    line_items = [
        (basket_id, book)
        for basket_id, book_ids in basket_items.items()
        for book in book_ids
    ]
    return export(
        books=[(book, f"Tomo {book}") for book in range(books)],
        editions=[(str(book), book) for book in range(books)],
        sales=[
            (n, basket_id, basket_id, str(book))
            for n, (basket_id, book) in enumerate(line_items)
        ],
        **tables,
    )


def test_near_duplicate_pairs_match_brute_force_for_random_edits(spark, any_size):
    rng = random.Random(0)
    alphabet = "abé \U0001f4da"
    texts = {""}
    for length in [*range(12), 25, 60, 400] * 2:
        original = "".join(rng.choices(alphabet, k=length))
        for num_edits in (0, 1, 1, 2, 2, 2, 2, 3):
            text = original
            for _ in range(num_edits):
                pos = rng.randrange(len(text) + 1)
                text = (
                    text[:pos]
                    + rng.choice(["", *alphabet])
                    + text[pos + rng.randrange(2) :]
                )
            texts.add(text)
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert collect_row_counts(find_near_duplicate_pairs(df)) == collect_row_counts(
        brute_force_near_pairs(df)
    )


def test_near_duplicate_pairs_match_brute_force_for_common_prefix(spark, any_size):
    df = spark.range(700).selectExpr(
        "concat('Ana de Sol ', conv(id * id * 31 % 46656, 10, 36))"
    )
    assert collect_row_counts(
        find_near_duplicate_pairs(df.distinct())
    ) == collect_row_counts(brute_force_near_pairs(df.distinct()))


def test_similar_author_names_match_brute_force_on_sample_catalog(spark):
    data_dir = sample_dir("sf0.01")
    names_df = clean_catalog(spark, data_dir).select("author_name").dropna()
    name_counts = dict(names_df.groupBy("author_name").count().collect())
    near_pairs = brute_force_near_pairs(names_df.distinct()).collect()
    expected = [
        (a, b, distance, name_counts[a], name_counts[b])
        for a, b, distance in near_pairs
    ]
    assert expected
    assert_rows(similar_author_names(spark, data_dir), expected)


@pytest.mark.parametrize("bulk_order", [0, 4, 20])
def test_bought_together_matches_spec_for_any_bulk_order_threshold(
    spark, export, bulk_order
):
    rng = random.Random(bulk_order)
    sizes = [60, 55, 55, 30, 12, 8, 8, *rng.choices([1, 2, 3, 4, 5], k=80)]
    data_dir = write_basket_export(
        export, {n: rng.sample(range(70), k) for n, k in enumerate(sizes)}, books=70
    )
    store = Store(spark, data_dir)
    actual_df = baskets.bought_together(
        store.sales, store.editions, bulk_order=bulk_order
    )
    assert_matches_sql(actual_df, load_spec_sql("bought_together"), data_dir)


def test_two_full_catalog_orders_do_not_cause_pair_explosion(spark, export):
    num_books = 50_000
    data_dir = write_basket_export(
        export, {1: range(num_books), 2: range(num_books), 3: [40, 41]}, num_books
    )
    actual_df = (
        bought_together(spark, data_dir, top=2)
        .filter("book_id IN (0, 40)")
        .drop("confidence")
    )
    assert_rows(actual_df, [(0, 1, 1, 2), (0, 2, 2, 2), (40, 1, 41, 3), (40, 2, 0, 2)])


def test_full_catalog_buyer_is_counted_without_pair_explosion(spark, export):
    num_books = 30_000
    basket_items = {4 * book + n: [book] for book in range(num_books) for n in range(4)}
    basket_items |= {-1: range(num_books), 0: [0, 9], 36: []}
    assert_rows(
        similar_books_by_buyers(
            spark, write_basket_export(export, basket_items, num_books)
        ),
        [(0, 9, 2, 0.25)],
    )


def test_overlapping_bulk_orders_do_not_shuffle_all_pairs(spark, export):
    rng, num_books = random.Random(0), 4000
    basket_items = {n: rng.sample(range(num_books), num_books // 2) for n in range(16)}
    with work_done(spark) as metrics:
        actual_counts = collect_row_counts(
            bought_together(
                spark, write_basket_export(export, basket_items, num_books)
            ).drop("confidence")
        )
    assert metrics["shuffled"] + metrics["wrote"] < num_books**2 / 8

    incidence_matrix = np.zeros((num_books, len(basket_items)), np.float32)
    for invoice_id, book_ids in basket_items.items():
        incidence_matrix[book_ids, invoice_id] = 1
    cooccurrence = (incidence_matrix @ incidence_matrix.T).astype(int) * ~np.eye(
        num_books, dtype=bool
    )
    top_books = np.argsort(-cooccurrence, axis=1, kind="stable")[:, :5]
    assert set(actual_counts) == {
        (book, rank, other_book, cooccurrence[book, other_book])
        for book in range(num_books)
        for rank, other_book in enumerate(top_books[book], start=1)
        if cooccurrence[book, other_book] > 1
    }


def test_two_full_catalog_buyers_do_not_shuffle_all_pairs(spark, export):
    num_books = 6000
    basket_items = {4 * book + n: [book] for book in range(num_books) for n in range(4)}
    basket_items |= {-1: range(num_books), -2: range(num_books), 0: [0, 9], 36: []}
    with work_done(spark) as metrics:
        actual_df = similar_books_by_buyers(
            spark, write_basket_export(export, basket_items, num_books)
        )
        assert_rows(actual_df, [(0, 9, 3, 1 / 3)])
    assert metrics["shuffled"] < 100 * num_books


@pytest.mark.parametrize("collector", [0, 6, 20])
def test_similar_books_match_spec_for_any_heavy_buyer_threshold(
    spark, export, collector
):
    rng = random.Random(collector)
    sizes = [60, 55, 55, 30, 22, 12, 8, 8, *rng.choices([1, 2, 3, 4, 7], k=60)]
    data_dir = write_basket_export(
        export, {n: rng.sample(range(70), k) for n, k in enumerate(sizes)}, books=70
    )
    store = Store(spark, data_dir)
    actual_df = baskets.similar_books_by_buyers(
        store.sales, store.editions, collector=collector
    )
    assert actual_df.count() > 100
    assert_matches_sql(actual_df, load_spec_sql("similar_books_by_buyers"), data_dir)


@pytest.mark.parametrize(
    ("seed", "anthology"), [(0, 9), (1, 9), (0, 3), (1, 3), (2, 1)]
)
def test_buyer_suggestions_match_spec_with_many_ties_and_coauthors(
    spark, export, seed, anthology
):
    rng = random.Random(seed)
    book_author_pairs = [
        (book, author)
        for book in range(3, 150)
        for author in rng.choices(
            "abcdefghij", [20, 12, 3, 2, *[1] * 6], k=rng.randrange(4)
        )
    ]
    for book, names in enumerate(["cdef", "efgh", "bhij"]):
        book_author_pairs += [(book, name) for name in names]
    data_dir = write_basket_export(
        export,
        {
            n: [n % 6, *rng.sample(range(150), rng.choice([0, 1, 2, 5, 120]))]
            for n in range(90)
        },
        150,
        book_authors=[(n, *pair) for n, pair in enumerate(book_author_pairs)],
        scores=[
            (n, "i", "t", rng.choice([90, 100]), n)
            for n in range(0, 150, 2 + 40 * seed)
        ],
    )
    store = Store(spark, data_dir)
    tables = (
        store.sales,
        store.editions,
        store.book_authors,
        store.books,
        store.scores,
    )
    actual_df = suggest_for_buyers(*tables, anthology=anthology)
    assert actual_df.count() > 300
    assert_matches_sql(actual_df, load_spec_sql("suggest_for_buyers"), data_dir)
