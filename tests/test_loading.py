"""Tests for loading raw files into a store usable by downstream jobs. All people are fictional."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest

from shelfwork.functions.money import cast_decimals_to_double
from shelfwork.plans.loading import load, merges, tables
from shelfwork.plans.reports import questions, sales
from shelfwork.plans.scoring.scores import add_scores, score_match
from shelfwork.plans.scoring.suggestions import suggest
from shelfwork.plans.trading.requests import add_purchases
from shelfwork.sources.generator import ROWS_PER_UNIT, generate_tables
from shelfwork.sources.store import Store
from shelfwork.sources.warehouse import Warehouse
from tests.support import assert_rows, failing_commits, collect_row_counts

RAW_DELIVERY = {
    "books_raw": """
        Autor|Titulo|Formato|Paginas|Editorial|Fecha|Idioma|ISBN
        Ordano Vélquez B.|Alpha|Libro de cartón|1|Pub |2001-01-01|Español|A1
        ORDANO VELQUEZ|Alpha|Turtleback|1|Pub |0000-00-00|Español|A1
        Ordano Velquez|Alpha|Turtleback|1|Pub|2001-01-01|Inglés|A2
        Tarmo de Zuel|Beta|Tapa blanda|1|Pub|0000-00-00|Inglés|B1
        Ulmiel Brontaza|Beta|Tapa blanda|1|Pub|0000-00-00|Inglés|B1
        |Gamma|Tapa dura|1|Pub|1999-05-05||C1
        TARMO DE ZUEL|Delta|Tapa dura|1|Pub||Español|D1
        cut off|here
    """,
    "prices_raw": "ISBN|Precio\nA1|10,00\nA2|4,39\nB1|\nC1|7,50\nD1|1,00",
    "users_raw": "uid|nick|name|||\n1|ana|Ana|||\n2|bo|Bo|||\n003|cy|Cy|||\nx|di|Di|||",
    "sales_raw": """
        1|1|A1|2018-1-1
        1|1|A2|2018-1-1
        2|2|B1|2018-1-2
        3||A1|
        4|2|ZZ|2018-1-3
        5|9|D1|2018-1-3
        6||A1|soon
    """,
}
AUTHOR = "Ordano Velquez-Brumar"
TODAY = date(2017, 10, 31)


def deliver(directory, **overrides: str) -> str:
    """Write `RAW_DELIVERY` as TSV files, applying any per-table content overrides."""
    for table, text in (RAW_DELIVERY | overrides).items():
        lines = [line.strip().replace("|", "\t") for line in text.splitlines()]
        (directory / f"{table}.tsv").write_text("\n".join(lines), encoding="iso-8859-1")
    return str(directory)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Retry a load after a failed commit and return the store directory and load summary."""
    delivery_dir = deliver(tmp_path_factory.mktemp("delivery"))
    out_dir = str(tmp_path_factory.mktemp("store"))
    with failing_commits(), pytest.raises(OSError, match="stopped"):
        load.load_bookstore(spark, delivery_dir, out_dir)
    assert Warehouse(spark, out_dir).tables() == []
    return out_dir, load.load_bookstore(spark, delivery_dir, out_dir)


def test_load_summary_covers_all_eight_tables(loaded):
    amounts = {"editions": 21.89, "sales": 25.39, "users": 14.39}
    counts = {
        "authors": 4,
        "books": 5,
        "relations": 4,
        "editions": 4,
        "users": 3,
        "sales": 5,
    }
    counts |= {"payment_methods": 3, "discounts": 0}
    assert_rows(
        loaded[1], ((table, n, amounts.get(table)) for table, n in counts.items())
    )


def test_loaded_tables_match_expected_rows(spark, loaded):
    warehouse = Warehouse(spark, loaded[0])
    assert not [table for table in warehouse.tables() if table.endswith("_raw")]
    assert_rows(
        warehouse.read("relations"), [(1, 1, 3), (2, 2, 3), (3, 3, 2), (4, 3, 4)]
    )
    assert_rows(
        cast_decimals_to_double(warehouse.read("editions")).select(
            "isbn", "book_id", "price", "info"
        ),
        [
            ("A1", 1, 10.0, "Libro de bolsillo"),
            ("A2", 1, 4.39, "Tapa dura"),
            ("B1", 3, None, "Tapa blanda"),
            ("C1", 4, 7.5, "Tapa dura"),
        ],
    )
    assert_rows(
        warehouse.read("users").select("id", "expenses"),
        [(1, Decimal("14.39")), (2, None), (3, None)],
    )
    assert_rows(
        warehouse.read("payment_methods"),
        [(0, "Credit Card"), (1, "Cash"), (2, "Bitcoin")],
    )


def test_load_reports_rejected_rows_and_foreign_key_violations(spark, loaded):
    warehouse = Warehouse(spark, loaded[0])
    assert_rows(
        warehouse.read("rejected_rows"),
        [
            ("books_raw", "cut off\there", "field_count"),
            ("users_raw", "x\tdi\tDi\t\t\t", "bad_id"),
            ("sales_raw", "6\t\tA1\tsoon", "bad_date"),
        ],
    )
    assert_rows(
        warehouse.read("constraint_report").filter("violations > 0"),
        [("sales", "isbn", "foreign_key", 1), ("sales", "user_id", "foreign_key", 1)],
    )


def test_load_can_merge_author_variants_not_covered_by_rules(spark, tmp_path, out_dir):
    names = ["Ana Vindas", "Ana Vindas", "VINDAS, ANA"]
    catalog = "\n".join(f"{name}|Alpha||||2001-01-01||A1" for name in names)
    load.load_bookstore(
        spark, deliver(tmp_path, books_raw=catalog), out_dir, learn_authors=True
    )
    assert_rows(Warehouse(spark, out_dir).read("authors"), [(1, "Ana Vindas")])


def test_load_rejects_store_already_in_use(spark, empty_dir, out_dir):
    add_scores(spark, empty_dir, out_dir)
    with pytest.raises(ValueError, match="in use"):
        load.load_bookstore(spark, empty_dir, out_dir)


def test_business_questions_on_loaded_store(spark, loaded, out_dir):
    answers = questions.business_questions(
        spark, loaded[0], out_dir, title="Alpha", author=AUTHOR, publisher="Pub "
    )
    numbers = [
        ("1a", 2),
        ("1b", 2),
        ("2", 3),
        ("3", 0),
        ("5", 4),
        ("6", 2),
        ("9", 2),
        ("9", 3),
    ]
    amounts = [("4a", 20.0), ("4b", 24.39), ("7", 4.39)]
    assert_rows(
        answers.select("question", "number", "amount"),
        [(q, n, None) for q, n in numbers]
        + [(q, None, amount) for q, amount in amounts],
    )
    warehouse = Warehouse(spark, out_dir)
    answers_dir = warehouse.folder("answers", *warehouse.parts("answers"))
    assert spark.read.parquet(f"{answers_dir}/question=4b").first().amount == Decimal(
        "24.39"
    )


def test_loaded_store_accepts_purchases_and_scores(spark, loaded, out_dir):
    title_scores = [
        ("Alpha", 100),
        ("Beta", 100),
        ("Gamma", 31),
        ("Alpha", 100),
        ("Delta", 50),
    ]
    requests = spark.createDataFrame(
        [(n, "score", None, None, *score) for n, score in enumerate(title_scores)]
        + [(9, "buy add", "cy", ["C1"], None, None)],
        "seq bigint, command string, nick string, isbns array<string>, title string, score int",
    )
    with Warehouse(spark, out_dir).transaction() as transaction:
        transaction.append("requests", requests)
    assert_rows(
        add_purchases(spark, loaded[0], out_dir), [(9, 1, 6, 6, 3, "C1", 7.5, None)]
    )
    reasons = collect_row_counts(add_scores(spark, loaded[0], out_dir), "reason")
    assert reasons == {(None,): 4, ("no_edition",): 1}
    assert score_match(spark, out_dir, "Alpha").count() == 6
    assert [tuple(row) for row in suggest(spark, out_dir).collect()] == [
        (0, 1, AUTHOR, "Alpha"),
        (1, 1, "Nesiro Tarmo Zuel", "Beta"),
        (1, 2, "Ulmiel de Brontaza Quevel", "Beta"),
        (3, 1, AUTHOR, "Alpha"),
    ]


def test_build_sales_quarantines_invalid_rows_with_raw_values(spark, export, out_dir):
    data_dir = export(
        sales_raw=[("x", "1", "A", None), ("1", "1.0", "A ", "y"), (None, None, "A")]
    )
    tables.build_sales(spark, data_dir, out_dir)
    assert_rows(
        Store(spark, out_dir).table("rejected_sales_raw"),
        [
            ("x", "1", "A", None, "bad_invoiceid"),
            ("1", "1.0", "A ", "y", "bad_user_id"),
        ],
    )


def test_merge_price_list_is_idempotent(spark, export, out_dir):
    data_dir = export(
        editions=[{"isbn": "A", "price": 5, "info": "kept"}, {"isbn": "B", "price": 7}],
        prices_raw=[("A ", "6,5"), ("A", "9"), ("B", "cheap"), ("Z", "1")],
    )
    merges.merge_price_list(spark, data_dir, out_dir)
    assert_rows(
        merges.merge_price_list(spark, data_dir, out_dir),
        [
            ("A", 6.5, 6.5, "kept"),
            ("B", 7.0, 7.0, "kept"),
            ("Z", None, None, "unknown"),
        ],
    )
    store = Store(spark, out_dir)
    editions = store.editions.select("isbn", "price", "info")
    assert_rows(editions, [("A", 6.5, "kept"), ("B", 7, None)])
    assert_rows(
        store.table("rejected_prices_raw"),
        [("B", "cheap", "bad_price"), ("Z", "1", "unknown_isbn")],
    )


def test_merge_users_is_idempotent(spark, awkward_dir, out_dir):
    first = merges.merge_users(spark, awkward_dir, out_dir)
    second = merges.merge_users(spark, awkward_dir, out_dir)
    assert set(collect_row_counts(second, "status")) == {("kept",)}
    assert collect_row_counts(
        cast_decimals_to_double(Store(spark, out_dir).users)
    ) == collect_row_counts(first.drop("status"))


def test_merge_catalog_reuses_books_and_deduplicates_author_credits(
    spark, export, out_dir
):
    incoming = [
        ("Ana", "Old", "N1"),
        ("Bo", "Old", "N1"),
        ("Cy", "New", "N2"),
        ("Cy", "New", "N3"),
    ]
    data_dir = export(
        books=[(7, "Old", "2001-01-01")],
        book_authors=[(3, 7, "Ana")],
        editions=[("O1", 7)],
        books_raw=[
            {
                "author_name": name,
                "book_name": title,
                "publication_date": "2001-1-1",
                "isbn": isbn,
            }
            for name, title, isbn in [*incoming, ("Di", "Other", "O1")]
        ],
        prices_raw=[("N1",), ("N2",), ("N3",), ("O1",)],
    )
    assert merges.merge_catalog(spark, data_dir, out_dir).count() == 3
    assert merges.merge_catalog(spark, data_dir, out_dir).count() == 0
    store = Store(spark, out_dir)
    assert_rows(store.books.select("id", "title"), [(7, "Old"), (8, "New")])
    editions = store.editions.select("isbn", "book_id")
    assert_rows(editions, [("O1", 7), ("N1", 7), ("N2", 8), ("N3", 8)])
    assert_rows(store.book_authors, [(3, 7, "Ana"), (4, 7, "Bo"), (5, 8, "Cy")])


def test_check_constraints_counts_duplicate_and_null_keys(spark, export):
    data_dir = export(books=[(1, "a"), (1, "b"), (None, None), (2, "é" * 513)])
    assert_rows(
        load.check_constraints(spark, data_dir)
        .filter("violations > 0")
        .drop("table_name"),
        [("id", "primary_key", 3), ("title", "not_null", 1), ("title", "length", 1)],
    )


@pytest.fixture(scope="module")
def generated(spark, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("generated"))
    load.generate_store(spark, out_dir, size=200, seed=3, today=TODAY)
    return out_dir


def test_generated_store_has_expected_row_counts_and_distributions(spark, generated):
    warehouse = Warehouse(spark, generated)
    assert {
        table: warehouse.read(table).count() / 200 for table in ROWS_PER_UNIT
    } == ROWS_PER_UNIT
    ranges = {
        "user_id": (0, 1999),
        "product_id": (0, 7999),
        "CAST(price AS double)": (8.5, 54.3),
        "discount_id": (0, 799),
        "payment_method": (0, 3),
        f"datediff(sale_date, '{TODAY}')": (0, 10_000),
    }
    means = {expr: (low + high) / 2 for expr, (low, high) in ranges.items()}
    means |= {"int(user_id IS NULL)": 3 / 13, "int(discount_id IS NULL)": 1 / 3}
    for expr, expected in means.items():
        aggregates = (
            f"{agg}({expr})" for agg in ("min", "max", "avg", "stddev", "count")
        )
        minimum, maximum, mean, stddev, n = (
            warehouse.read("sales").selectExpr(*aggregates).first()
        )
        low, high = ranges.get(expr, (0, 1))
        assert low <= minimum and maximum <= high
        assert abs(mean - expected) < 5 * stddev / math.sqrt(n)


def test_generated_rows_are_deterministic_per_seed(spark, generated):
    stored = collect_row_counts(Warehouse(spark, generated).read("sales"))
    assert collect_row_counts(generate_tables(spark, 200, 3, TODAY)["sales"]) == stored
    assert collect_row_counts(generate_tables(spark, 200, 4, TODAY)["sales"]) != stored


def test_answers_by_copy_match_answers_by_isbn(spark, generated):
    filters = {"author": "Author3", "feature": "A"}
    by_isbn = questions.business_questions(spark, generated, language="EN", **filters)
    by_copy = questions.business_questions_by_copy(
        spark, generated, buyer_language="EN", revenue_language="EN", **filters
    )
    shared_questions = "question IN ('2', '3', '4b', '6', '7', '9')"
    assert collect_row_counts(by_copy.filter(shared_questions)) == collect_row_counts(
        by_isbn.filter(shared_questions), *by_copy.columns
    )
    assert (
        sales.author_sales(spark, generated).groupBy().sum("copies").first()[0]
        == 10_000
    )


def test_synthetic_store_scales_with_source_user_count(spark, export):
    data_dir = export(users=[(n,) for n in range(16)])
    assert_rows(
        load.generate_bookstore(spark, data_dir).select("id"),
        ((n,) for n in range(100)),
    )
