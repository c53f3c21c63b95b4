"""Tests that models beat baselines on held-out rows, avoid data leakage and handle edge cases."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from shelfwork.functions.spelling import CATALOG_RULES, standardize
from shelfwork.models.demand import forecast_month
from shelfwork.models.identities import apply_identities
from shelfwork.models.prices import predict_prices
from shelfwork.plans.learning import predictions
from shelfwork.sources.store import Store
from tests.support import assert_rows, connect_duckdb, collect_row_counts, sample_dir

PURCHASES_SQL = """
    CREATE TABLE purchases AS
        SELECT user_id, book_id, min(sale_date) < '2017-07-01' AS is_known
        FROM sold_copies JOIN editions USING (isbn)
        WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL;
    CREATE TABLE known AS FROM purchases WHERE is_known;
    CREATE TABLE unbought AS
        FROM (SELECT DISTINCT user_id FROM known)
        CROSS JOIN (SELECT book_id, count(*) AS buyers FROM known GROUP BY ALL)
        ANTI JOIN known USING (user_id, book_id);
"""


def query_single_row(data_dir, result, query):
    """Run a single-row DuckDB query on the exported tables and `result`, registered as `found`."""
    connection = connect_duckdb(data_dir)
    connection.register("found", result.toArrow())
    (row,) = connection.sql(query).fetchall()
    return row


def copy_export_replacing_column(data_dir, target_dir, table, replacement) -> str:
    """Copy the exported tables to `target_dir`, replacing one column of `table`."""
    connection = connect_duckdb(data_dir)
    for (name,) in connection.sql("SHOW TABLES").fetchall():
        columns = f"* REPLACE ({replacement})" if name == table else "*"
        connection.sql(
            f"COPY (SELECT {columns} FROM {name}) TO '{target_dir}/{name}.parquet'"
        )
    return str(target_dir)


# Overwritten prices are noise. With a third set to 45, even an oracle's error ratio is 0.8.
@pytest.mark.parametrize(
    ("a_third", "bar"), [("price", 0.5), ("9.99", 0.75), ("45", 0.8)]
)
def test_price_model_beats_median_despite_dominant_price(spark, tmp_path, a_third, bar):
    price_expr = f"if(hash(isbn) % 3 = 0 AND price IS NOT NULL, {a_third}, price)::DECIMAL(12, 2)"
    data_dir = copy_export_replacing_column(
        sample_dir("sf0.01"), tmp_path, "editions", f"{price_expr} AS price"
    )
    mae, baseline_mae = query_single_row(
        data_dir,
        predictions.predict_missing_prices(spark, data_dir),
        """SELECT avg(abs(price - predicted_price)), avg(abs(price - usual)) FROM found,
           (SELECT median(price) AS usual FROM editions ANTI JOIN found USING (isbn))""",
    )
    assert mae < bar * baseline_mae


def test_price_model_generalizes_to_unseen_feature_combinations(spark, export):
    formats = {"Tapa dura_FIRMADO": 60, "Espiral": 20, None: 30}
    publishers = {"a": 1, "b": 2}
    priced = [
        {
            "isbn": f"{info}{name}{n}X",
            "info": info,
            "editorial_name": name,
            "price": base * factor,
        }
        for info, base in formats.items()
        for name, factor in publishers.items()
        for n in range(5)
        if (info, name) != ("Espiral", "b")
    ]
    unpriced = [
        {"isbn": "new", "info": "ESPIRAL", "editorial_name": "b"},
        {"isbn": "odd", "info": "__", "editorial_name": "", "language": "\U0001f4da"},
    ]
    predicted = predictions.predict_missing_prices(
        spark, export(editions=priced + unpriced)
    )
    predicted = dict(predicted.select("isbn", "predicted_price").collect())
    assert predicted["new"] == pytest.approx(40, rel=0.05)
    assert 20 <= predicted["odd"] <= 120


def test_rare_publisher_affects_price_despite_high_cardinality(spark):
    editions = spark.range(540_001).selectExpr(
        "'Tapa dura' AS info",
        "'Inglés' AS language",
        "'Casa ' || (id DIV 2) AS editorial_name",
        "if(id = 540000, 80, 20) AS price",
    )
    test_df = editions.filter("editorial_name IN ('Casa 7', 'Casa 270000')")
    result = dict(
        predict_prices(editions, test_df).select("price", "predicted_price").collect()
    )
    assert result[20] == pytest.approx(20, rel=0.01) and result[80] > 55


def test_score_model_beats_mean_baseline(spark):
    data_dir = sample_dir("sf0.01")
    rmse, baseline_rmse = query_single_row(
        data_dir,
        predictions.predict_scores(spark, data_dir),
        """SELECT sqrt(avg((score - predicted_score) ^ 2)), sqrt(avg((score - usual) ^ 2))
           FROM found, (SELECT avg(score) AS usual FROM scores ANTI JOIN found USING (seq))""",
    )
    assert rmse < 0.85 * baseline_rmse


def test_unscored_book_falls_back_to_author_scores(spark, export):
    train = [(book, 90 if book < 4 else 20) for book in range(8) for _ in range(3)]
    data_dir = export(
        scores=[
            (5 * n + 1, "i", "t", score + n % 3, book)
            for n, (book, score) in enumerate(train)
        ]
        + [(5 * book, "i", "t", 50, book) for book in (10, 11, 12)],
        book_authors=[
            (n, n, "good" if n < 4 or n == 10 else "poor") for n in [*range(8), 10, 11]
        ],
    )
    predicted = predictions.predict_scores(spark, data_dir)
    scores = dict(predicted.select("book_id", "predicted_score").collect())
    assert scores[10] > 80 and scores[11] < 30 and scores[12] == pytest.approx(56)


def test_forecast_beats_november_average_baseline(spark):
    # At smaller scale factors, sampling noise dominates the error of any forecast.
    data_dir = sample_dir("sf0.1")
    mae, baseline_mae = query_single_row(
        data_dir,
        predictions.forecast_daily_copies(spark, data_dir),
        """SELECT avg(abs(copies - forecast)), avg(abs(copies - coalesce(usual, 0))) FROM found
           LEFT JOIN (
               SELECT language, count(*) / 30 AS usual FROM sold_copies JOIN editions USING (isbn)
               WHERE strftime(sale_date, '%Y-%m') = '2017-11' GROUP BY ALL
           ) USING (language)""",
    )
    assert mae < 0.6 * baseline_mae


def test_forecast_captures_weekly_and_yearly_seasonality_despite_outlier(spark, export):
    def get_expected_copies(day: date) -> int:
        return (9 if day.weekday() == 5 else 3) * (2 if day.month == 12 else 1)

    days = [date(2016, 1, 1) + timedelta(n) for n in range(731)]
    sale_dates = (
        [day for day in days for _ in range(get_expected_copies(day))]
        + [date(2017, 11, 8)] * 1500
        + [None]
    )
    data_dir = export(
        editions=[{"isbn": "A", "language": "Inglés"}],
        sales=[
            {"id": n, "isbn": "A", "sale_date": day} for n, day in enumerate(sale_dates)
        ],
    )
    december = predictions.forecast_daily_copies(spark, data_dir).collect()
    assert len(december) == 31
    for _, day, copies, forecast in december:
        assert copies == get_expected_copies(day) and forecast == pytest.approx(
            copies, rel=0.15
        )


@pytest.mark.parametrize(
    ("peak_years", "lowest", "highest"), [(9999, 950, 1050), (2013, 250, 400)]
)
def test_december_peaks_are_not_clipped_or_decayed(spark, peak_years, lowest, highest):
    daily_sales = spark.sql(f"""
        SELECT 'Inglés' AS language, sale_date,
               if(month(sale_date) = 12 AND year(sale_date) <= {peak_years}, 1000, 100) AS copies
        FROM explode(sequence(DATE '2012-01-01', DATE '2017-11-30')) AS days(sale_date)
    """)
    forecasts = [
        row.forecast for row in forecast_month(daily_sales, date(2017, 12, 1)).collect()
    ]
    assert lowest < sum(forecasts) / 31 < highest


def test_recommendations_beat_popularity_baseline(spark):
    data_dir = sample_dir("sf0.01")
    hits, baseline_hits = query_single_row(
        data_dir,
        predictions.recommend_from_purchases(spark, data_dir),
        f"""{PURCHASES_SQL}
        SELECT (SELECT count(DISTINCT user_id) FROM found JOIN purchases USING (user_id, book_id)),
               count(DISTINCT user_id)
        FROM (FROM unbought
              QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY buyers DESC, book_id) <= 10)
        JOIN purchases USING (user_id, book_id)""",
    )
    assert hits > 1.8 * baseline_hits


def test_recommends_up_to_ten_unpurchased_books_per_user(spark, any_size, export):
    purchased = {1: range(30), 2: range(27), 3: [29], 4: [0, 0, 1]}
    sale_lines = [(user, book) for user, books in purchased.items() for book in books]
    data_dir = export(
        editions=[(str(book), book) for book in range(40)],
        sales=[
            {"id": n, "user_id": user, "isbn": str(book), "sale_date": "2016-01-01"}
            for n, (user, book) in enumerate(sale_lines)
        ],
    )
    recommended = defaultdict(dict)
    for user, rank, book in predictions.recommend_from_purchases(
        spark, data_dir
    ).collect():
        assert (
            book < 30
            and book not in purchased[user]
            and book not in recommended[user].values()
        )
        recommended[user][rank] = book
    assert {user: sorted(books) for user, books in recommended.items()} == {
        user: list(range(1, n + 1)) for user, n in {2: 3, 3: 10, 4: 10}.items()
    }


@pytest.mark.parametrize(
    ("job", "table", "replacement", "truth"),
    [
        (
            predictions.predict_missing_prices,
            "editions",
            "if(isbn[-1] IN ('0', '5'), price + 500, price)::DECIMAL(12, 2) AS price",
            "price",
        ),
        (
            predictions.predict_scores,
            "scores",
            "if(seq % 5 = 0, 1, score) AS score",
            "score",
        ),
        (
            predictions.forecast_daily_copies,
            "sold_copies",
            "if(sale_date >= '2017-12-01', NULL, isbn) AS isbn",
            "copies",
        ),
        (
            predictions.recommend_from_purchases,
            "sold_copies",
            "if(sale_date >= '2017-07-01', NULL, isbn) AS isbn",
            "nothing",
        ),
    ],
)
def test_held_out_rows_do_not_leak_into_training(
    spark, tmp_path, job, table, replacement, truth
):
    data_dir = sample_dir("sf0.001")
    modified_dir = copy_export_replacing_column(data_dir, tmp_path, table, replacement)
    assert collect_row_counts(
        job(spark, modified_dir).drop(truth)
    ) == collect_row_counts(job(spark, data_dir).drop(truth))


@pytest.mark.parametrize(
    ("job", "lowest", "highest"),
    [
        (predictions.predict_missing_prices, 0, 1e10),
        (predictions.predict_scores, 1, 100),
        (predictions.forecast_daily_copies, 0, 1e3),
    ],
)
def test_predictions_stay_in_range_on_edge_cases(
    spark, large, awkward_dir, job, lowest, highest
):
    predicted = [row[-1] for row in job(spark, awkward_dir).collect()]
    assert predicted and all(
        math.isfinite(p) and lowest <= p <= highest for p in predicted
    )


@pytest.mark.parametrize(
    "job",
    [
        predictions.predict_missing_prices,
        predictions.predict_scores,
        predictions.forecast_daily_copies,
        predictions.recommend_from_purchases,
        predictions.resolve_author_identities,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_entity_resolution_reproduces_manual_rules(spark):
    identities = predictions.resolve_author_identities(spark, sample_dir("sf0.01"))
    canonical_names = {rule.standard for rule in CATALOG_RULES.authors}
    comparison = identities.select(
        "person", standardize("author_name", CATALOG_RULES.authors)
    )
    labeled_rows = [row for row in comparison.collect() if row[1] in canonical_names]
    pair_matches = [
        (a[0] == b[0], a[1] == b[1]) for a, b in combinations(labeled_rows, 2)
    ]
    assert (True, False) not in pair_matches
    assert canonical_names <= {person for person, _ in labeled_rows}
    assert pair_matches.count((True, True)) >= 0.9 * sum(
        is_match for _, is_match in pair_matches
    )


def test_entity_resolution_precision_and_recall_on_synthetic_catalog(spark, export):
    # Generate fictional names from a small vocabulary so that many share tokens.
    rng = random.Random(0)
    syllables = [consonant + vowel for consonant in "bdlmnrstv" for vowel in "aeiou"]
    words = ["".join(rng.choices(syllables, k=3)).title() for _ in range(330)]
    people = [(rng.choice(words[:30]), *rng.sample(words[30:], 2)) for _ in range(400)]
    labels, rows = {}, []
    for n, (given_name, first_surname, second_surname) in enumerate(people):
        variants = [
            f"{first_surname} {second_surname}, {given_name}",
            f"{given_name} {first_surname}-{second_surname}".upper(),
            f"{given_name} {first_surname} {second_surname[:2] + second_surname[3:]}",
            f"{given_name[0]}. {first_surname} {second_surname}",
            f"{given_name} {first_surname}",
        ]
        canonical_name, coauthor = " ".join(people[n]), " ".join(rng.choice(people))
        spellings = [
            canonical_name,
            canonical_name,
            *rng.sample(variants, rng.randrange(3)),
        ]
        labels |= dict.fromkeys(spellings, canonical_name)
        rows += [
            {"author_name": name, "book_name": f"Tomo {n}", "isbn": f"{n}-{edition}"}
            for edition, author in enumerate(spellings)
            for name in (author, coauthor)
        ]

    def get_matches(person_by_name: dict[str, str]) -> set[tuple[str, str]]:
        return {
            (a, b)
            for a, b in combinations(sorted(labels), 2)
            if person_by_name[a] == person_by_name[b]
        }

    identities = predictions.resolve_author_identities(spark, export(books_raw=rows))
    predicted = get_matches(dict(identities.select("author_name", "person").collect()))
    correct = predicted & get_matches(labels)
    assert len(correct) > 0.97 * len(predicted) and len(correct) > 0.95 * len(
        get_matches(labels)
    )


def test_merges_name_variants_but_not_people_with_similar_names(
    spark, any_size, export
):
    # All names are fictional.
    credits = [
        *[("Maribel Ontaro Quesel", "Uno", isbn) for isbn in "abc"],
        ("Ontaro Quesel, Maribel", "Dos", "d"),
        ("Maribel Ontaro Qesel", "Tres", "e"),
        ("M. Ontaro Quesel", "Uno", "f"),
        *[("Rodolfo Ontaro Quesel", "Uno", isbn) for isbn in "ab"],
        ("Maribel Vindas Lopra", "Uno", "g"),
        *[(f"{c * 5} {c * 8}", c, c * 2) for c in "abcdefghijklnopqrstuvwxyz"],
    ]
    data_dir = export(
        books_raw=[{"author_name": n, "book_name": t, "isbn": i} for n, t, i in credits]
        + [()]
    )
    identities = predictions.resolve_author_identities(spark, data_dir)
    assert_rows(
        identities.filter("author_name != person").select("author_name", "person"),
        [(name, "Maribel Ontaro Quesel") for name, _, _ in credits[3:6]],
    )
    resolved = apply_identities(Store(spark, data_dir).books_raw, identities)
    assert collect_row_counts(resolved, "author_name")[("Maribel Ontaro Quesel",)] == 6
