"""Tests that lookups by a DataFrame of keys match a join and skip most unrelated data."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwork.operators import key_sets
from shelfwork.operators.key_sets import filter_by_keys
from shelfwork.operators.lookups import lookup
from shelfwork.plans.loading import archives
from shelfwork.plans.scoring import scores
from shelfwork.plans.trading import requests
from shelfwork.sources import layout, tables
from shelfwork.sources.layout import TableLayout
from shelfwork.sources.store import Store
from shelfwork.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    count_files_read,
    collect_row_counts,
    settings,
    work_done,
)

TITLE_LAYOUT = TableLayout("title", buckets=16)


@pytest.fixture(params=["listed", "covered"])
def any_number_of_keys(request, monkeypatch):
    """Run a test once with keys inlined as literals and once with the literal limit exceeded."""
    if request.param == "covered":
        monkeypatch.setattr(key_sets, "MOST_LISTED", 1)


def make_lookup_keys(spark, values, data_type):
    return spark.createDataFrame([(value,) for value in values], f"wanted {data_type}")


def count_rows_read(spark, df) -> int:
    with work_done(spark) as metrics:
        df.select("*").collect()
    return metrics["read"]


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            "string",
            ["", " ", "a", "A", "it's", "\\", "${x}", "\0", "é", "é", "\U0001f4da"],
        ),
        ("bigint", [-(2**63), -1, 0, 2**53, 2**53 + 1, 2**63 - 2, 2**63 - 1]),
        ("date", [date(1900, 1, 1), date(2018, 1, 1), date(2018, 1, 2)]),
    ],
)
def test_keys_match_exactly(spark, any_size, any_number_of_keys, kind, values):
    df = spark.createDataFrame(
        list(enumerate([None, *values] * 2)), f"n int, key {kind}"
    )
    keys_df = make_lookup_keys(spark, [None, *values[::2] * 2], kind)
    expected = [row for row in collect_row_counts(df) if row[1] in values[::2]]
    assert_rows(filter_by_keys(df, "key", keys_df), expected)
    assert_rows(filter_by_keys(df, "key", keys_df.filter("wanted IS NULL")), [])


def test_keys_are_cast_to_column_type(spark):
    df = spark.range(9).selectExpr("int(id) AS n")
    assert_rows(
        filter_by_keys(df, "n", make_lookup_keys(spark, ["7", "x"], "string")), [(7,)]
    )
    assert_rows(
        filter_by_keys(df, "n", make_lookup_keys(spark, [1.5, 2.0, 1e30], "double")),
        [(2,)],
    )


def test_large_key_set_with_outliers_skips_unmatched_files(spark, large, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(200_000, numPartitions=40).selectExpr(
        "id", "-id AS other"
    ).write.parquet(path)
    keys = [3, 70_001, *range(196_000, 200_000, 2), 10**18]
    result = lookup(
        spark.read.parquet(path),
        "id",
        make_lookup_keys(spark, keys, "bigint"),
        ["other"],
    )
    assert_rows(result, [(key, -key) for key in keys[:-1]])
    assert count_rows_read(spark, result) <= 3 * 5000 + len(keys)


def test_large_string_key_set_with_outliers_skips_unmatched_files(
    spark, large, tmp_path
):
    path = str(tmp_path / "rows")
    base = 9_780_000_000_000
    df = spark.range(200_000, numPartitions=40).selectExpr(
        f"string({base} + id) AS isbn", "id"
    )
    df.write.parquet(path)
    expected = [(str(base + n), n) for n in (3, 70_001, *range(196_000, 200_000, 2))]
    keys = ["", "0X", "978", "none", *(isbn for isbn, _ in expected)]
    result = lookup(
        spark.read.parquet(path),
        "isbn",
        make_lookup_keys(spark, keys, "string"),
        ["id"],
    )
    assert_rows(result, expected)
    assert count_rows_read(spark, result) <= 3 * 5000 + len(keys)


@pytest.mark.parametrize("shared", ["", "é" * 31, "x" * 100])
def test_key_ranges_cover_arbitrary_unicode_keys(spark, shared):
    rng = random.Random(len(shared))
    alphabet = "\0 'aZ\x7féè\uffff\U0001f4da"
    values = {
        shared + "".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(4000)
    }
    df = make_lookup_keys(spark, {"", *values}, "string")
    key_set = key_sets.build_key_set(df, "wanted", df)
    assert len(values) > key_sets.MOST_LISTED
    assert collect_row_counts(key_set.narrow(df, "wanted")) == collect_row_counts(df)


def test_lookup_by_date_dataframe_prunes_partitions(spark, any_number_of_keys, out_dir):
    df = spark.range(2000).selectExpr("id", "DATE '1969-12-22' + int(id % 20) AS day")
    tables.append_clustered(df, out_dir, TableLayout("day"))
    days = [date(1, 1, 1), date(1969, 12, 23), date(1970, 1, 9)]
    result = tables.lookup_table(spark, out_dir, make_lookup_keys(spark, days, "date"))
    assert collect_row_counts(result) == collect_row_counts(
        df.filter("id % 20 IN (1, 18)")
    )
    assert count_rows_read(spark, result) <= 200 + len(days)


def test_lookup_by_key_dataframe_prunes_buckets(
    spark, any_size, any_number_of_keys, out_dir
):
    df = spark.range(4000).selectExpr("id", "concat('Tomo ', id % 1999) AS title")
    tables.append_clustered(df, out_dir, TITLE_LAYOUT)
    expected = df.filter("pmod(hash(title), 16) IN (2, 11)")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = tables.lookup_table(spark, out_dir, expected.select("title"))
        files_read = count_files_read(result)
    bucket_files = [
        path
        for n in (2, 11)
        for path in Path(out_dir).rglob(f"key_bucket={n}/*.parquet")
    ]
    assert files_read == len(bucket_files) < len(result.inputFiles()) / 4

    # Corrupt all other files to verify that they are also skipped with adaptive execution enabled.
    for path in set(Path(out_dir).rglob("*.parquet")) - set(bucket_files):
        path.write_text("deliberately damaged by this test")
    assert collect_row_counts(
        tables.lookup_table(spark, out_dir, expected.select("title"))
    ) == collect_row_counts(expected)


def test_lookup_by_key_dataframe_prunes_partitions(spark, any_number_of_keys, out_dir):
    df = spark.range(2000).selectExpr("id", "int(id % 20) AS score")
    tables.append_clustered(df, out_dir, TableLayout("score"))
    result = tables.lookup_table(
        spark, out_dir, make_lookup_keys(spark, [1, 18, 99], "bigint")
    )
    assert collect_row_counts(result) == collect_row_counts(
        df.filter("score IN (1, 18)")
    )
    assert count_rows_read(spark, result) <= 200 + 3


def test_bloom_filters_skip_row_groups_after_many_appends(spark, out_dir, monkeypatch):
    monkeypatch.setattr(layout, "_ROW_GROUP_ROWS", 200)
    df = spark.range(48_000).selectExpr("id", "md5(string(id)) AS title")
    for batch in range(12):
        tables.append_clustered(
            df.filter(f"id % 12 = {batch}"), out_dir, TableLayout("title", 2)
        )
    bloom_stats = duckdb.sql(f"""
        SELECT count(*), count(bloom_filter_offset), max(bloom_filter_length)
        FROM parquet_metadata('{out_dir}/**/*.parquet') WHERE path_in_schema = 'title'
    """)
    ((row_group_count, filter_count, max_filter_bytes),) = bloom_stats.fetchall()
    assert row_group_count == filter_count >= 240 and max_filter_bytes < 4096

    for key_count in (1, 20):
        expected = df.filter(f"id < {key_count}")
        titles = [title for (title,) in collect_row_counts(expected, "title")]
        for keys in (titles, make_lookup_keys(spark, titles, "string")):
            result = tables.lookup_table(spark, out_dir, keys)
            assert collect_row_counts(result) == collect_row_counts(expected)
            assert count_rows_read(spark, result) <= 201 * key_count
    spark.conf.set("parquet.filter.bloom.enabled", "true")
    with settings(spark, {"parquet.filter.bloom.enabled": "false"}):
        assert (
            count_rows_read(spark, tables.lookup_table(spark, out_dir, titles[:1]))
            > 200 * 9
        )


def test_reclustering_archive_preserves_rows(spark, out_dir):
    df = spark.range(900).selectExpr(
        "id % 450 AS id", "string(nullif(id % 50, 0)) AS title"
    )
    for batch in range(3):
        tables.append_clustered(
            df.filter(f"id % 3 = {batch}"), out_dir, TableLayout("title", 2)
        )
    appended = tables.scan_table(spark, out_dir)
    compacted = archives.rearrange_table(spark, out_dir, "title", 2)
    assert len(compacted.inputFiles()) < len(appended.inputFiles()) / 2
    assert (
        collect_row_counts(compacted)
        == collect_row_counts(appended)
        == collect_row_counts(df)
    )

    assert collect_row_counts(
        archives.rearrange_table(spark, out_dir, "id", 8)
    ) == collect_row_counts(df)
    tables.append_clustered(df.filter("id = 7"), out_dir, TableLayout("id", 8))
    result = tables.lookup_table(spark, out_dir, [7])
    assert_rows(result, [(7, "7")] * 4)
    assert count_rows_read(spark, result) < 900 / 4


def test_archive_lookup_reads_keys_from_file(spark, awkward_dir, tmp_path, out_dir):
    archive = archives.append_clustered(
        spark, awkward_dir, out_dir, key="book_id", buckets=4
    )
    keys = sorted(book_id for (book_id,) in collect_row_counts(archive, "book_id"))[:3]
    (tmp_path / "keys").write_text("\n".join([*map(str, keys), "no number"]))
    result = archives.lookup_table(spark, out_dir, keys_path=str(tmp_path / "keys"))
    assert collect_row_counts(result) == collect_row_counts(
        archive.filter(F.col("book_id").isin(keys))
    )


def test_requests_avoid_full_scans_of_clustered_store(spark, export, out_dir):
    discount_terms = {"discount": 5, "start_date": "2018-1-1", "end_date": "2018-1-2"}
    data_dir = export(
        editions=[{"isbn": f"I{n}", "price": n} for n in range(8000)],
        users=[{"id": n, "nick": f"reader{n}"} for n in range(8000)],
        requests=[
            {
                "seq": 1,
                "command": "buy add",
                "nick": "reader7",
                "isbns": ["I5 ", "none"],
            },
            {"seq": 2, "command": "sale", "isbns": ["I5"], **discount_terms},
        ],
    )
    for _ in range(2):
        requests.lookup_clustered(spark, data_dir, out_dir)
    assert Warehouse(spark, out_dir).version == 1
    with work_done(spark) as metrics:
        lines = collect_row_counts(
            requests.add_purchases(spark, out_dir, out_dir), "user_id", "price"
        )
        requests.add_discounts(spark, out_dir, out_dir)
        matches = collect_row_counts(
            requests.lookup(spark, out_dir), "kind", "id", "amount"
        )
    assert set(lines) == {(7, 5), (7, None)}
    assert set(matches) == {("discount", 1, 5), ("price", None, 5), ("user", 7, None)}
    assert metrics["read"] < 3000 and Store(spark, out_dir).is_arranged(
        "discounts", "isbn"
    )


def test_earlier_scores_include_newly_added_scores(spark, export, out_dir):
    data_dir = export(
        books=[(1, "Alpha")],
        editions=[("A", 1)],
        scores=[(1, "A", "Alpha", 50, 1), (2, "B", "Beta", 10, 2)],
        requests=[{"seq": 5, "command": "score", "title": "Alpha", "score": 70}],
    )
    assert_rows(
        scores.earlier_scores(spark, data_dir, out_dir), [(5, "Alpha", 70, 1, 50, 50)]
    )
    scores.add_scores(spark, data_dir, out_dir)
    assert_rows(
        scores.earlier_scores(spark, data_dir, out_dir), [(5, "Alpha", 70, 2, 60, 70)]
    )
