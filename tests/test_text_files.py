"""Tests for TSV files and sales feeds. The malformed lines are synthetic test data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path
from shelfwork.plans.trading.feed import read_sales_feed
from shelfwork.sources import tsv
from tests.support import assert_rows


def test_latin1_characters_round_trip_through_export_and_staging(spark, out_dir):
    writable_chars = [chr(code) for code in range(256) if chr(code) not in "\t\r\n"]
    valid_rows = [(c, f" {c}{c}x{c} ") for c in writable_chars] + [
        (None, None),
        ('"a"', "\\N"),
    ]
    invalid_rows = [
        ("a\tb", None),
        ("a", "b\r"),
        ("\n", "b"),
        ("Ā", "b"),
        ("a", "\U0001f4da"),
    ]
    df = spark.createDataFrame(valid_rows + invalid_rows, "one string, two string")
    assert_rows(
        tsv.export_tsv(df, out_dir), [(*row, "unwritable") for row in invalid_rows]
    )
    staged_df = tsv.read_staging_tsv(spark, out_dir, ["one", "two"], header=True)
    assert_rows(staged_df.drop("line"), [(*row, None) for row in valid_rows])
    assert all(
        path.read_bytes().startswith(b"one\ttwo\n")
        for path in Path(out_dir).glob("part-*")
    )


def test_doubles_and_decimals_are_written_with_six_decimal_places(spark, out_dir):
    df = spark.createDataFrame(
        [
            ("é", 2**62, 2.3, Decimal("0.00"), date(2018, 3, 7)),
            ("", None, None, None, None),
        ],
        "text string, whole bigint, real double, money decimal(12,2), day date",
    )
    tsv.export_tsv(df.coalesce(1), out_dir, header=False)
    (part_file,) = Path(out_dir).glob("part-*")
    assert part_file.read_bytes().splitlines() == [
        b"\xe9\t4611686018427387904\t2.300000\t0.000000\t2018-03-07",
        b"\t\t\t\t",
    ]


def test_read_sales_feed_continues_after_malformed_lines(spark, tmp_path):
    malformed_lines = [
        "",
        "1 2 A",
        "1 2 A 2018-02-30",
        "x 2 A 2018-1-1",
        "1 2 A 2018-1-1 extra",
    ]
    path = tmp_path / "feed.txt"
    path.write_text(
        "\n".join([*malformed_lines, " 007\t 2  ñ-1\t2018-3-7 "]), encoding="utf-8"
    )
    assert_rows(
        read_sales_feed(spark, str(path)).drop("line"),
        [(None, None, None, None, "malformed")] * 5
        + [(7, 2, "ñ-1", date(2018, 3, 7), None)],
    )
