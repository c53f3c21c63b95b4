"""Tests for cleaning with caller-supplied spelling rules and type names."""

from __future__ import annotations

from pathlib import Path

import pytest

from shelfwork.functions.spelling import CATALOG_RULES, Rule, SpellingRules, standardize
from shelfwork.plans.loading import cleaning
from shelfwork.sources.store import Store
from tests.support import assert_rows, collect_row_counts

EXAMPLE_RULES = Path(__file__).parents[1] / "examples" / "spanish_classics_rules.json"


def test_applies_first_matching_rule_and_matches_variants_literally(spark):
    rules = [
        Rule("one", prefixes=["a.", "(b) \\"]),
        Rule("two", prefixes=["a"], equals=["c$"]),
    ]
    cases = {
        "a.x": "one",
        "(b) \\x": "one",
        "ax": "two",
        "c$": "two",
        "c$\n": "c$\n",
        None: None,
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert_rows(df.select("text", standardize("text", rules)), cases.items())


def test_standardize_is_idempotent(spark, awkward_dir):
    first_pass_df = cleaning.clean_catalog(spark, awkward_dir).select(
        "author_name", "format"
    )
    second_pass_df = first_pass_df.select(
        standardize("author_name", CATALOG_RULES.authors),
        standardize("format", CATALOG_RULES.formats),
    )
    assert collect_row_counts(second_pass_df) == collect_row_counts(first_pass_df)


def test_rules_from_file_replace_defaults(spark, export):
    rules = SpellingRules.from_json(EXAMPLE_RULES.read_text(encoding="utf-8"))
    data_dir = export(
        books_raw=[("Lope De Vega Carpio", "t", "Turtleback"), ("Ibrela Sovando",)]
    )
    assert_rows(
        cleaning.clean_catalog(spark, data_dir, rules).select("author_name", "format"),
        [("Felix Lope Vega", "Tapa dura"), ("Ibrela Sovando", None)],
    )


def test_quarantines_rows_with_failed_casts(spark, export, out_dir):
    pages = ["12", "3000000000", "1.5", "12 páginas", None]
    data_dir = export(books_raw=[{"pages": text} for text in pages])
    cleaning.cast_columns(spark, data_dir, out_dir)
    assert_rows(
        Store(spark, out_dir)
        .table("rejected_books_raw_casts")
        .select("pages", "reason"),
        [("3000000000", "INT"), ("1.5", "INT,LLNG"), ("12 páginas", "INT,LLNG,DBL")],
    )


def test_rejects_unknown_type_name(spark, empty_dir):
    with pytest.raises(ValueError, match="FLOAT"):
        cleaning.cast_columns(spark, empty_dir, types={"n": ("pages", "FLOAT")})
