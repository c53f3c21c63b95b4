"""Tests that assert_matches_sql, which most tests rely on, detects every kind of mismatch."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql

RESULT_SQL = "VALUES (1, 0.1D + 0.2D), (NULL, NULL) AS t(n, x)"


def build_values_query(rows_sql: str, name: str = "x") -> str:
    return f"SELECT n, x::DOUBLE AS {name} FROM (VALUES {rows_sql}) AS t(n, x)"


def test_assert_matches_sql_ignores_row_order_and_floating_point_error(
    spark, empty_dir
):
    assert_matches_sql(
        spark.sql(RESULT_SQL), build_values_query("(NULL, NULL), (1, 0.3)"), empty_dir
    )


@pytest.mark.parametrize(
    "other",
    [
        build_values_query("(1, 0.3)"),
        build_values_query("(1, 0.3), (NULL, NULL), (NULL, NULL)"),
        build_values_query("(1, 0.30000000001), (NULL, NULL)"),
        build_values_query("(1, 0), (NULL, NULL)"),
        build_values_query("(1, NULL), (NULL, 0.3)"),
        build_values_query("(1::BIGINT, 0.3), (NULL, NULL)"),
        build_values_query("(1, 0.3), (NULL, NULL)", name="y"),
    ],
)
def test_assert_matches_sql_detects_row_and_schema_mismatches(spark, empty_dir, other):
    with pytest.raises(AssertionError):
        assert_matches_sql(spark.sql(RESULT_SQL), other, empty_dir)
