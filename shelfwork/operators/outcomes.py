"""Validation helpers. Invalid rows are kept with a rejection `reason`, never silently dropped."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def first_match_sql(**conditions: str) -> str:
    """Build SQL that returns the name of the first true condition, or null if none is true."""
    cases = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return f"CASE {cases} END"


def if_accepted(column: str) -> str:
    """Build SQL that sets a column to null in rejected rows."""
    return f"CASE WHEN reason IS NULL THEN {column} END AS {column}"


def if_rejected_sql(column: str) -> str:
    """Build SQL that keeps a column's value, such as the raw text, only in rejected rows."""
    return f"CASE WHEN reason IS NOT NULL THEN {column} END AS {column}"


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection `reason`, dropping that column."""
    return df.filter("reason IS NULL").drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection `reason`."""
    return df.filter("reason IS NOT NULL")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
