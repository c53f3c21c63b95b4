"""Helpers for building and aliasing column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a `Column`, returning an existing `Column` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def aliased_exprs(**expressions: str) -> list[Column]:
    """Alias each SQL expression with its keyword: `agg(*aliased_exprs(copies="count(*)"))`."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def pushdown_barrier(**columns: Column) -> Column:
    """Project expensive columns so that downstream filters do not recompute them.

    Predicate pushdown copies projected expressions into the filter. Spark cannot push the filter
    below a generator such as `inline`, even for a single-element array.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def set_fingerprint_sql(column: str) -> str:
    """Return an SQL aggregate that computes a 128-bit fingerprint of a set of distinct values."""
    return f"struct(bit_xor(xxhash64(0, {column})), bit_xor(xxhash64(1, {column})))"
