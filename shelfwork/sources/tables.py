"""Standalone, append-only tables that are identified by path and store their own metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwork.sources.layout import TableLayout
from shelfwork.sources.warehouse import Warehouse

_ROWS = "rows"


def append_table(df: DataFrame, path: str) -> None:
    """Append rows without deduplicating, creating the table from their schema if it does not exist.

    Raises `SchemaMismatchError` before writing if the columns or types differ from the table's.
    """
    with Warehouse(df.sparkSession, path).transaction() as transaction:
        transaction.append(_ROWS, df)


def append_clustered(df: DataFrame, path: str, layout: TableLayout) -> None:
    """Append rows to a table clustered for `lookup_table`, without rewriting existing files."""
    table = Warehouse(df.sparkSession, path)
    if _ROWS in table and table.layout(_ROWS) != layout:
        raise ValueError(f"{path} is laid out as {table.layout(_ROWS)}, not {layout}")
    with table.transaction() as transaction:
        if _ROWS in table:
            transaction.append(_ROWS, df)
        else:
            transaction.replace(_ROWS, df, layout)


def recluster_table(spark: SparkSession, path: str, layout: TableLayout) -> None:
    """Recluster a table by a different key, or into more buckets as it grows.

    If the layout already matches, only small appends are compacted, so that lookups open fewer
    files. The data is unchanged, and readers see the old files until all new ones are written.
    """
    table = Warehouse(spark, path)
    df = table.read(_ROWS)
    with table.transaction() as transaction:
        if table.layout(_ROWS) == layout:
            transaction.compact(_ROWS)
        else:
            transaction.replace(_ROWS, df, layout)


def scan_table(
    spark: SparkSession, path: str, columns: Sequence[str | int] | None = None
) -> DataFrame:
    """Read all rows of a table, optionally selecting columns by name or 1-based position."""
    df = Warehouse(spark, path).read(_ROWS)
    if columns is None:
        return df
    column_lookup = dict(enumerate(df.columns, start=1)) | {
        name: name for name in df.columns
    }
    if unknown_columns := [column for column in columns if column not in column_lookup]:
        raise ValueError(f"{path} has columns {df.columns}, not {unknown_columns}")
    return df.select(*(column_lookup[column] for column in columns))


def lookup_table(
    spark: SparkSession, path: str, values: DataFrame | Sequence
) -> DataFrame:
    """Look up rows of a clustered table by key. `values` is a list or a DataFrame of any size."""
    return Warehouse(spark, path).lookup(_ROWS, values)
