"""Table maintenance: standalone, append-only archives of the store's tables, and compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwork.functions.money import cast_decimals_to_double
from shelfwork.scratch import new_scratch_path
from shelfwork.sources import tables
from shelfwork.sources.layout import TableLayout
from shelfwork.sources.store import Store


def append_table(
    spark: SparkSession, data_dir: str, path: str | None = None, table: str = "scores"
) -> DataFrame:
    """Append a table to the archive at `path` with schema validation, and return the archive."""
    path = path or new_scratch_path(spark, "archive")
    tables.append_table(Store(spark, data_dir).table(table), path)
    return scan_table(spark, path)


def append_clustered(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    table: str = "scores",
    key: str = "title",
    buckets: int = 16,
) -> DataFrame:
    """Like `append_table`, but clustered for lookups by `key`; 0 buckets partitions by value."""
    path = path or new_scratch_path(spark, "archive")
    tables.append_clustered(
        Store(spark, data_dir).table(table), path, TableLayout(key, buckets or None)
    )
    return scan_table(spark, path)


def rearrange_table(
    spark: SparkSession, path: str, key: str = "title", buckets: int = 16
) -> DataFrame:
    """Recluster an archive by `key` into `buckets`, or compact it if it already has that layout."""
    tables.recluster_table(spark, path, TableLayout(key, buckets or None))
    return scan_table(spark, path)


def scan_table(
    spark: SparkSession, path: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read all rows of an archive, optionally selecting only `columns`."""
    return cast_decimals_to_double(tables.scan_table(spark, path, columns or None))


def lookup_table(
    spark: SparkSession,
    path: str,
    values: Sequence[str] = (),
    keys_path: str | None = None,
) -> DataFrame:
    """Return the rows of a clustered archive whose key is in `values`.

    Alternatively, pass any number of keys in UTF-8 files at `keys_path`, one per line.
    """
    if values and keys_path:
        raise ValueError("give the keys as values or in files, not both")
    keys = spark.read.text(keys_path) if keys_path else values
    return cast_decimals_to_double(tables.lookup_table(spark, path, keys))


def compact_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, table: str = "sales"
) -> DataFrame:
    """Compact the small files left by repeated appends, preserving the table's rows and layout."""
    store = Store(spark, data_dir, out_dir)
    with store.change() as txn:
        txn.adopt(table)
        txn.compact(table)
    return cast_decimals_to_double(store.table(table))
