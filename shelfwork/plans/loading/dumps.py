"""Export a store to a plain-text SQL dump, and restore a store from a dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.copy_text import format_data_line
from shelfwork.operators.outcomes import union_all
from shelfwork.scratch import discarding_steps, new_scratch_path
from shelfwork.sources.dump import (
    InvalidDumpError,
    read_dump,
    refusing_misfits,
    write_dump,
)
from shelfwork.sources.store import EXPORT_NAMES, Store
from shelfwork.sources.warehouse import Warehouse

DUMP_TABLES = (
    "books",
    "book_authors",
    "editions",
    "discounts",
    "users",
    "sales",
    "scores",
)

_STORE_NAMES = {
    export_name: store_name for store_name, export_name in EXPORT_NAMES.items()
}


def dump_store(spark: SparkSession, data_dir: str, dump_dir: str) -> DataFrame:
    """Write the store's seven tables as a SQL dump in a new directory and return their row counts.

    Concatenated in filename order, the files form one script of CREATE TABLE and COPY statements.
    """
    return _row_counts(_dump(Store(spark, data_dir), dump_dir))


def restore_store(spark: SparkSession, dump_path: str, out_dir: str) -> DataFrame:
    """Restore a store from a SQL dump file or directory of parts; return each table's row count.

    Table names and schemas come from the dump. The whole dump is rejected if a table is truncated
    or a line does not match its schema. All tables are committed atomically. They may overwrite
    those of an earlier restore, but the job fails if the target store contains other tables.
    """
    return _row_counts(_restore(dump_path, Warehouse(spark, out_dir)))


def dump_and_restore_store(
    spark: SparkSession,
    data_dir: str,
    dump_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Run a dump and restore round trip, and return the COPY data line of each restored row."""
    dump_dir = dump_dir or new_scratch_path(spark, "dump")
    _dump(Store(spark, data_dir), dump_dir)
    restored = _restore(
        dump_dir, Warehouse(spark, out_dir or new_scratch_path(spark, "store"))
    )
    return union_all(
        df.select(
            F.lit(table).alias("table_name"),
            df[0].cast("string").alias("row_key"),
            format_data_line(df).alias("line"),
        )
        for table, df in restored.items()
    )


def _dump(store: Store, dump_dir: str) -> dict[str, DataFrame]:
    tables = {
        EXPORT_NAMES.get(table, table): store.table(table) for table in DUMP_TABLES
    }
    write_dump(tables, dump_dir)
    return tables


def _restore(dump_path: str, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write the dump's tables to the warehouse and read them back, keyed by dump table name."""
    with discarding_steps():
        tables = read_dump(warehouse.spark, dump_path)
        dump_names = {
            _STORE_NAMES.get(dump_name, dump_name): dump_name for dump_name in tables
        }
        if len(dump_names) < len(tables):
            raise InvalidDumpError(
                f"two of {list(tables)} would be the same table of the store"
            )
        if unexpected_tables := set(warehouse.tables()) - set(dump_names):
            raise ValueError(
                f"{warehouse.root} is in use: it also holds {sorted(unexpected_tables)}"
            )
        with refusing_misfits(), warehouse.transaction() as transaction:
            for store_name, dump_name in dump_names.items():
                transaction.replace(store_name, tables[dump_name])
    return {
        dump_name: warehouse.read(store_name)
        for store_name, dump_name in dump_names.items()
    }


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(table).alias("table_name"), F.count("*").alias("row_count"))
        for table, df in tables.items()
    )
