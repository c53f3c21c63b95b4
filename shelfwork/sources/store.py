"""The interface that jobs use to read store tables and commit changes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from shelfwork import files, schemas, scratch, sizing
from shelfwork.operators.joins import skew_join
from shelfwork.operators.key_sets import build_key_set
from shelfwork.sources.layout import TableLayout
from shelfwork.sources.warehouse import (
    FILE_NAME_COLUMN,
    WRITE_ID_COLUMN,
    Transaction,
    Warehouse,
)

# Maps table names to their names in an export, where the two differ.
EXPORT_NAMES = {
    "users": "store_users",
    "sales": "sold_copies",
    "requests": "store_requests",
}

_BASE_STORE_KEY = "built_on"


def _table(name: str) -> property:
    return property(lambda store: store.table(name), doc=f"The current `{name}` table.")


class Store:
    """The tables in `data_dir`, overlaid with every change committed to `out_dir`.

    `data_dir` is either an export with one `<table>.parquet` per table, or the `out_dir` of earlier
    jobs, which records the location of its unchanged tables. It is read-only unless also passed as
    `out_dir`. Without an `out_dir`, changes go to a new directory in the cluster's shared scratch
    space, which makes any job a dry run.
    """

    books_raw = _table("books_raw")
    prices_raw = _table("prices_raw")
    users_raw = _table("users_raw")
    sales_raw = _table("sales_raw")
    books = _table("books")
    book_authors = _table("book_authors")
    editions = _table("editions")
    discounts = _table("discounts")
    users = _table("users")
    sales = _table("sales")
    scores = _table("scores")
    requests = _table("requests")

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self._data_dir = files.qualify_path(spark, str(data_dir))
        self._out_dir = out_dir and files.qualify_path(spark, str(out_dir))
        self.refresh()

    def refresh(self) -> None:
        """Reload the store to pick up commits made by other jobs since it was opened."""
        self._layers: dict[str, Warehouse] = {}
        layer_dirs = [self._out_dir, self._data_dir]
        for layer_dir in layer_dirs:
            if layer_dir and layer_dir not in self._layers:
                self._layers[layer_dir] = Warehouse(self.spark, layer_dir)
                layer_dirs.append(self._layers[layer_dir].mark(_BASE_STORE_KEY))

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse that changes are committed to."""
        if not self._out_dir:
            self._out_dir = scratch.new_scratch_path(self.spark, "store")
            self._layers = {
                self._out_dir: Warehouse(self.spark, self._out_dir, 0),
                **self._layers,
            }
        return self._layers[self._out_dir]

    @property
    def has_author_ids(self) -> bool:
        """Whether authorship is normalized into `authors` and `relations`, as it is after a load."""
        return self.is_committed("relations") and not self.is_committed("book_authors")

    def is_committed(self, name: str) -> bool:
        """Return whether any job has committed this table."""
        return any(name in layer for layer in self._layers.values())

    def mark(self, name: str) -> int | str | None:
        """Return the latest committed value of a metadata key, or None if it is unset."""
        values = (layer.mark(name) for layer in self._layers.values())
        return next((value for value in values if value is not None), None)

    def revision(self, name: str) -> str:
        """Return a revision ID that changes whenever a job writes to the table."""
        latest_parts = (
            layer.parts(name)[-1] for layer in self._layers.values() if name in layer
        )
        return next(latest_parts, "exported")

    def layout(self, name: str) -> TableLayout | None:
        """Return the table's layout, or None if it is not clustered."""
        return next(
            (layer.layout(name) for layer in self._layers.values() if name in layer),
            None,
        )

    def is_arranged(self, name: str, key: str) -> bool:
        """Return whether the table is clustered by `key`."""
        return (layout := self.layout(name)) is not None and layout.key == key

    def lookup(self, name: str, values: DataFrame | Sequence) -> DataFrame:
        """Return the rows of a clustered table whose key is in `values`, without a full scan."""
        for layer in self._layers.values():
            if name in layer:
                return layer.lookup(name, values)
        raise FileNotFoundError(f"no table {name!r} in {' or '.join(self._layers)}")

    def narrowed(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read a table for a join with `keys_df`, whose only column is named after the join key.

        If the table is clustered by that key, only the matching rows are read.
        """
        (join_key,) = keys_df.columns
        return (
            self.lookup(name, keys_df)
            if self.is_arranged(name, join_key)
            else self.table(name)
        )

    def table(self, name: str) -> DataFrame:
        """Return the current contents of a table."""
        for layer in self._layers.values():
            if name in layer:
                return layer.read(name)
        if name == "book_authors" and self.is_committed("relations"):
            authors_df = self.table("authors").selectExpr(
                "id AS author_id", "name AS author_name"
            )
            book_authors_df = skew_join(
                self.table("relations"), authors_df, "author_id", "left"
            )
            return book_authors_df.select(*schemas.TABLES[name])
        for layer_dir in self._layers if name in schemas.TABLES else ():
            path = f"{layer_dir}/{EXPORT_NAMES.get(name, name)}.parquet"
            if files.exists(self.spark, path):
                return self._exported(name, layer_dir, path)
        if name == "scores" and self.is_committed("books"):
            return create_empty_table(self.spark, name)
        raise FileNotFoundError(f"no table {name!r} in {' or '.join(self._layers)}")

    @contextmanager
    def change(self) -> Iterator[StoreTransaction]:
        """Open a transaction that commits all writes atomically, or none if the block fails."""
        with self.warehouse.transaction() as transaction:
            if (
                not self.warehouse.mark(_BASE_STORE_KEY)
                and self._data_dir != self._out_dir
            ):
                transaction.set_mark(_BASE_STORE_KEY, self._data_dir)
            yield StoreTransaction(self, transaction)

    def _exported(self, name: str, export_dir: str, path: str) -> DataFrame:
        """Read an exported table with its declared schema.

        Legacy exports may track physical copies and have fractional discount percentages.
        """
        if name == "sales" and files.exists(
            self.spark, f"{export_dir}/product.parquet"
        ):
            return self.spark.read.schema(
                schemas.build_schema_ddl(name, product_id="bigint")
            ).parquet(path)
        if name == "discounts" and not self._has_whole_percents(path):
            stored_type = self.spark.read.parquet(path).schema["discount"].dataType
            if isinstance(stored_type, FractionalType):
                reader = self.spark.read.schema(
                    schemas.build_schema_ddl(name, discount=stored_type.simpleString())
                )
                percent = F.col("discount").cast(schemas.FRACTIONAL_PERCENT_TYPE)
                return reader.parquet(path).withColumn("discount", percent)
        return self.spark.read.schema(schemas.build_schema_ddl(name)).parquet(path)

    def _has_whole_percents(self, path: str) -> bool:
        """Check one Parquet footer for the usual int32 `discount`, avoiding a schema inference job."""
        filesystem, hadoop_path = files.get_filesystem_and_path(self.spark, path)
        is_file = filesystem.isFile(hadoop_path)
        part_files = (
            [path] if is_file else files.glob_paths(self.spark, f"{path}/*.parquet")
        )
        return bool(part_files) and "int32 discount;" in files.read_parquet_schema(
            self.spark, part_files[0]
        )


class StoreTransaction:
    """A transaction on a store. Its writes are not visible through the store until it commits."""

    def __init__(self, store: Store, transaction: Transaction):
        self.store = store
        self._transaction = transaction
        self._used: dict[str, int] = {}
        self._searched: set[str] = set()
        self.replace = transaction.replace
        self.upsert = transaction.upsert
        self.compact = transaction.compact
        self.set_mark = transaction.set_mark
        self.read = transaction.read
        self.columns = transaction.columns

    def has(self, table: str) -> bool:
        """Return whether this transaction or an earlier one has written the table."""
        return table in self._transaction or self.store.is_committed(table)

    def adopt(self, table: str, layout: TableLayout | None = None) -> None:
        """Copy a table to the output directory, unless it is already there with the given layout."""
        store = self.store
        if table not in self._transaction or layout not in (
            None,
            store.warehouse.layout(table),
        ):
            df = _arrange_for_write(table, store.table(table))
            self.replace(table, df, layout or store.layout(table))

    def rewrite(self, table: str, df: DataFrame) -> Future[DataFrame]:
        """Overwrite a table with `df`, preserving its layout. IDs of removed rows are not reused."""
        write_future = self.replace(
            table, _arrange_for_write(table, df), self.store.layout(table)
        )
        if table in schemas.SERIAL_COLUMNS:
            self.last_used(table)
        return write_future

    def append(self, table: str, df: DataFrame) -> Future[DataFrame]:
        """Append rows to a table, filling any existing columns missing from `df` with nulls."""
        if table in schemas.TABLES or self.store.is_committed(table):
            self.adopt(table)
            null_columns = [
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in self._transaction.columns(table).items()
                if name not in df.columns
            ]
            df = df.selectExpr("*", *null_columns)
        return self._transaction.append(table, df)

    def delete(self, table: str, keys_df: DataFrame) -> None:
        """Delete stored rows matching `keys_df`, whose only column is named after the key column.

        The scan skips files and pages using min/max statistics, and only files with matching rows
        are rewritten, so small deletes stay cheap regardless of the table's history. IDs of deleted
        rows are not reused. Call this before appending to the table.
        """
        warehouse, (key,) = self.store.warehouse, keys_df.columns
        if table not in warehouse:
            df = self.store.table(table)
            remaining_df = skew_join(df, keys_df.distinct(), key, "left_anti")
            self.rewrite(table, remaining_df.select(*df.columns))
            return
        serial_columns = schemas.SERIAL_COLUMNS.get(table, ())
        stored_df = warehouse.read_parts(table, warehouse.parts(table))
        key_set = build_key_set(stored_df, key, keys_df)
        matched_df = key_set.select(
            stored_df.select(
                WRITE_ID_COLUMN,
                F.col(FILE_NAME_COLUMN).alias("file"),
                *{key, *serial_columns},
            ),
            key,
        )
        part_stats = (
            matched_df.groupBy(WRITE_ID_COLUMN)
            .agg(F.collect_set("file"), *map(F.max, serial_columns))
            .collect()
        )
        for _, _, *max_ids in part_stats:
            self.use_up(table, *max_ids)
        if files_by_part := {part: file_names for part, file_names, *_ in part_stats}:
            affected_files = [
                name for file_names in files_by_part.values() for name in file_names
            ]
            df = warehouse.read_parts(table, list(files_by_part)).filter(
                F.col(FILE_NAME_COLUMN).isin(affected_files)
            )
            df = skew_join(
                df.drop(WRITE_ID_COLUMN), key_set.rows.toDF(key), key, "left_anti"
            )
            df = _arrange_for_write(table, df, len(affected_files))
            self._transaction.replace_files(table, files_by_part, df)

    def quarantine(self, table: str, df: DataFrame) -> Future[DataFrame]:
        """Append rows with a non-null `reason` to the `rejected_<table>` table."""
        return self.append(f"rejected_{table}", df.filter("reason IS NOT NULL"))

    def last_used(self, table: str) -> tuple[int, ...]:
        """Return the high-water mark of each of the table's serial columns, or 0 if it has none.

        The marks are committed with the transaction, so deleted IDs are not reused and later
        transactions scan only the parts written since.
        """
        serial_columns = schemas.SERIAL_COLUMNS[table]
        if table not in self._searched:
            self._searched.add(table)
            if (
                new_rows_df := self._written_since(table, f"{table}.as_of")
            ) is not None:
                self.use_up(
                    table, *new_rows_df.agg(*map(F.max, serial_columns)).first()
                )
            self.set_mark(f"{table}.as_of", self.store.warehouse.version)
        return tuple(
            self._highest(f"{table}.{column}") or 0 for column in serial_columns
        )

    def use_up(self, table: str, *max_ids: int | None) -> None:
        """Reserve IDs up to `max_ids` so they are never reassigned, even if they were not stored."""
        for column, max_id in zip(
            schemas.SERIAL_COLUMNS.get(table, ()), max_ids, strict=True
        ):
            metadata_key = f"{table}.{column}"
            if candidates := [
                n for n in (max_id, self._highest(metadata_key)) if n is not None
            ]:
                self._used[metadata_key] = max(candidates)
                self.set_mark(metadata_key, max(candidates))

    def _highest(self, metadata_key: str) -> int | None:
        return self._used.get(metadata_key, self.store.mark(metadata_key))

    def _written_since(self, table: str, version_key: str) -> DataFrame | None:
        warehouse = self.store.warehouse
        if table not in warehouse:
            return self.store.table(table)
        parts = warehouse.parts(table, warehouse.mark(version_key) or 0)
        return warehouse.read_parts(table, parts) if parts else None


def _arrange_for_write(
    table: str, df: DataFrame, max_files: int = sizing.MIN_FILES
) -> DataFrame:
    """Sort each sales file by invoice so that cancellations can skip most Parquet pages.

    Inputs that would fit in one file are split across several, so a cancellation rewrites less data.
    """
    if table != "sales":
        return df
    if sizing.is_small(df):
        df = df.repartitionByRange(min(max_files, sizing.MIN_FILES), "invoiceid")
    return df.sortWithinPartitions("invoiceid")


def read_legacy_export(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """Read an export that tracks physical copies, with discount percentages as unrounded doubles."""
    export = Store(spark, export_dir)
    table_names = ("books", "book_authors", "editions", "product", "users", "sales")
    tables = {name: export.table(name) for name in table_names}
    column_types = schemas.TABLES["discounts"] | {"discount": "double"}
    typed_columns = (
        F.col(column).cast(data_type) for column, data_type in column_types.items()
    )
    return tables | {
        "discounts": spark.read.parquet(f"{export_dir}/discounts.parquet").select(
            *typed_columns
        )
    }


def payment_methods(spark: SparkSession) -> DataFrame:
    """Create the lookup table of accepted payment methods."""
    values_sql = ", ".join(
        f"({i}, '{name}')" for i, name in enumerate(schemas.PAYMENT_METHODS)
    )
    return spark.sql(f"VALUES {values_sql} AS payment_methods(id, description)")


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty DataFrame with the schema of the named store table."""
    columns = (
        f"CAST(NULL AS {data_type}) AS {column}"
        for column, data_type in schemas.TABLES[name].items()
    )
    return spark.range(0).selectExpr(*columns)
