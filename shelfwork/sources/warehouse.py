"""A directory of Parquet tables with atomic multi-table commits.

Spark's file sink cannot update a table in place or commit two tables atomically. Each write
therefore goes to a new directory, called a part, and a small manifest lists each table's parts::

    <root>/sales/write_id=v0000000007-3f2a.../*.parquet
    <root>/_versions/7.json

Readers only see parts listed in a manifest, so a failed job exposes no partial output and is safe
to rerun. Committed files are never modified or deleted. Concurrency control is optimistic: if
another writer has committed since the snapshot was read, the transaction raises `FileExistsError`
instead of overwriting that commit.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, as_completed, wait
from contextlib import closing, contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork import files
from shelfwork.sources.layout import TableLayout

logger = logging.getLogger(__name__)

# Partition column identifying the part that contains a row.
WRITE_ID_COLUMN = "write_id"
# Metadata column with a row's source file name. Spark generates unique file names for each write.
FILE_NAME_COLUMN = "_metadata.file_name"

_MAX_CONCURRENT_WRITES = 8
_UPSERTS_BEFORE_FOLDING = 16
_SMALL_PART_BYTES = 256 << 20


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's column names or types do not match the target table."""


@dataclass
class _TableMetadata:
    """A table's entry in the manifest."""

    columns: dict[str, str]
    layout: TableLayout | None = None
    upsert_key: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    replaced_files: list[str] = field(default_factory=list)

    def declared(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*(f"`{name}`" for name in self.columns))

    def newest(self, rows: DataFrame) -> DataFrame:
        latest_record = F.max_by(F.struct(*self.columns), WRITE_ID_COLUMN).alias(
            "newest"
        )
        return rows.groupBy(*self.upsert_key).agg(latest_record).select("newest.*")


class Warehouse:
    """A snapshot of the tables under `root` at the given `version` (the latest by default)."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.version = self._latest_version() if version is None else version
        self._tables: dict[str, _TableMetadata] = {}
        self._marks: dict[str, int | str] = {}
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._manifest_path(self.version))
            )
            self._marks = manifest["marks"]
            for name, entry in manifest["tables"].items():
                layout = entry.pop("layout")
                self._tables[name] = _TableMetadata(
                    layout=layout and TableLayout(**layout), **entry
                )

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        """Return all table names in sorted order."""
        return sorted(self._tables)

    def mark(self, name: str) -> int | str | None:
        """Return a metadata value committed with the tables, or None if it is not set."""
        return self._marks.get(name)

    def layout(self, table: str) -> TableLayout | None:
        """Return the table's lookup layout, or None if the table is missing or has no layout."""
        return self._tables[table].layout if table in self else None

    def parts(self, table: str, after_version: int = 0) -> list[str]:
        """Return the table's parts committed after `after_version`, oldest first."""
        return [
            part
            for part in self._table(table).parts
            if part > _version_prefix(after_version + 1)
        ]

    def folder(self, table: str, part: str) -> str:
        """Return the directory containing a part's Parquet files."""
        return f"{self.root}/{table}/{WRITE_ID_COLUMN}={part}"

    def unused_folders(self) -> list[str]:
        """List the directories of replaced or uncommitted parts, for cleanup between jobs."""
        latest = Warehouse(self.spark, self.root)
        active_parts = {
            part for table in latest.tables() for part in latest.parts(table)
        }
        part_dirs = files.glob_paths(self.spark, f"{self.root}/*/{WRITE_ID_COLUMN}=*")
        return [
            path for path in part_dirs if path.rpartition("=")[2] not in active_parts
        ]

    def read(self, table: str) -> DataFrame:
        """Read all rows of the table in this snapshot."""
        return self._current(table, self._table(table))

    def read_parts(self, table: str, parts: Sequence[str]) -> DataFrame:
        """Read one or more parts, with each row's part in `WRITE_ID_COLUMN`."""
        return self._scan(table, self._table(table), parts)

    def lookup(self, table: str, keys: DataFrame | Sequence) -> DataFrame:
        """Return the rows whose layout key is in `keys`, without a full table scan."""
        metadata = self._table(table)
        if metadata.layout is None:
            raise ValueError(
                f"table {table!r} in {self.root} is not arranged for lookups"
            )
        return metadata.declared(self._scan(table, metadata, metadata.parts, keys))

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage writes and commit them as one new version if the block exits without error."""
        tables = deepcopy(self._tables)
        marks = dict(self._marks)
        with closing(Transaction(self, tables, marks)) as transaction:
            yield transaction
            transaction.wait()
        manifest = json.dumps({"tables": tables, "marks": marks}, default=asdict)
        files.publish_text(self.spark, self._manifest_path(self.version + 1), manifest)
        changed = [
            name for name, table in tables.items() if table != self._tables.get(name)
        ]
        self.version, self._tables, self._marks = self.version + 1, tables, marks
        logger.info(
            "committed version %d of %s: %s",
            self.version,
            self.root,
            ", ".join(changed),
        )

    def _table(self, name: str) -> _TableMetadata:
        if name not in self:
            raise FileNotFoundError(f"no table {name!r} in {self.root}")
        return self._tables[name]

    def _scan(
        self,
        table: str,
        metadata: _TableMetadata,
        parts: Sequence[str],
        keys: DataFrame | Sequence | None = None,
    ) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in metadata.columns.items()
        )
        df = (
            self.spark.read.schema(f"{schema}, {WRITE_ID_COLUMN} string")
            .option("basePath", f"{self.root}/{table}")
            .parquet(*(self.folder(table, part) for part in parts))
        )
        if metadata.replaced_files:
            df = df.filter(~F.col(FILE_NAME_COLUMN).isin(metadata.replaced_files))
        return metadata.layout.read(df, keys) if metadata.layout else df

    def _current(self, table: str, metadata: _TableMetadata) -> DataFrame:
        df = self._scan(table, metadata, metadata.parts)
        needs_deduplication = metadata.upsert_key and len(metadata.parts) > 1
        return metadata.declared(metadata.newest(df) if needs_deduplication else df)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version}.json"

    def _latest_version(self) -> int:
        # Versions are contiguous, so exponential search finds the latest in O(log n) file checks.
        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


class Transaction:
    """A set of writes that run concurrently and commit atomically.

    `append` and `replace` are asynchronous. Their futures resolve to the written rows, which
    downstream steps can reuse without recomputing them.
    """

    def __init__(
        self, warehouse: Warehouse, tables: dict[str, _TableMetadata], marks: dict
    ):
        self._warehouse = warehouse
        self._tables = tables
        self._marks = marks
        self._job_tag = f"transaction-{uuid.uuid4().hex}"
        self._pool = ThreadPoolExecutor(_MAX_CONCURRENT_WRITES)
        self._writes: list[tuple[str, Future]] = []

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def columns(self, table: str) -> dict[str, str]:
        """Return a mapping of the table's column names to their types."""
        return dict(self._tables[table].columns)

    def append(self, table: str, rows: DataFrame) -> Future[DataFrame]:
        """Append rows, creating the table if needed. Column names and types must match."""
        input_schema = dict(rows.dtypes)
        metadata = self._tables.setdefault(table, _TableMetadata(input_schema))
        if input_schema != metadata.columns:
            raise SchemaMismatchError(
                f"table {table!r} holds {metadata.columns}, not {input_schema}"
            )
        warehouse = self._warehouse
        part = f"{_version_prefix(warehouse.version + 1)}-{uuid.uuid4().hex}"
        metadata.parts.append(part)

        @inheritable_thread_target(warehouse.spark)
        def write_part() -> DataFrame:
            warehouse.spark.sparkContext.addJobTag(self._job_tag)
            if metadata.layout:
                metadata.layout.write(rows, warehouse.folder(table, part))
            else:
                rows.write.parquet(warehouse.folder(table, part))
            return metadata.declared(warehouse._scan(table, metadata, [part]))

        future = self._pool.submit(write_part)
        self._writes.append((table, future))
        return future

    def replace(
        self, table: str, rows: DataFrame, layout: TableLayout | None = None
    ) -> Future[DataFrame]:
        """Overwrite the table with `rows`, keeping its layout unless a new one is given."""
        self._tables[table] = _TableMetadata(
            dict(rows.dtypes), layout or self._warehouse.layout(table)
        )
        return self.append(table, rows)

    def replace_parts(self, table: str, parts: Sequence[str], rows: DataFrame) -> None:
        """Replace the given parts with `rows`, leaving the other parts unchanged."""
        metadata = self._tables[table]
        if metadata.replaced_files:
            removed = set().union(*(self._file_names(table, part) for part in parts))
            metadata.replaced_files = [
                name for name in metadata.replaced_files if name not in removed
            ]
        metadata.parts = [part for part in metadata.parts if part not in parts]
        self.append(table, rows)

    def replace_files(
        self, table: str, names: dict[str, list[str]], rows: DataFrame
    ) -> None:
        """Replace the files in `names` (keyed by part) with `rows`; drop fully replaced parts."""
        metadata = self._tables[table]
        metadata.replaced_files = sorted(
            set(metadata.replaced_files).union(*names.values())
        )
        self.replace_parts(
            table, [part for part in names if self._wear(table, part) == 1], rows
        )

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert `rows`, which must be unique by `key`.

        Uses merge-on-read: only changed rows are written and readers select the latest per key.
        The table is periodically compacted into a single part to bound read amplification.
        """
        if table in self and len(self._tables[table].parts) >= _UPSERTS_BEFORE_FOLDING:
            existing = self.read(table).withColumn(WRITE_ID_COLUMN, F.lit(0))
            combined = existing.unionByName(rows.withColumn(WRITE_ID_COLUMN, F.lit(1)))
            self.replace(table, self._tables[table].newest(combined))
        else:
            self.append(table, rows)
        self._tables[table].upsert_key = list(key)

    def compact(self, table: str) -> None:
        """Merge small parts left by appends and parts with most files replaced by deletes."""
        warehouse = self._warehouse
        metadata = self._tables[table]
        self.wait(table)
        candidates = [
            part
            for part in metadata.parts
            if files.size(warehouse.spark, warehouse.folder(table, part))
            < _SMALL_PART_BYTES
            or self._wear(table, part) > 0.5
        ]
        # Skip upsert tables: they depend on part order and are compacted by `upsert`.
        if len(candidates) > 1 and not metadata.upsert_key:
            df = metadata.declared(warehouse._scan(table, metadata, candidates))
            self.replace_parts(
                table, candidates, df if metadata.layout else df.hint("rebalance")
            )

    def set_mark(self, name: str, value: int | str) -> None:
        """Set a metadata value, such as a counter, to commit atomically with the tables."""
        self._marks[name] = value

    def read(self, table: str) -> DataFrame:
        """Wait for the table's pending writes, then read it including uncommitted changes."""
        self.wait(table)
        return self._warehouse._current(table, self._tables[table])

    def wait(self, table: str | None = None) -> None:
        """Wait for writes to `table` (all tables by default) and raise the first failure."""
        futures = [
            future for name, future in list(self._writes) if table in (None, name)
        ]
        for future in as_completed(futures):
            future.result()

    def close(self) -> None:
        """Cancel pending writes so that a failed job does not wait for them to complete."""
        self._pool.shutdown(wait=False, cancel_futures=True)
        while running := [future for _, future in self._writes if not future.done()]:
            self._warehouse.spark.sparkContext.cancelJobsWithTag(self._job_tag)
            wait(running, timeout=1)

    def _file_names(self, table: str, part: str) -> set[str]:
        paths = self._warehouse._scan(table, self._tables[table], [part]).inputFiles()
        return {path.rpartition("/")[2] for path in paths}

    def _wear(self, table: str, part: str) -> float:
        """Return the fraction of a part's files that have been replaced."""
        names = self._file_names(table, part)
        return len(names.intersection(self._tables[table].replaced_files)) / max(
            len(names), 1
        )


def _version_prefix(version: int) -> str:
    """Return a version's part name prefix, zero-padded so that parts sort in commit order."""
    return f"v{version:010d}"
