"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfwork import files
from shelfwork.schemas import TABLES
from shelfwork.sources.store import EXPORT_NAMES

EXPORTED_TABLES = [table for table in TABLES if table != "product"]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(28,4)": pa.decimal128(28, 4),
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_table(path: Path, table: str, rows: Iterable[tuple | dict]) -> None:
    """Write one Parquet file. Omitted columns are null; dates and decimals may be strings."""
    schema = TABLES[table]

    def cast_value(value, dtype: str):
        if value is not None and dtype == "date":
            return date.fromisoformat(str(value))
        if value is not None and dtype.startswith("decimal"):
            return Decimal(str(value))
        return value

    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    arrays = {
        name: pa.array(
            [cast_value(record.get(name), dtype) for record in records],
            _ARROW_TYPES[dtype],
        )
        for name, dtype in schema.items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.table(arrays), temp_path)
    temp_path.rename(path)


def write_export(export_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write a store export with the given rows, leaving unspecified tables empty."""
    for table in EXPORTED_TABLES:
        path = export_dir / f"{EXPORT_NAMES.get(table, table)}.parquet"
        write_table(path, table, tables.pop(table, ()))
    assert not tables, f"unknown tables {list(tables)}"
    return str(export_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the exported tables registered as views."""
    connection = duckdb.connect()
    for table in EXPORTED_TABLES:
        name = EXPORT_NAMES.get(table, table)
        path = Path(data_dir) / f"{name}.parquet"
        source = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{source}'")
    return connection


def collect_row_counts(result: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only `columns`."""
    return Counter(
        map(tuple, (result.select(*columns) if columns else result).collect())
    )


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `result` contains exactly the expected rows, in any order."""
    assert collect_row_counts(result) == Counter(expected)


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that schema and rows match a DuckDB query (relative tolerance 1e-12 for doubles)."""
    connection = connect_duckdb(data_dir)
    connection.register("found_rows", result.toArrow())
    connection.sql(f"CREATE TABLE expected_rows AS {query}")
    actual = connection.table("found_rows")
    expected = connection.table("expected_rows")
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )

    double_cols = [f'"{name}"' for name, dtype in result.dtypes if dtype == "double"]
    exact_cols = [f'"{name}"' for name, dtype in result.dtypes if dtype != "double"]
    match_conditions = [
        f"f.{name} IS NOT DISTINCT FROM e.{name}" for name in exact_cols
    ]
    match_conditions += [
        f"(f.{name} IS NOT DISTINCT FROM e.{name} OR abs(f.{name} / e.{name} - 1) < 1e-12)"
        for name in double_cols
    ]
    numbered_select = f"SELECT *, row_number() OVER (ORDER BY {', '.join(exact_cols + double_cols)}) AS nth"
    mismatches = connection.sql(f"""
        SELECT f, e
        FROM ({numbered_select} FROM found_rows) f FULL JOIN ({numbered_select} FROM expected_rows) e USING (nth)
        WHERE (f.nth = e.nth AND {" AND ".join(match_conditions)}) IS NOT TRUE
        ORDER BY nth LIMIT 3
    """)
    assert mismatches.fetchall() == []


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect the block's job metrics on exit; `read`, `shuffled` and `wrote` are row counts.

    `task_memory` is the highest per-task average of peak execution memory in any stage, in bytes.
    """
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark may already have evicted skipped stages from the status store.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage_data = context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            shuffled=stage_data.shuffleWriteRecords(), wrote=stage_data.outputRecords()
        )
        metrics.update(
            read=stage_data.inputRecords(), bytes_read=stage_data.inputBytes()
        )
        metrics.update(bytes_shuffled=stage_data.shuffleWriteBytes())
        avg_task_memory = stage_data.peakExecutionMemory() // max(
            stage_data.numTasks(), 1
        )
        metrics["task_memory"] = max(metrics["task_memory"], avg_task_memory)


def plan_of(result: DataFrame) -> str:
    """Return the physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def count_files_read(result: DataFrame) -> int:
    """Return the number of files scanned by a simple filtered read."""
    fresh_df = result.select("*")
    fresh_df.collect()
    scan = fresh_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


@contextmanager
def failing_commits(after_commit: bool = False) -> Iterator[None]:
    """Inject a failure just before or just after a commit, once all data has been written."""
    original_publish = files.publish_text

    def failing_publish(*args) -> None:
        if after_commit:
            original_publish(*args)
        raise OSError("stopped by the test")

    with patch.object(files, "publish_text", failing_publish):
        yield


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


# Treat every input as large: disable automatic broadcast joins and shuffle partition coalescing.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
