"""Read and write plain-text SQL dumps in parallel, without a database.

A data line's table can only be determined from its position in the dump, so all lines are
materialized once with their positions. The few COPY and end-of-data markers are collected to the
driver, and each table is read as the range of positions between a pair of markers.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from operator import or_
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork import files
from shelfwork.functions.columns import aliased_exprs
from shelfwork.functions.copy_text import Field, format_data_line, parse_data_lines
from shelfwork.scratch import materialize
from shelfwork.sources import ddl
from shelfwork.sources.ddl import InvalidDumpError

END_OF_DATA_MARKER = r"\."
# Non-data lines are collected to the driver, so dumps that exceed this limit are rejected.
MAX_NON_DATA_LINES = 200_000

_COLUMN_MISMATCH_MESSAGE = "a line does not fit the columns of"
_BYTE_ORDER_MARK = "\ufeff"


class _DumpLine(NamedTuple):
    """A line and its position: file path, split byte offset, and order within the split."""

    file: str
    split: int
    nth: int
    line: str


def write_dump(tables: Mapping[str, DataFrame], path: str) -> None:
    """Write a dump to a new directory, as part files to be concatenated in name order.

    All CREATE TABLE statements precede the data, so truncation at any point is detectable. The
    directory is published atomically.
    """
    spark = next(iter(tables.values())).sparkSession
    create_statements = [
        f"{ddl.build_create_table_statement(name, df.dtypes)}\n"
        for name, df in tables.items()
    ]
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists; a dump needs a new folder")
    staging_dir = f"{path.rstrip('/')}.{uuid.uuid4().hex}.draft"
    files.publish_text(
        spark, f"{staging_dir}/0000-tables.sql", "\n".join(create_statements)
    )
    for index, (name, df) in enumerate(tables.items(), start=1):
        prefix = f"{index:04d}-{name}"
        copy_statement = ddl.build_copy_statement(name, df.columns)
        write_options = {
            "mapreduce.output.basename": f"{prefix}-1-data",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        }
        files.publish_text(
            spark, f"{staging_dir}/{prefix}-0-copy.sql", f"\n{copy_statement}\n"
        )
        df.select(format_data_line(df)).write.options(**write_options).mode(
            "append"
        ).text(staging_dir)
        files.publish_text(
            spark, f"{staging_dir}/{prefix}-2-end.sql", f"{END_OF_DATA_MARKER}\n"
        )
    files.publish(spark, staging_dir, path)


def read_dump(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read typed tables from a UTF-8 dump file, or a directory of parts split on line boundaries.

    Comments and statements other than CREATE TABLE and COPY are ignored. An incomplete dump raises
    `InvalidDumpError`. A line that does not match its table's schema fails the job that reads the
    table; use `refusing_misfits` to convert that failure to `InvalidDumpError`.
    """
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS nth",
            r"trim(TRAILING '\r' FROM value) AS line",
            "octet_length(value) + 1 AS bytes",
            "_metadata.file_size AS file_bytes",
        )
    )
    table_schemas, sections = _parse_dump_structure(lines_df)
    lines_df = _restore_leading_boms(lines_df)
    tables = {}
    for start, end in sections:
        table, copy_columns = ddl.parse_copy_statement(start.line)
        if table not in table_schemas:
            raise InvalidDumpError(f"table {table} has data but no CREATE TABLE")
        df = _parse_copy_rows(
            lines_df.filter(_line_range_filter(start, end)),
            table,
            table_schemas[table],
            copy_columns,
        )
        tables[table] = tables[table].union(df) if table in tables else df
    if missing_tables := [table for table in table_schemas if table not in tables]:
        raise InvalidDumpError(
            f"table {missing_tables[0]} is unfinished: it has no COPY"
        )
    if not tables:
        raise InvalidDumpError(f"{path} holds no table")
    return tables


@contextmanager
def refusing_misfits() -> Iterator[None]:
    """Convert job failures caused by schema mismatches in `read_dump` to `InvalidDumpError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(
            f"{_COLUMN_MISMATCH_MESSAGE}.*?(?= SQLSTATE)", str(error)
        ):
            raise InvalidDumpError(match[0]) from error
        raise


def _parse_dump_structure(
    lines_df: DataFrame,
) -> tuple[dict[str, list[Field]], list[tuple[_DumpLine, _DumpLine]]]:
    """Return the declared table schemas and the start and end markers of each data section."""
    markers = _collect_bounded_lines(
        lines_df.filter(
            (F.col("line") == END_OF_DATA_MARKER)
            | F.col("line").rlike(ddl.COPY_PATTERN)
        )
    )
    while True:
        sections, unclosed_copy = _pair_copy_markers(markers)
        start_markers = [*(start for start, _ in sections), unclosed_copy]
        gaps = list(zip([None, *(end for _, end in sections)], start_markers))
        non_data_lines = _collect_bounded_lines(
            lines_df.filter(reduce(or_, (_line_range_filter(*gap) for gap in gaps)))
        )
        statement_groups = [
            ddl.split_statements(_join_lines_between(non_data_lines, *gap))
            for gap in gaps
        ]
        if None not in statement_groups:
            break
        # The COPY marker after this gap is a false match inside a comment or quoted string.
        if (false_marker := start_markers[statement_groups.index(None)]) is None:
            raise InvalidDumpError(
                "the dump is unfinished: it ends inside a comment or a quoted text"
            )
        markers.remove(false_marker)

    if unclosed_copy:
        raise InvalidDumpError(
            f"table {ddl.parse_copy_statement(unclosed_copy.line)[0]} is unfinished: its data has no end"
        )
    fragments = [group[-1] for group in statement_groups] + [
        s
        for group in statement_groups
        for s in group
        if END_OF_DATA_MARKER in s.split()
    ]
    if fragment := next(filter(None, fragments), None):
        raise InvalidDumpError(
            f"a statement is unfinished, or data has lost its COPY: {fragment[:200]}"
        )
    table_definitions = [
        table
        for group in statement_groups
        for table in map(ddl.created, group)
        if table
    ]
    if len(dict(table_definitions)) < len(table_definitions):
        raise InvalidDumpError(
            f"a table is created twice among {[name for name, _ in table_definitions]}"
        )
    return dict(table_definitions), sections


def _pair_copy_markers(
    markers: list[_DumpLine],
) -> tuple[list[tuple[_DumpLine, _DumpLine]], _DumpLine | None]:
    """Pair each COPY line with the next end marker, and return the pairs and any unclosed COPY.

    A COPY line inside an open section is treated as data.
    """
    sections, start = [], None
    for marker in markers:
        if marker.line != END_OF_DATA_MARKER:
            start = start or marker
        elif start:
            sections.append((start, marker))
            start = None
    return sections, start


def _collect_bounded_lines(lines_df: DataFrame) -> list[_DumpLine]:
    rows = lines_df.select(*_DumpLine._fields).limit(MAX_NON_DATA_LINES + 1).collect()
    if len(rows) > MAX_NON_DATA_LINES:
        raise InvalidDumpError(
            f"the dump has over {MAX_NON_DATA_LINES} lines that are no table's data"
        )
    return sorted(_DumpLine(*row) for row in rows)


def _line_range_filter(start: _DumpLine | None, end: _DumpLine | None) -> Column:
    """Build a filter for lines strictly between optional bounds that supports Parquet pushdown."""

    def bound_filter(bound: _DumpLine | None, compare) -> Column:
        if bound is None:
            return F.lit(True)
        file, split, line_id = map(F.col, _DumpLine._fields[:3])
        position_filter = compare(split, bound.split) | (
            split == bound.split
        ) & compare(line_id, bound.nth)
        return compare(file, bound.file) | (file == bound.file) & position_filter

    return bound_filter(start, lambda a, b: a > b) & bound_filter(
        end, lambda a, b: a < b
    )


def _join_lines_between(
    lines: list[_DumpLine], start: _DumpLine | None, end: _DumpLine | None
) -> str:
    return "\n".join(
        x.line for x in lines if (not start or x > start) and (not end or x < end)
    )


def _restore_leading_boms(lines_df: DataFrame) -> DataFrame:
    """Restore any leading U+FEFF that the reader stripped from a part file, where it is data."""
    bom_stripped_expr = (
        f"max(file_bytes) - sum(bytes) = {len(_BYTE_ORDER_MARK.encode())}"
    )
    parts_df = lines_df.groupBy("file").agg(
        *aliased_exprs(is_short=bom_stripped_expr, start="min(struct(split, nth)).nth")
    )
    if not (
        first_line_ids := [part.start for part in parts_df.filter("is_short").collect()]
    ):
        return lines_df
    prefix = F.when(F.col("nth").isin(first_line_ids), _BYTE_ORDER_MARK).otherwise("")
    return lines_df.withColumn("line", F.concat(prefix, "line"))


def _parse_copy_rows(
    lines_df: DataFrame, table: str, fields: list[Field], copy_columns: list[str] | None
) -> DataFrame:
    """Parse data lines into the declared schema. Columns omitted from the COPY are null."""
    fields_by_name = {field.name: field for field in fields}
    copy_columns = copy_columns or list(fields_by_name)
    missing_fields = [field for field in fields if field.name not in copy_columns]
    if len(copy_columns) + len(missing_fields) != len(fields) or any(
        field.is_required for field in missing_fields
    ):
        raise InvalidDumpError(
            f"the COPY of {table} lists {copy_columns}, but its columns are {list(fields_by_name)}"
        )
    parsed_df = parse_data_lines(
        lines_df,
        [fields_by_name[name] for name in copy_columns],
        f"{_COLUMN_MISMATCH_MESSAGE} {table}: ",
    )
    null_columns = (
        F.lit(None).cast(field.kind).alias(field.name) for field in missing_fields
    )
    return parsed_df.select("*", *null_columns).select(
        *(f"`{name}`" for name in fields_by_name)
    )
