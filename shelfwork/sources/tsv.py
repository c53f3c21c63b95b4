"""Read and write ISO-8859-1 TSV files with no quoting, escaping or trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENCODING = "ISO-8859-1"

_UNWRITABLE_CHAR_PATTERN = r"[\t\r\n]|[^\x00-\xFF]"
# The CSV writer requires quote and comment characters. These two are outside the encoding, so they
# never appear in a written row and nothing is ever quoted.
_NO_QUOTING_OPTIONS = {"quote": "Ā", "escape": "Ā", "comment": "ā"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and decode the files under `path` into a `line` column. Large files are read in splits."""
    raw_df = spark.read.text(path, recursiveFileLookup=True)
    return raw_df.selectExpr(f"decode(CAST(value AS binary), '{ENCODING}') AS line")


def read_staging_tsv(
    spark: SparkSession, path: str, columns: Sequence[str], header: bool = False
) -> DataFrame:
    """Parse each non-empty line into the given string columns, plus `reason` and the raw `line`.

    Empty fields become null. A line with the wrong number of fields gets all-null fields and the
    reason `field_count`. If `header` is set, lines that exactly match the header are skipped.
    """
    lines_df = read_lines(spark, path).filter("line != ''")
    if header:
        lines_df = lines_df.filter(F.col("line") != "\t".join(columns))
    field_count_matches = f"size(fields) = {len(columns)}"
    return lines_df.selectExpr("line", r"split(line, '\t') AS fields").selectExpr(
        *(
            f"CASE WHEN {field_count_matches} THEN nullif(get(fields, {i}), '') END AS `{name}`"
            for i, name in enumerate(columns)
        ),
        f"CASE WHEN NOT {field_count_matches} THEN 'field_count' END AS reason",
        "line",
    )


def export_tsv(df: DataFrame, path: str, header: bool = True) -> DataFrame:
    """Write `df` as TSV to a new directory and return the rows the format cannot represent.

    Nulls and empty strings become empty fields, and fractional numbers get six decimal places. Rows
    with a tab, a line break or an unencodable character are rejected with the reason `unwritable`.
    """
    string_columns = [
        f"`{name}`" for name, data_type in df.dtypes if data_type == "string"
    ]
    is_unwritable = F.concat_ws("", *string_columns).rlike(_UNWRITABLE_CHAR_PATTERN)
    (
        df.filter(~is_unwritable)
        .selectExpr(
            *(
                f"{_to_string_expr(name, data_type)} AS `{name}`"
                for name, data_type in df.dtypes
            )
        )
        .write.options(**_NO_QUOTING_OPTIONS)
        .csv(
            path,
            sep="\t",
            lineSep="\n",
            encoding=ENCODING,
            header=header,
            nullValue="",
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )
    return df.filter(is_unwritable).selectExpr("*", "'unwritable' AS reason")


def _to_string_expr(name: str, data_type: str) -> str:
    if data_type.startswith("decimal"):
        return f"CAST(CAST(`{name}` AS decimal(38,6)) AS string)"
    if data_type in ("float", "double"):
        return f"CASE WHEN `{name}` IS NOT NULL THEN format_string('%f', `{name}`) END"
    return f"CAST(`{name}` AS string)"
