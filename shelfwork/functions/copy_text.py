"""Format and parse the SQL COPY text format: tab-delimited values with backslash escapes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_MARKER = r"\N"

# COPY escape sequences for control characters. The backslash itself is handled separately.
_ESCAPES = {
    "\b": r"\b",
    "\t": r"\t",
    "\n": r"\n",
    "\v": r"\v",
    "\f": r"\f",
    "\r": r"\r",
}
# Replaces escaped backslashes while other escapes are decoded. Safe because raw fields have no tabs.
_BACKSLASH_PLACEHOLDER = "\\\t"
# Casts accept whitespace, extra decimal places and partial dates. These patterns reject them.
_INTEGER_PATTERN = r"[+-]?\d+"
_DATE_PATTERN = r"[+-]?\d{4,7}-\d\d-\d\d"
_PATTERNS_BY_TYPE = {
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" \d\d:\d\d:\d\d(\.\d{1,6})?",
}


class Field(NamedTuple):
    """A column definition: name, Spark type, NOT NULL constraint and maximum string length."""

    name: str
    kind: str
    is_required: bool = False
    longest: int | None = None


def format_data_line(df: DataFrame) -> Column:
    """Format each row as a COPY line without a line terminator. Decimals keep their full scale."""

    def format_field(name: str, dtype: str) -> Column:
        text = F.col(f"`{name}`").cast("string")
        if dtype == "string":
            for character, escape in {"\\": r"\\", **_ESCAPES}.items():
                text = F.replace(text, F.lit(character), F.lit(escape))
        return F.coalesce(text, F.lit(NULL_MARKER))

    return F.concat_ws("\t", *(format_field(*column) for column in df.dtypes))


def parse_data_lines(
    lines_df: DataFrame, fields: Sequence[Field], error_prefix: str
) -> DataFrame:
    """Parse each `line` into a typed row. An invalid line fails the job with `error_prefix`.

    A valid line has one value per field, and each value converts to its field without loss. Octal
    and hexadecimal escapes, which databases accept but do not write, are rejected.
    """
    split_df = lines_df.select("line", F.split("line", "\t").alias("texts"))
    raw_values = [F.get("texts", i) for i in range(len(fields))]
    values = map(_parse_field, raw_values, fields)
    typed_df = split_df.select(
        "*", *(value.alias(f"v{i}") for i, value in enumerate(values))
    )

    is_valid = F.size("texts") == len(fields)
    for i, (text, field) in enumerate(zip(raw_values, fields)):
        is_valid &= F.col(f"v{i}").isNotNull() | (text == NULL_MARKER) & F.lit(
            not field.is_required
        )
    parse_error = F.raise_error(
        F.concat(F.lit(error_prefix), F.left("line", F.lit(200)))
    )
    columns = [F.col(f"v{i}") for i in range(len(fields))]
    validated_df = typed_df.select(
        F.when(is_valid, columns[0]).otherwise(parse_error), *columns[1:]
    )
    return validated_df.toDF(*(field.name for field in fields))


def _parse_field(text: Column, field: Field) -> Column:
    """Parse raw text as the field's type, returning null for the null marker or invalid input."""
    if field.kind == "string":
        value = F.when(~text.contains("\\"), text).when(
            text != NULL_MARKER, _unescape(text)
        )
        value = F.try_validate_utf8(value)
        return (
            value
            if field.longest is None
            else F.when(F.length(value) <= field.longest, value)
        )
    pattern = _PATTERNS_BY_TYPE.get(field.kind, r"\S+")
    if field.kind.startswith("decimal"):
        scale = field.kind.rstrip(")").partition(",")[2]
        pattern = rf"{_INTEGER_PATTERN}(\.\d{{0,{scale}}}0*)?"
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(field.kind))


def _unescape(text: Column) -> Column:
    text = masked_text = F.replace(text, F.lit(r"\\"), F.lit(_BACKSLASH_PLACEHOLDER))
    for character, escape in _ESCAPES.items():
        text = F.replace(text, F.lit(escape), F.lit(character))
    # Any other escaped character is taken literally, so drop its backslash.
    text = F.replace(
        F.regexp_replace(text, r"\\(?!\t)", ""),
        F.lit(_BACKSLASH_PLACEHOLDER),
        F.lit("\\"),
    )
    return F.when(~masked_text.rlike(r"\\([0-7]|x\p{XDigit}|\z)"), text)
