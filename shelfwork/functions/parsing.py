"""Strict parsers for ids, prices, dates and numbers in string columns.

A value is parsed only if the entire string matches the expected format, ignoring surrounding spaces.
Invalid input returns null, never an error, a zero or a truncated value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwork.functions.columns import as_column
from shelfwork.schemas import LIST_PRICE_TYPE

ID_PATTERN = "[0-9]{1,18}"
PRICE_PATTERN = "[0-9]{1,10}(?:[.,][0-9]{1,2})?"
YEAR_FIRST_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
DAY_FIRST_DATE_PATTERN = "[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}"
ISBN = "[0-9]{13}|[0-9]{9}[0-9X]"
INTEGER_PATTERN = "[+-]?[0-9]+"
FLOAT_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

TYPE_NAMES = ("INT", "STR", "LLNG", "DBL")


def parse_id(text: Column | str) -> Column:
    """Parse 1 to 18 digits as a bigint, so `007` becomes 7."""
    return _null_unless_matches(text, ID_PATTERN).cast("bigint")


def parse_price(text: Column | str) -> Column:
    """Parse a price with a decimal comma or point, so `12,5` becomes 12.50."""
    return F.translate(_null_unless_matches(text, PRICE_PATTERN), ",", ".").cast(
        LIST_PRICE_TYPE
    )


def parse_date(text: Column | str) -> Column:
    """Parse a valid year-month-day date, such as `2018-3-7`."""
    return _null_unless_matches(text, YEAR_FIRST_DATE_PATTERN).try_cast("date")


def parse_day_first_date(text: Column | str) -> Column:
    """Parse a valid day-month-year date, such as `7-3-2018`."""
    parts = F.split(F.trim(_null_unless_matches(text, DAY_FIRST_DATE_PATTERN)), "-")
    return F.array_join(F.reverse(parts), "-").try_cast("date")


def parse_isbn(text: Column | str) -> Column:
    """Parse a 10- or 13-character ISBN, trimming trailing spaces."""
    isbn = F.rtrim(text)
    return F.when(isbn.rlike(rf"\A(?:{ISBN})\z"), isbn)


def parse_typed(text: Column | str, type_name: str) -> Column:
    """Parse text as a 32-bit INT, a 64-bit LLNG or a finite DBL. STR is returned unchanged."""
    match type_name:
        case "STR":
            return as_column(text)
        case "INT":
            return _null_unless_matches(text, INTEGER_PATTERN).try_cast("int")
        case "LLNG":
            return _null_unless_matches(text, INTEGER_PATTERN).try_cast("bigint")
        case "DBL":
            number = _null_unless_matches(text, FLOAT_PATTERN).try_cast("double")
            return F.when(F.abs(number) < float("inf"), number)
    raise ValueError(
        f"unknown type name {type_name!r}; expected one of {', '.join(TYPE_NAMES)}"
    )


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    # Anchor with `\z`, because `$` also matches before a trailing newline.
    text = as_column(text)
    return F.when(text.rlike(rf"\A *(?:{pattern}) *\z"), text)
