"""Convert a DataFrame of keys into filters that support predicate pushdown.

A join scans a whole table to find a few rows. A filter on literals lets Spark prune partitions, and
lets Parquet skip row groups (by min/max statistics, dictionaries and Bloom filters) and pages (by
min/max statistics). Small key sets become an IN list, and larger ones a few ranges that exclude the
widest gaps between keys. The data collected to the driver is bounded for any number of keys.

Pushdown supports integer, date and string keys. Other types fall back to a join alone.
"""

from __future__ import annotations

from functools import cached_property
from heapq import nlargest
from itertools import pairwise
from statistics import median_low
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, StringType

from shelfwork.operators.joins import HotKeys, skew_join
from shelfwork.scratch import materialize_if_needed

MOST_LISTED = 1000
MAX_RANGES = 32

# Keys are binned by distance from a pivot key, with this many bins per doubling of the distance.
_BINS_PER_DOUBLING = 64
# Strings that share a prefix of this many bytes are treated as having no gap between them.
_SIGNIFICANT_BYTES = 32


class _KeyCodec(NamedTuple):
    """SQL to encode a key as an order-preserving integer or binary value, and to decode it."""

    plain: str
    typed: str

    def literal(self, key: int | bytes) -> str:
        """Render an encoded key as SQL. Strings use hex literals, which need no escaping."""
        return self.typed.format(key if isinstance(key, int) else f"X'{key.hex()}'")


_INTEGER_CODEC = _KeyCodec("key", "{}")
_KEY_CODECS = {
    DateType(): _KeyCodec("unix_date(key)", "date_from_unix_date({})"),
    StringType(): _KeyCodec("binary(key)", "string({})"),
}


class KeySet:
    """The distinct values of a single-column DataFrame, cast to a `key` column of type `kind`.

    Nulls and values that the type cannot represent are dropped, since they would match nothing.
    """

    def __init__(self, values: DataFrame, kind: DataType):
        typed = values.toDF("given").select(
            "given", F.col("given").try_cast(kind).alias("key")
        )
        self.rows = materialize_if_needed(
            typed.filter("key = given").select("key").distinct()
        )
        self._form = (
            _INTEGER_CODEC if isinstance(kind, IntegralType) else _KEY_CODECS.get(kind)
        )

    def select(
        self, rows: DataFrame, column: str, hot: HotKeys | None = None
    ) -> DataFrame:
        """Return the rows whose `column` is in the key set. `hot` is passed to any `skew_join`."""
        candidates = self.narrow(rows, column)
        if self._is_listed:
            return candidates
        matched = skew_join(
            candidates, self.rows.toDF(column), column, "left_semi", hot
        )
        return matched.select(*rows.columns)

    def narrow(self, rows: DataFrame, column: str) -> DataFrame:
        """Pre-filter `rows` on `column` without a join. The result may include false positives."""
        if self._form is None:
            return rows
        literal = self._form.literal
        if self._is_listed:
            return rows.filter(
                f"`{column}` IN ({', '.join(map(literal, self._some)) or 'NULL'})"
            )
        range_predicates = (
            f"`{column}` >= {literal(low)} AND `{column}` <= {literal(high)}"
            for low, high in self._ranges
        )
        return rows.filter(" OR ".join(range_predicates))

    @property
    def _is_listed(self) -> bool:
        return self._form is not None and len(self._some) <= MOST_LISTED

    @property
    def _plain(self) -> DataFrame:
        return self.rows.selectExpr(f"{self._form.plain} AS key")

    @cached_property
    def _some(self) -> list[int | bytes]:
        return [key for (key,) in self._plain.take(MOST_LISTED + 1)]

    @cached_property
    def _ranges(self) -> list[tuple[int | bytes, int | bytes]]:
        bins = self._plain.groupBy(
            _bin(F.col("key"), median_low(self._some)).alias("bin")
        )
        lows, highs = zip(
            *sorted(bins.agg(F.min("key"), F.max("key")).drop("bin").collect())
        )
        gaps = {
            i: _key_to_ordinal(lows[i]) - _key_to_ordinal(highs[i - 1])
            for i in range(1, len(lows))
        }
        split_points = [
            0,
            *sorted(nlargest(MAX_RANGES - 1, gaps, key=gaps.get)),
            len(lows),
        ]
        return [(lows[start], highs[end - 1]) for start, end in pairwise(split_points)]


def build_key_set(rows: DataFrame, column: str, values: DataFrame) -> KeySet:
    """Build a `KeySet` from a single-column DataFrame, using the type of `column` in `rows`."""
    return KeySet(values, rows.schema[column].dataType)


def filter_by_keys(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Return rows whose `column` is in `values`. Data skipping works best if sorted by `column`."""
    return build_key_set(rows, column, values).select(rows, column)


def _bin(key: Column, pivot: int | bytes) -> Column:
    """Assign a key to one of a bounded number of bins, which get narrower towards `pivot`."""
    if isinstance(pivot, int):
        return _log_scale_bin(key.cast("double") - pivot)
    prefix_lengths = range(min(len(pivot) + 1, _SIGNIFICANT_BYTES))
    prefixes = F.array(*(F.lit(pivot[:length]) for length in prefix_lengths))
    mismatch_pos = F.size(F.filter(prefixes, lambda prefix: F.startswith(key, prefix)))

    def read_next_bytes(text: Column) -> Column:
        return F.conv(
            F.rpad(F.hex(F.substring(text, mismatch_pos, 2)), 4, "0"), 16, 10
        ).cast("int")

    return F.struct(
        mismatch_pos,
        _log_scale_bin(read_next_bytes(key) - read_next_bytes(F.lit(pivot))),
    )


def _log_scale_bin(offset: Column) -> Column:
    return F.floor(F.sign(offset) * F.log2(1 + F.abs(offset)) * _BINS_PER_DOUBLING)


def _key_to_ordinal(key: int | bytes) -> int:
    """Map a key to an integer so that gaps between keys can be measured."""
    if isinstance(key, int):
        return key
    return int.from_bytes(
        key[:_SIGNIFICANT_BYTES].ljust(_SIGNIFICANT_BYTES, b"\0"), "big"
    )
