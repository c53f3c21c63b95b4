"""Date ranges. Both bounds are inclusive, a null bound is open, and a reversed range is empty."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.joins import fan_out_join

# Sentinel day number for open-ended ranges, beyond any valid date.
_OPEN_END_DAY = 1 << 40
# Bin sizes as powers of two: 16, 256 and 4096 days, then the whole calendar.
_CELL_BITS = (4, 8, 12, 62)


def day_number_sql(date: str) -> str:
    """Build SQL that converts a date to days since the Unix epoch."""
    return f"CAST(unix_date({date}) AS bigint)"


def day_to_date_sql(day: str) -> str:
    """Build SQL that converts a day number to a date, or to null for the open-ended sentinel."""
    return f"CASE WHEN abs({day}) < {_OPEN_END_DAY} THEN date_from_unix_date(CAST({day} AS int)) END"


def with_day_bounds(periods: DataFrame) -> DataFrame:
    """Convert `start_date` and `end_date` to `first_day` and `last_day`; drop empty periods."""
    return periods.selectExpr(
        "* EXCEPT (start_date, end_date)",
        f"coalesce({day_number_sql('start_date')}, {-_OPEN_END_DAY}) AS first_day",
        f"coalesce({day_number_sql('end_date')}, {_OPEN_END_DAY}) AS last_day",
    ).filter("first_day <= last_day")


def join_covering_periods(
    points: DataFrame, periods: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Range-join each point to the periods that contain its `day` and match any join keys.

    Each period is assigned to the one or two bins it overlaps, at a bin size close to its length,
    and each point probes one bin of every size. This turns the range condition into an equi-join
    that compares a point only with nearby periods, even when there is no join key.
    """
    bin_size_cases = " ".join(
        f"WHEN last_day - first_day < {1 << b} THEN {b}" for b in _CELL_BITS
    )
    binned_periods = periods.selectExpr(
        "*", f"CASE {bin_size_cases} END AS _bits"
    ).selectExpr(
        "*",
        "explode(sequence(shiftright(first_day, _bits), shiftright(last_day, _bits))) AS _cell",
    )
    binned_points = points.selectExpr(
        "*", f"explode(array{_CELL_BITS}) AS _bits"
    ).selectExpr("*", "shiftright(day, _bits) AS _cell")
    return (
        fan_out_join(binned_points, binned_periods, [*on, "_bits", "_cell"])
        .filter("day BETWEEN first_day AND last_day")
        .drop("_bits", "_cell")
    )


def merge_periods(periods: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent periods per key, counting each result's inputs in `periods`.

    Periods are first aggregated into start and end counts per day. The sweep-line window therefore
    sees at most one row per key and calendar day, however many periods the key has.
    """
    window_sql = f"OVER (PARTITION BY {key} ORDER BY day)"
    return (
        with_day_bounds(periods.select(key, "start_date", "end_date"))
        .selectExpr(key, "stack(2, first_day, 1, last_day + 1, -1) AS (day, step)")
        .groupBy(key, "day")
        .agg(*aliased_exprs(step="sum(step)", opened="count_if(step = 1)"))
        .withColumn("open_before", F.expr(f"sum(step) {window_sql} - step"))
        .withColumn("run", F.expr(f"count_if(open_before = 0) {window_sql}"))
        .groupBy(key, "run")
        .agg(
            *aliased_exprs(
                first_day="min(day)", last_day="max(day) - 1", periods="sum(opened)"
            )
        )
        .selectExpr(
            key,
            f"{day_to_date_sql('first_day')} AS start_date",
            f"{day_to_date_sql('last_day')} AS end_date",
            "periods",
        )
    )
