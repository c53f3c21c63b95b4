"""Money is stored and summed as exact decimals; only final results are cast to double."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_percent_discount(price_col: str, percent_col: str) -> Column:
    """Return the discounted price without rounding. A null percentage means no discount."""
    return F.expr(f"{price_col} * (100L - coalesce({percent_col}, 0)) * 0.01BD")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, for consumers that do not support decimals."""
    return df.selectExpr(
        *(
            (
                f"CAST(`{name}` AS double) AS `{name}`"
                if dtype.startswith("decimal")
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )
