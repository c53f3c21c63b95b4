"""Approximate aggregations that use bounded-size sketches to avoid shuffling every sale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork import sizing
from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.joins import skew_join
from shelfwork.scratch import materialize

# 2^14 registers: at most 16 KB per sketch, with a standard error of about 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def buyer_sketches(sales: DataFrame, editions: DataFrame) -> DataFrame:
    """Return registered buyers' `copies` and a HyperLogLog id `sketch` per language and month."""
    user_sales = sales.dropna(subset=["user_id", "sale_date"]).selectExpr(
        "isbn", "user_id", "trunc(sale_date, 'month') AS sale_month"
    )
    return (
        skew_join(user_sales, editions.select("isbn", "language").dropna(), "isbn")
        .groupBy("language", "sale_month")
        .agg(
            *aliased_exprs(
                copies="count(*)", sketch=f"hll_sketch_agg(user_id, {_SKETCH_BITS})"
            )
        )
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct `buyers` per language and month. A null month rolls up all input months."""
    return sketches.groupingSets(
        [["language", "sale_month"], ["language"]], "language", "sale_month"
    ).agg(
        *aliased_exprs(
            copies="sum(copies)", buyers="hll_sketch_estimate(hll_union_agg(sketch))"
        )
    )


def price_quantiles(
    sales: DataFrame, editions: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Return priced `copies` and approximate sale price percentiles (`p10` etc.) per publisher."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    priced_sales = sales.filter("price IS NOT NULL").selectExpr(
        "isbn", "CAST(price AS double) AS price"
    )
    return (
        skew_join(priced_sales, editions.select("isbn", "editorial_name"), "isbn")
        .groupBy("editorial_name")
        .agg(
            *aliased_exprs(
                copies="count(*)",
                found=f"percentile_approx(price, array({fractions}), {_QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "editorial_name",
            "copies",
            *(f"found[{i}] AS p{p}" for i, p in enumerate(percentiles)),
        )
    )


def frequent_isbns(sales: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the ISBNs with at least `min_share` of all non-null-ISBN sales, and their `copies`.

    A frequent-items pass yields at most 2 / `min_share` candidates, including every ISBN above
    half that share. A second pass counts only those, so the long tail is never shuffled.
    """
    if not 0.0002 <= min_share <= 1:
        raise ValueError(f"share must lie between 0.0002 and 1, not {min_share}")
    isbns = sales.select("isbn").filter("isbn IS NOT NULL")
    # One task merges the partial summaries, so their number must not grow with the input splits.
    coalesced = isbns.coalesce(sizing.get_shuffle_partitions(sales.sparkSession))
    candidates = coalesced.freqItems(["isbn"], min_share / 2).selectExpr(
        "explode(isbn_freqItems) AS isbn", "true AS is_candidate"
    )
    counts = materialize(
        isbns.join(F.broadcast(candidates), "isbn", "left")
        .groupBy(*aliased_exprs(isbn="if(is_candidate, isbn, NULL)"))
        .agg(*aliased_exprs(copies="count(*)"))
    )
    total = counts.selectExpr("coalesce(sum(copies), 0)").first()[0]
    frequent = counts.filter(f"isbn IS NOT NULL AND copies >= {min_share}BD * {total}")
    return frequent.selectExpr("*", f"{total}L AS total_copies")
