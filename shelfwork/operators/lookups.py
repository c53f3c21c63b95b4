"""Batch key lookups and inverted indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork import sizing
from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.joins import skew_join
from shelfwork.operators.key_sets import build_key_set


def lookup(
    df: DataFrame, key_col: str, values: DataFrame | Sequence, columns: Sequence[str]
) -> DataFrame:
    """Return `key_col` and `columns` for all rows whose key is in `values`.

    A list of values becomes a pushdown filter. A single-column DataFrame, which may be of any size,
    becomes a semi join. If `df` is large, it is pre-filtered with a predicate covering the values.
    """
    df = df.select(key_col, *columns)
    if not isinstance(values, DataFrame):
        return df.filter(F.col(key_col).isin(list(values)))
    key_set = build_key_set(df, key_col, values)
    if sizing.is_small(df):
        return df.join(key_set.rows.toDF(key_col), key_col, "left_semi")
    return key_set.select(df, key_col)


def build_postings(
    df: DataFrame, key_col: str, id_col: str, block_size: int = 100_000
) -> DataFrame:
    """Build an inverted index with the sorted `row_ids` and their count `n` per key and id `block`.

    Row ids are unique, so a posting list never exceeds `block_size`, however frequent its key is.
    """
    if block_size < 1:
        raise ValueError(f"block_size must be at least 1, not {block_size}")
    block_sql = f"{id_col} DIV {block_size} - if({id_col} % {block_size} < 0, 1, 0)"
    return df.groupBy(key_col, *aliased_exprs(block=block_sql)).agg(
        *aliased_exprs(n="count(*)", row_ids=f"sort_array(collect_list({id_col}))")
    )


def lookup_row_ids(
    postings: DataFrame, key_col: str, values: DataFrame | Sequence
) -> DataFrame:
    """Look up key values in an inverted index and return each matching `row_id` and its `block`."""
    posting_lists = lookup(postings, key_col, values, ["block", "row_ids"])
    return posting_lists.selectExpr(key_col, "block", "explode(row_ids) AS row_id")


def lookup_keys_by_row_id(
    postings: DataFrame, key_col: str, row_ids: DataFrame
) -> DataFrame:
    """Return the key of each `row_id` in an inverted index, searching only the matching blocks."""
    ids_by_block = row_ids.groupBy("block").agg(
        *aliased_exprs(wanted="collect_set(row_id)")
    )
    posting_lists = skew_join(postings, ids_by_block, "block")
    return posting_lists.selectExpr(
        key_col, "explode(array_intersect(row_ids, wanted)) AS row_id"
    )
