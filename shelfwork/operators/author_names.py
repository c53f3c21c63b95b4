"""Detection of author name variants that the hand-written rules miss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwork.functions.columns import aliased_exprs
from shelfwork.functions.names import name_key
from shelfwork.operators.joins import HotKeys, skew_join
from shelfwork.operators.near_text import find_near_duplicate_pairs
from shelfwork.scratch import materialize, materialize_if_needed

MOST_FREQUENT_NAME_SQL = "min_by(author_name, struct(-row_count, author_name))"


def count_author_spellings(catalog: DataFrame) -> DataFrame:
    """Return each distinct non-null `author_name` with its `row_count`."""
    rows_with_author = catalog.filter("author_name IS NOT NULL")
    return rows_with_author.groupBy("author_name").agg(
        *aliased_exprs(row_count="count(*)")
    )


def author_spelling_groups(catalog: DataFrame) -> DataFrame:
    """Group names that differ only in case, accents, punctuation or word order.

    Each group's most frequent spelling is returned as `proposed_name`.
    """
    keyed_names = materialize_if_needed(
        count_author_spellings(catalog).withColumn("name_key", name_key("author_name"))
    )
    proposed_names = (
        keyed_names.groupBy("name_key")
        .agg(
            *aliased_exprs(
                proposed_name=MOST_FREQUENT_NAME_SQL, names="count_if(name_key != '')"
            )
        )
        .filter("names > 1")
    )
    return skew_join(keyed_names, proposed_names, "name_key").selectExpr(
        "author_name", "name_key", "proposed_name", "row_count"
    )


def similar_author_names(catalog: DataFrame) -> DataFrame:
    """Return all pairs of names at edit distance 1 or 2, with the row count of each name."""
    name_counts = materialize(count_author_spellings(catalog))
    pairs = materialize(find_near_duplicate_pairs(name_counts.select("author_name")))
    pairs_with_counts = skew_join(
        pairs, name_counts.toDF("first", "first_rows"), "first"
    )
    pairs_with_counts = skew_join(
        pairs_with_counts,
        name_counts.toDF("second", "second_rows"),
        "second",
        hot=HotKeys(pairs, "second"),
    )
    return pairs_with_counts.selectExpr(
        "first AS first_name",
        "second AS second_name",
        "distance",
        "first_rows",
        "second_rows",
    )
