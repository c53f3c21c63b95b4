"""Find all pairs of strings within edit distance 2 without a cross join.

Each string is split into five segments, of which two edits can affect at most two. The other three
form a signature used as a blocking key: only strings that share one are compared. Oversized blocks,
such as names with a long common prefix, use signatures made by deleting up to two characters
instead. Near-duplicates also share a deletion signature, so neither method misses a pair.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame

from shelfwork import sizing
from shelfwork.functions.columns import aliased_exprs
from shelfwork.operators.joins import fan_out_join, skew_join
from shelfwork.scratch import materialize

MAX_DISTANCE = 2

_NUM_SEGMENTS = 5
# The length changes two edits can make to two segments without shortening the whole string.
_LENGTH_DELTAS = ((0, 0), (1, -1), (-1, 1), (1, 0), (0, 1), (2, 0), (1, 1), (0, 2))


def find_near_duplicate_pairs(texts: DataFrame) -> DataFrame:
    """Return pairs `first` < `second` at edit `distance` 1 or 2 from one column of unique texts."""
    texts = sizing.repartition_if_small(texts.toDF("text"))
    index = materialize(_segment_signatures(texts, _LENGTH_DELTAS[:1]))
    probes = _segment_signatures(texts, _LENGTH_DELTAS)
    # A block is oversized once comparing its strings costs more than building deletion signatures.
    large_blocks = (
        index.groupBy("signature")
        .agg(*aliased_exprs(is_crowded="count(*) > 16 + pow(max(length(text)), 2) / 2"))
        .filter("is_crowded")
    )
    if large_blocks.isEmpty():
        return _verify_candidate_pairs(index, probes).distinct()
    large_blocks = materialize(large_blocks)
    fallback_texts = (
        skew_join(probes, large_blocks, "signature", "left_semi")
        .select("text")
        .distinct()
    )
    deletions = materialize(_deletion_signatures(fallback_texts))
    pruned_index = skew_join(index, large_blocks, "signature", "left_anti")
    return (
        _verify_candidate_pairs(pruned_index, probes)
        .union(_verify_candidate_pairs(deletions, deletions))
        .distinct()
    )


def _verify_candidate_pairs(index: DataFrame, probes: DataFrame) -> DataFrame:
    return (
        fan_out_join(probes, index.withColumnRenamed("text", "other"), "signature")
        .filter("text != other")
        .selectExpr(
            "least(text, other) AS first",
            "greatest(text, other) AS second",
            f"levenshtein(text, other, {MAX_DISTANCE}) AS distance",
        )
        .filter("distance > 0")
    )


def _segment_signatures(
    texts: DataFrame, length_deltas: tuple[tuple[int, int], ...]
) -> DataFrame:
    """Hash each string without segments i and j, assuming they were resized by `length_deltas`."""
    variants = ", ".join(
        f"({i}, {j}, {delta_i}, {delta_j})"
        for i, j in combinations(range(_NUM_SEGMENTS), 2)
        for delta_i, delta_j in length_deltas
        # For adjacent segments, only the combined length change matters.
        if j > i + 1 or delta_j == 0
    )

    def offset_sql(segment: str) -> str:
        return f"CAST(({segment}) * original DIV {_NUM_SEGMENTS} AS int)"

    prefix = f"left(text, {offset_sql('i')})"
    middle = f"substring(text, {offset_sql('i + 1')} + grow_i + 1, {offset_sql('j')} - {offset_sql('i + 1')})"
    suffix = f"right(text, original - {offset_sql('j + 1')})"
    return (
        texts.selectExpr("text", f"inline(array({variants})) AS (i, j, grow_i, grow_j)")
        .selectExpr("*", "length(text) - grow_i - grow_j AS original")
        .selectExpr(
            "text",
            f"xxhash64(original, i, j, {prefix}, {middle}, {suffix}) AS signature",
        )
    )


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash each string with characters i and j deleted, where position 0 deletes nothing."""

    def delete_char_sql(column: str, position: str) -> str:
        return f"concat(left({column}, {position} - 1), substring({column}, {position} + 1))"

    return (
        sizing.repartition_if_small(texts)
        .selectExpr("text", "explode(sequence(0, length(text))) AS i")
        .selectExpr("text", "i", f"{delete_char_sql('text', 'i')} AS shorter")
        .selectExpr("text", "shorter", "explode(sequence(0, greatest(i - 1, 0))) AS j")
        .selectExpr("text", f"xxhash64({delete_char_sql('shorter', 'j')}) AS signature")
    )
