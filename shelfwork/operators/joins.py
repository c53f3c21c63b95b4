"""Equi-joins that keep partitions balanced when join keys are skewed.

Adaptive query execution splits a skewed join only in some plan shapes, and detects skew from input
size, not output size. These joins detect hot keys first and split each into tiles: one side is
salted across several tasks, and the other side's rows for that key are replicated to each. Every
pair of rows still matches exactly once, so results equal those of a plain join. All other keys are
shuffled as usual, and inputs too small for skew to matter skip detection.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork import sizing
from shelfwork.functions.columns import aliased_exprs
from shelfwork.scratch import materialize, materialize_if_needed

logger = logging.getLogger(__name__)

_SAMPLE_BYTES = 256 << 20
_SMALLEST_SAMPLE = 1e-5
# No tile should exceed half the size of an average partition.
_TILES_PER_PARTITION = 2
# Broadcast budget for the right rows of one frequent key, and the maximum number of such keys.
_BYTES_PER_FREQUENT_KEY = 64
_MAX_FREQUENT_KEYS = 200_000

Keys = str | Sequence[str]
# Maps each hot key's hash to its number of (left, right) salt buckets.
Tiles = dict[int, tuple[int, int]]


class HotKeys:
    """The skewed keys of `rows`, detected lazily by sampling and then cached.

    Pass an existing uniform `sample` to avoid scanning `rows`.
    """

    def __init__(self, rows: DataFrame, on: Keys, sample: DataFrame | None = None):
        self._rows = rows
        self._searched = rows if sample is None else sample
        self._on = _as_list(on)

    @cached_property
    def is_small(self) -> bool:
        """Whether there are too few rows for any key to overload a task."""
        return sizing.is_small(self._rows)

    @cached_property
    def tiles(self) -> Tiles:
        """The salt bucket counts for each hot key, indexed by the key's xxhash64."""
        counts = self._sample().groupBy(F.xxhash64(*self._on).alias("key")).count()
        grids = _allocate_tiles(
            counts.selectExpr("key", "count AS left_rows", "0 AS right_rows")
        )
        # An outer, semi or anti join needs all right rows of a key in each of its tiles.
        return {key: (height * width, 1) for key, (height, width) in grids.items()}

    def most_used(self, limit: int) -> DataFrame:
        """Return up to `limit` of the most frequent non-null keys in the sample."""
        counts = (
            self._sample()
            .dropna()
            .groupBy(*self._on)
            .agg(*aliased_exprs(_uses="count(*)"))
        )
        return materialize(
            counts.orderBy(F.desc("_uses"), *self._on).limit(limit).drop("_uses")
        )

    def _sample(self) -> DataFrame:
        fraction = _SAMPLE_BYTES / max(
            sizing.estimate_input_bytes(self._searched), _SAMPLE_BYTES
        )
        return self._searched.select(*self._on).sample(
            max(fraction, _SMALLEST_SAMPLE), seed=0
        )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join many `left` rows per key to few `right` rows: inner, left, left_semi or left_anti.

    Either side may be materialized first, to measure its size or sample it without recomputation.
    Passing `hot` keeps both sides lazy. It can be shared by several joins, or built from a cheaper
    table with the same keys as `left`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied right rows")
    on = _as_list(on)
    is_small = hot.is_small if hot else sizing.is_small(left)
    if not is_small and hot is None:
        right = _materialize_for_size_estimate(right)
    if is_small or sizing.is_broadcastable(right):
        return left.join(right, on, how)
    if hot is None:
        left = materialize_if_needed(left)
        hot = HotKeys(left, on)
    if hot.tiles:
        return _join_in_tiles(left, right, on, how, hot.tiles)
    return left.join(right, on, how)


def long_tail_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join like `skew_join`, but shuffle only the `left` rows with infrequent keys.

    Even if `right` is too large to broadcast, its rows for a bounded number of frequent keys are
    not. Left rows with a frequent or null key are joined without a shuffle. This costs a second
    scan of `left`, which is worthwhile when its rows are wide and most have a frequent key.
    """
    spark = left.sparkSession
    max_keys = min(
        sizing.max_broadcast_rows(spark, _BYTES_PER_FREQUENT_KEY), _MAX_FREQUENT_KEYS
    )
    # With fewer broadcast keys than this, one of the remaining keys could still overload a task.
    too_few_keys = max_keys < _TILES_PER_PARTITION * sizing.get_shuffle_partitions(
        spark
    )
    is_small = hot.is_small if hot else sizing.is_small(left)
    if too_few_keys or is_small or sizing.is_broadcastable(right):
        return skew_join(left, right, on, how, hot)
    if hot is None:
        left = materialize_if_needed(left)
        hot = HotKeys(left, on)
    frequent_keys = F.broadcast(
        hot.most_used(max_keys).withColumn("_is_popular", F.lit(True))
    )
    flagged = left.join(frequent_keys, on, "left")
    is_head = F.col("_is_popular").isNotNull() | F.col(on).isNull()
    right_head = materialize(right.join(frequent_keys, on, "left_semi"))
    head = skew_join(flagged.filter(is_head), right_head, on, how, hot)
    return head.unionByName(flagged.filter(~is_head).join(right, on, how)).drop(
        "_is_popular"
    )


def fan_out_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Run a many-to-many inner join, balancing partitions by output size.

    Small inputs are balanced too, since they can still fan out. If the right side is known to be
    small it is broadcast instead, and the left rows are distributed regardless of key.
    """
    on = _as_list(on)
    num_partitions = sizing.get_shuffle_partitions(left.sparkSession)
    right = _materialize_for_size_estimate(right)
    if sizing.is_broadcastable(right):
        return sizing.repartition_if_small(left).join(F.broadcast(right), on)
    left = materialize_if_needed(left)
    right = materialize_if_needed(right)
    if tiles := _plan_output_tiles(left, right, on):
        return _join_in_tiles(left, right, on, "inner", tiles)
    # An explicit count stops Spark from coalescing partitions that are small only before the join.
    return left.repartition(num_partitions, *on).join(
        right.repartition(num_partitions, *on), on
    )


def _materialize_for_size_estimate(right: DataFrame) -> DataFrame:
    """Materialize `right` if it may be broadcastable, which costs less than a needless shuffle."""
    return materialize(right) if sizing.may_be_broadcastable(right) else right


def _plan_output_tiles(left: DataFrame, right: DataFrame, on: list[str]) -> Tiles:
    key = _key_hash(left, on).alias("key")
    keys = left.select(key, F.expr("true AS is_left")).union(
        right.select(key, F.lit(False))
    )
    count_exprs = aliased_exprs(
        left_rows="count_if(is_left)", right_rows="count_if(NOT is_left)"
    )
    return _allocate_tiles(keys.groupBy("key").agg(*count_exprs))


def _allocate_tiles(counts: DataFrame) -> Tiles:
    """Allocate a grid to each key whose input and output rows exceed one tile's share of the total.

    Fewer than `num_tiles` keys can exceed 1/`num_tiles` of the total, so the data collected here
    and broadcast later is bounded by the partition count, regardless of input size.
    """
    num_partitions = sizing.get_shuffle_partitions(counts.sparkSession)
    num_tiles = _TILES_PER_PARTITION * num_partitions
    work_per_key = counts.selectExpr(
        "*", "1D * left_rows * right_rows + left_rows + right_rows AS work"
    )
    total_work = work_per_key.selectExpr("sum(work)").scalar()
    hot_keys = work_per_key.select(
        "key",
        F.ceil(num_tiles * F.col("work") / total_work).alias("parts"),
        F.expr("left_rows / greatest(right_rows, 1) AS ratio"),
    ).filter("parts > 1")
    tiles = {}
    for key, target_splits, ratio in hot_keys.collect():
        splits = min(target_splits, num_partitions)
        # Roughly square tiles minimize row replication.
        right_splits = splits // min(splits, max(1, round(math.sqrt(splits * ratio))))
        tiles[key] = (splits // right_splits, right_splits)
    return tiles


def _join_in_tiles(
    left: DataFrame, right: DataFrame, on: list[str], how: str, tiles: Tiles
) -> DataFrame:
    """Run a salted join, sending each left row to one grid row and each right row to one column.

    A key's tiles map to consecutive partitions, so hash collisions cannot put them in the same one.
    """
    logger.info("splitting %d heavy values of %s in a join", len(tiles), ", ".join(on))
    spark = left.sparkSession
    num_partitions = sizing.get_shuffle_partitions(spark)
    heights, widths = zip(*tiles.values(), strict=True)
    grids = {"_key": list(tiles), "_height": heights, "_width": widths}
    key_hash = _key_hash(left, on)

    def partition_by_tile(
        df: DataFrame, salt_dim: str, replica_dim: str, tile_sql: str
    ) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns, "_tie_break"), salt_dim)
        is_replicated = max(grids[replica_dim]) > 1
        replica_id = (
            f"explode(sequence(0, coalesce({replica_dim} - 1, 0)))"
            if is_replicated
            else "0"
        )
        partition_id = f"CAST(pmod(_key % {num_partitions} + coalesce({tile_sql}, 0), {num_partitions}) AS int)"
        return (
            df.withColumns(
                {"_key": key_hash, "_tie_break": sizing.deterministic_salt(df)}
            )
            .join(F.broadcast(spark.createDataFrame(pa.table(grids))), "_key", "left")
            .select("*", salt.alias("_own"), F.expr(f"{replica_id} AS _copy"))
            .select(*df.columns, F.expr(f"{partition_id} AS _tile"))
            .repartitionById(num_partitions, "_tile")
        )

    left = partition_by_tile(left, "_height", "_width", "_own * _width + _copy")
    right = partition_by_tile(right, "_width", "_height", "_copy * _width + _own")
    return left.join(right, [*on, "_tile"], how).drop("_tile")


def _key_hash(left: DataFrame, on: list[str]) -> Column:
    # Equal keys of different type widths hash differently, so cast both sides to the left's types.
    return F.xxhash64(
        *(F.col(name).try_cast(left.schema[name].dataType) for name in on)
    )


def _as_list(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
