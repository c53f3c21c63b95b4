"""Query plan size estimates that let operators apply large-input safeguards only when needed.

These helpers read file sizes and planner statistics and never trigger a job. Sizes are compared
with Spark's auto-broadcast threshold, so setting it to -1 forces every operator onto its
large-input path.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Minimum file count for a table that is rewritten file by file, regardless of its size.
MIN_FILES = 8

# The keys in this many input bytes fit comfortably in a task's memory after decompression.
_BYTES_PER_GROUPING_TASK = 16 << 20
_UNKNOWN_BYTES = (1 << 63) - 1

_SIZE_CHANGING_NODES = {"Aggregate", "Filter", "Join"}
_SCAN_NODES = {"Filter", "LogicalRelation", "Project", "Range", "Union"}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of `df`; the result is very large if a size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_estimate_plan_bytes(leaves.apply(i)) for i in range(leaves.size()))


def is_small(df: DataFrame) -> bool:
    """Return whether the total input of `df` is too small for key skew to overload a task."""
    return estimate_input_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark will automatically broadcast `df` in a join."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return _estimate_plan_bytes(plan) <= _get_broadcast_threshold(df.sparkSession)


def may_be_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` exceeds the broadcast threshold based on an unreliable size estimate.

    The planner cannot predict the output size of an aggregate, filter or join.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    exceeds_threshold = (
        0 <= _get_broadcast_threshold(df.sparkSession) < _estimate_plan_bytes(plan)
    )
    return exceeds_threshold and any(
        node in _SIZE_CHANGING_NODES for node in _iter_node_names(plan)
    )


def max_broadcast_rows(spark: SparkSession, row_bytes: int) -> int:
    """Return how many rows of the given size fit within the auto-broadcast threshold."""
    return max(_get_broadcast_threshold(spark), 0) // row_bytes


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether `df` only scans, filters, projects and unions, making it cheap to reread."""
    return all(
        node in _SCAN_NODES
        for node in _iter_node_names(df._jdf.queryExecution().analyzed())
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across cores before a fan-out; large inputs are already split."""
    spark = df.sparkSession
    if not is_small(df):
        return df
    return df.repartition(
        min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )


def repartition_if_large(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large input by key, scaling the partition count to bound partition size.

    Grouping by these keys then avoids building a hash table per input split, and Spark does not
    coalesce partitions that are small only when compressed. The caller must ensure that the keys
    are not skewed.
    """
    if is_small(df):
        return df
    input_bytes = estimate_input_bytes(df)
    min_partitions = (
        input_bytes // _BYTES_PER_GROUPING_TASK if input_bytes < _UNKNOWN_BYTES else 0
    )
    return df.repartition(
        max(min_partitions, get_shuffle_partitions(df.sparkSession)), *keys
    )


def deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that spreads identical rows in a shuffle and is stable across task retries.

    With rand(), a retried task would send rows to different partitions, dropping some and
    duplicating others. Row position has the same problem, unless the rows are scanned directly from
    files in a deterministic order.
    """
    return (
        F.monotonically_increasing_id() if is_plain_scan(df) else F.spark_partition_id()
    )


def _iter_node_names(plan) -> Iterator[str]:
    yield plan.nodeName()
    children = plan.children()
    for i in range(children.size()):
        yield from _iter_node_names(children.apply(i))


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
