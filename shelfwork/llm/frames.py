"""DataFrame helpers shared by the corpus operators.

Hot keys are handled the same way throughout: aggregate per key with map-side combining, `store`
the result, and join it back. This plan shape lets adaptive query execution split skewed partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork import sizing
from shelfwork.functions.columns import pushdown_barrier
from shelfwork.llm.arrays import rebatch_by_key
from shelfwork.operators.components import connected_components
from shelfwork.scratch import materialize

_MAX_BATCH_BYTES = 4 << 20
_MAX_BROADCAST_ROWS = 500_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BatchFunction = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a string."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def private_name(label: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{label}_{uuid.uuid4().hex[:12]}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once however often it is used, even in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


@contextmanager
def switched_on(spark: SparkSession, setting: str) -> Iterator[None]:
    """Enable a session config for jobs run inside the block, then restore its previous value."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each write inside the block as soon as it completes."""
    return switched_on(spark, _SHUFFLE_CLEANUP_CONF)


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and read it back."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for joining to full texts, and broadcast it if small.

    Shuffling the texts is expensive, so the broadcast limit is higher than Spark's own.
    """
    materialized = store(rows)
    broadcast_enabled = (
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return (
        F.broadcast(materialized)
        if broadcast_enabled and materialized.count() <= _MAX_BROADCAST_ROWS
        else materialized
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, since tasks expand batches to many times their size."""
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > _MAX_BATCH_BYTES
    ):
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _MAX_BATCH_BYTES)


def vectorized(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `function` in an Arrow UDF with a bounded batch size."""
    limit_arrow_batch_size(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        with _release_arrow_memory():
            return function(*columns)

    return F.arrow_udf(apply, return_type)


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace the given columns, ensuring that each is evaluated only once.

    Otherwise Spark would re-evaluate a Python UDF inside every other UDF that uses its result.
    """
    renames = {private_name(name): name for name in columns}
    computed = pushdown_barrier(
        **{temp_name: columns[name] for temp_name, name in renames.items()}
    )
    return rows.select("*", computed).drop(*columns).withColumnsRenamed(renames)


def map_batches(rows: DataFrame, function: BatchFunction, schema: str) -> DataFrame:
    """Flat-map `function` over the DataFrame's non-empty Arrow batches, with bounded batch size."""
    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: _apply_to_batches(function, filter(len, batches)), schema
    )


def map_groups(
    rows: DataFrame,
    key: str,
    function: BatchFunction,
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Like `map_batches`, but all rows with the same `key` are contiguous in one batch.

    The caller must bound the rows per key. Unlike `applyInArrow`, this has no per-group overhead.
    """
    limit_arrow_batch_size(rows.sparkSession)
    # An explicit count stops Spark from coalescing partitions that are small but costly to process.
    partitioned = rows.repartition(
        num_partitions or sizing.get_shuffle_partitions(rows.sparkSession), key
    )
    return partitioned.sortWithinPartitions(key).mapInArrow(
        lambda batches: _apply_to_batches(function, rebatch_by_key(batches, key)),
        schema,
    )


def assign_tiles(
    rows: DataFrame,
    group: str,
    key: str,
    is_cluster_member: str,
    compare_non_members: bool = True,
) -> DataFrame:
    """Replicate each row into one `tile` per block of its `group` that it must be compared with.

    Rows are hash-partitioned into blocks by `key`. The `own` column gives the number of blocks for
    cluster members, and `others` the number for the remaining rows. Members are already known to
    belong together, so they are compared only with non-members. If `compare_non_members` is set,
    non-members are also compared with each other.

    A tile holds two blocks, so its size is bounded regardless of group size. `side` is -1 for the
    lower block, 1 for the higher block, and 0 when a block is compared with itself.
    """
    first_partner = "0L" if compare_non_members else "others"
    key_hash = f"hash({key})"
    replicated = rows.filter("others > 0").selectExpr(
        "*",
        f"if({is_cluster_member}, others + pmod({key_hash}, own), pmod({key_hash}, others)) AS block",
        f"explode(if({is_cluster_member}, sequence(0L, others - 1), sequence({first_partner}, others + own - 1)))"
        " AS partner",
    )
    return replicated.selectExpr(
        "* EXCEPT (own, others, block, partner)",
        f"xxhash64({group}, least(block, partner), greatest(block, partner)) AS tile",
        "tinyint(sign(block - partner)) AS side",
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the materialized `a`-`b` edges with its component `leader` and `size`."""
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return connected_components(nodes, edges)


def _apply_to_batches(
    function: BatchFunction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with _release_arrow_memory():
        for batch in batches:
            yield from function(batch)


@contextmanager
def _release_arrow_memory() -> Iterator[None]:
    """Release unused pool memory after the block; Arrow would retain it even in an idle worker."""
    yield
    pa.default_memory_pool().release_unused()
