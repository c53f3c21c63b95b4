"""Scratch storage in a directory shared by all cluster nodes.

Intermediate results are written there as Parquet. This truncates lineage, survives executor loss,
and gives the planner accurate sizes for choosing join strategies.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfwork import files, sizing

# The directory of each materialized DataFrame. `release_materialized` deletes only these paths.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_materialized_in_scope: ContextVar[list[DataFrame] | None] = ContextVar(
    "made_in_block", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may leave it unset."""
    sc = spark.sparkContext
    directory = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if directory:
        return directory.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="shelfwork-")
    _remove_at_exit(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, so that it is computed only once.

    The files are deleted by `release_materialized` or when the application exits.
    """
    spark = df.sparkSession
    directory = new_scratch_path(spark, "step")
    df.write.parquet(directory)
    _remove_at_exit(spark, directory)
    materialized = spark.read.schema(df.schema).parquet(directory)
    _materialized_paths[materialized] = directory
    if (scope := _materialized_in_scope.get()) is not None:
        scope.append(materialized)
    return materialized


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames no longer in use; ignore other DataFrames."""
    for df in dfs:
        if directory := _materialized_paths.pop(df, None):
            filesystem, path = files.get_filesystem_and_path(df.sparkSession, directory)
            filesystem.delete(path, True)
            filesystem.cancelDeleteOnExit(path)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize `df` unless it is small or a plain scan, where recomputing is cheaper."""
    return df if sizing.is_small(df) or sizing.is_plain_scan(df) else materialize(df)


def run_concurrently(*funcs: Callable[[], Any]) -> list:
    """Run independent callables concurrently to improve cluster utilization."""
    spark = SparkSession.active()
    targets = [inheritable_thread_target(spark)(func) for func in funcs]
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


@contextmanager
def discarding_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release the DataFrames materialized inside the block when it exits.

    Yields a function that materializes a DataFrame and retains it beyond the block.
    """
    outer_scope = _materialized_in_scope.get()
    scope: list[DataFrame] = []

    def retain(df: DataFrame) -> DataFrame:
        materialized = df if df in scope else materialize(df)
        scope.remove(materialized)
        if outer_scope is not None:
            outer_scope.append(materialized)
        return materialized

    token = _materialized_in_scope.set(scope)
    try:
        yield retain
    finally:
        _materialized_in_scope.reset(token)
        release_materialized(*scope)


def _remove_at_exit(spark: SparkSession, directory: str) -> None:
    filesystem, path = files.get_filesystem_and_path(spark, directory)
    filesystem.deleteOnExit(path)
