"""Exactly-once delivery of micro-batches into a store."""

from __future__ import annotations

import logging
import random
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shelfwork import schemas
from shelfwork.scratch import discarding_steps
from shelfwork.sources.store import StoreTransaction, Store

logger = logging.getLogger(__name__)

_BATCHES_PER_COMPACTION = 50
_ATTEMPTS = 12
_INITIAL_BACKOFF_SECONDS = 0.1
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

BatchHandler = Callable[[StoreTransaction, DataFrame], object]


@dataclass(frozen=True)
class Pace:
    """Trigger interval (None to run once) and maximum number of files per micro-batch."""

    interval: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader configured with the per-batch file limit."""
        limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        return spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d", **limit
        )

    def arriving(self, spark: SparkSession, inbox: str, table: str) -> DataFrame:
        """Stream Parquet files from `inbox` and its subdirectories using the table's schema."""
        return self.reader(spark).schema(schemas.build_schema_ddl(table)).parquet(inbox)


RUN_ONCE = Pace()


def start(
    stream: DataFrame, store: Store, name: str, handler: BatchHandler, pace: Pace
) -> StreamingQuery:
    """Start a query that runs `handler` on each micro-batch in its own transaction.

    On a commit conflict, the batch is retried against the latest snapshot, so multiple streams can
    share a store. Retries use exponential backoff with jitter, and the stream fails once they are
    exhausted. The checkpoint is kept in the store's directory because neither is usable without
    the other.
    """

    def commit_with_retry(batch: DataFrame, batch_id: int) -> None:
        for attempt in range(_ATTEMPTS):
            store.refresh()
            try:
                return _commit_batch_idempotently(store, name, handler, batch, batch_id)
            except FileExistsError:
                logger.info(
                    "batch %d of the %s stream was overtaken; trying again",
                    batch_id,
                    name,
                )
                time.sleep(random.uniform(0, _INITIAL_BACKOFF_SECONDS * 2**attempt))
        raise RuntimeError(
            f"batch {batch_id} of the {name} stream was overtaken {_ATTEMPTS} times"
        )

    # Per-invoice and per-buyer state never expires, so use RocksDB to keep it off the heap.
    if store.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        store.spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_with_retry)
        .option("checkpointLocation", f"{store.warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def _commit_batch_idempotently(
    store: Store, name: str, handler: BatchHandler, batch: DataFrame, batch_id: int
) -> None:
    """Commit a batch together with its ID, or skip it if that ID is already committed.

    Spark replays a batch if the query stops after calling the sink but before checkpointing it.
    """
    batch_id_key = f"stream.{name}.batch"
    query_id_key = f"stream.{name}.query"
    query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if store.warehouse.mark(query_id_key) not in (None, query_id):
        raise RuntimeError(f"the {name} stream has lost its checkpoint for this store")
    last_batch_id = store.warehouse.mark(batch_id_key)
    if last_batch_id is not None and batch_id <= last_batch_id:
        # Stateful operators save their state only when the batch is consumed.
        batch.write.format("noop").mode("append").save()
        return
    with discarding_steps(), store.change() as transaction:
        handler(transaction, batch)
        transaction.set_mark(batch_id_key, batch_id)
        transaction.set_mark(query_id_key, query_id)
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            for table in store.warehouse.tables():
                transaction.compact(table)
