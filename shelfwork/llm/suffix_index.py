"""Incremental corpus index of sparse suffix arrays (logarithmic method, Bentley and Saxe, 1980).

Each new batch of documents gets its own suffix array, which is merge-joined with every existing
level to find long matches. Levels with the same batch count are then merged, like carries in a
binary counter, so n batches produce about log2(n) levels and each suffix is rewritten about
log2(n) times.

A full suffix array would be many times larger than the text, so only `anchors` are indexed. Each
level is a table bucketed and sorted by anchor prefix (`head`), so the joins need no shuffle. Most
prefixes are unique and only store a pointer into their text. When prefixes match, the surrounding
text segments are compared (see `stretches`) and kept in the level as that prefix's *variants*.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwork import files, sizing
from shelfwork.llm import stretches
from shelfwork.llm.anchors import find_anchors
from shelfwork.llm.arrays import to_fixed_size_binary, concat_ranges, utf8_bytes
from shelfwork.llm.frames import (
    eager_shuffle_cleanup,
    select_id_and_text,
    map_batches,
    store,
    switched_on,
)
from shelfwork.scratch import (
    release_materialized,
    discarding_steps,
    new_scratch_path,
    materialize_if_needed,
)

_KEY_COLUMNS = ["head", "salt"]
_POINTER_COLUMNS = ["doc_id", "start", "windows"]
# Cap the windows per suffix row: in text with a short period, any number can select the same prefix.
_MAX_WINDOWS = 1024
# Without this setting, Spark re-sorts already sorted bucket files before a sort-merge join.
_BUCKET_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"


class Level(NamedTuple):
    """A suffix array table covering `batches` batches, with the `variants` of its matched prefixes."""

    batches: int
    table: str
    variants: DataFrame


class SuffixIndex:
    """Finds substrings of `length` bytes that repeat within a batch or from an earlier batch.

    The other arguments only affect execution: `depth` is the prefix length in bytes, `crowd` is the
    segment count above which a prefix is split up as a hot key, and `shards` is the number of tasks
    per step, which defaults to the shuffle partition count.

    Levels are stored in the shared scratch directory until the index is closed, so use it as a
    context manager. Suffixes point into the input batches, whose files must not change until then.
    """

    def __init__(
        self,
        spark: SparkSession,
        length: int = 100,
        depth: int = 24,
        crowd: int = 1000,
        shards: int | None = None,
    ):
        if depth < 8 or depth % 8 or depth > length:
            raise ValueError(
                f"the depth must be a multiple of 8 up to {length}, not {depth}"
            )
        self.length = length
        self.depth = depth
        self.crowd = crowd
        self.levels: list[Level] = []
        self._spark = spark
        self._shards = shards or sizing.get_shuffle_partitions(spark)
        self._texts: list[DataFrame] = []
        self._folders: dict[str, str] = {}

    def __enter__(self) -> SuffixIndex:
        return self

    def __exit__(self, *exc_info) -> None:
        for table in list(self._folders):
            self._drop(table)
        release_materialized(*self._texts, *(level.variants for level in self.levels))
        self.levels, self._texts = [], []

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return the `spans` of repeated windows for each text that has any.

        A window is a repeat if it also occurs in an earlier batch (regardless of id), or in this
        batch under a smaller id or at an earlier offset. Spans are UTF-8 byte ranges and may
        overlap. A text is identified by `doc_id` and `version`, its hash. Rows with a null id or
        text are not indexed.
        """
        with switched_on(self._spark, _BUCKET_ORDERING_CONF):
            self._merge_equal_levels()
        # Salts depend on row order, which is only stable across task retries when reading files.
        texts = materialize_if_needed(select_id_and_text(docs).dropna())
        with discarding_steps() as keep:
            table = self._write(self._sorted_suffixes(texts))
            matches = self._merge_scan(table, *(level.table for level in self.levels))
            with switched_on(self._spark, _BUCKET_ORDERING_CONF):
                segments = keep(
                    stretches.fetch_segments(matches, texts, self._texts, self.length)
                )
            known_segments = [level.variants for level in self.levels]
            spans = stretches.find_repeated_spans(
                segments, known_segments, self.length, self.crowd, self._shards
            )
            spans = keep(store(spans))
        self.levels.append(Level(1, table, segments))
        self._texts.append(texts)
        return spans

    def _sorted_suffixes(self, texts: DataFrame) -> DataFrame:
        """Extract suffixes, setting `leads` on one per prefix and `is_tied` on all that share one."""
        suffixes = map_batches(
            texts,
            partial(_extract_suffixes, self.length, self.depth),
            "head binary, salt long, doc_id long, start int, windows int, is_tied boolean",
        )
        window_spec = Window.partitionBy(*_KEY_COLUMNS).orderBy("salt")
        is_first = F.lag("start").over(window_spec).isNull()
        is_tied = (
            F.col("is_tied") | ~is_first | F.lead("start").over(window_spec).isNotNull()
        )
        return suffixes.repartition(self._shards, *_KEY_COLUMNS).withColumns(
            {"is_tied": is_tied, "leads": is_first & (F.col("salt") == 0)}
        )

    def _leaders(self, table: str, alias: str) -> DataFrame:
        return (
            self._spark.table(table)
            .filter("leads")
            .drop("leads")
            .hint("merge")
            .alias(alias)
        )

    def _merge_scan(self, new_table: str, *level_tables: str) -> DataFrame:
        """Find, in one pass, new suffixes with any prefix match and older ones with their first match."""
        joined = self._spark.table(new_table).alias("ours")
        aliases = [f"level_{i}" for i in range(len(level_tables))]
        for table, alias in zip(level_tables, aliases):
            join_condition = [
                F.col(f"ours.{column}") == F.col(f"{alias}.{column}")
                for column in _KEY_COLUMNS
            ]
            joined = joined.join(self._leaders(table, alias), join_condition, "left")
        joined = joined.filter(
            " OR ".join(
                ["ours.is_tied", *(f"{a}.is_tied IS NOT NULL" for a in aliases)]
            )
        )

        def build_stack_row(alias: str, is_wanted: Column) -> list[Column]:
            return [
                is_wanted,
                F.lit(alias == "ours"),
                *(F.col(f"{alias}.{c}") for c in _POINTER_COLUMNS),
            ]

        stack_args = build_stack_row("ours", F.lit(True))
        for alias in aliases:
            stack_args += build_stack_row(
                alias, F.col("leads") & ~F.col(f"{alias}.is_tied")
            )
        stacked = F.stack(F.lit(1 + len(aliases)), *stack_args).alias(
            "is_wanted", "is_new", *_POINTER_COLUMNS
        )
        return joined.select("ours.head", stacked).filter("is_wanted").drop("is_wanted")

    def _merge_equal_levels(self) -> None:
        """Merge levels that have the same batch count.

        Merging is deferred until the next batch is added, since levels are only read then. For a
        prefix in both levels, the older suffix is kept because the newer one is already a variant.
        """
        while (
            len(self.levels) > 1 and self.levels[-1].batches == self.levels[-2].batches
        ):
            older, newer = self.levels[-2:]
            joined = self._leaders(older.table, "older")
            joined = joined.join(
                self._leaders(newer.table, "newer"), _KEY_COLUMNS, "full"
            )
            suffix_exprs = (
                f"coalesce(older.{c}, newer.{c}) AS {c}"
                for c in ["is_tied", *_POINTER_COLUMNS]
            )
            table = self._write(
                joined.selectExpr(*_KEY_COLUMNS, *suffix_exprs, "true AS leads")
            )
            variants = store(
                stretches.deduplicate_variants(older.variants, newer.variants)
            )
            self.levels[-2:] = [Level(2 * older.batches, table, variants)]
            for level in (older, newer):
                self._drop(level.table)
                release_materialized(level.variants)

    def _write(self, suffixes: DataFrame) -> str:
        path = new_scratch_path(self._spark, "suffixes")
        table = path.rpartition("/")[2].replace("-", "_")
        writer = suffixes.write.bucketBy(self._shards, *_KEY_COLUMNS).sortBy(
            *_KEY_COLUMNS
        )
        with eager_shuffle_cleanup(self._spark):
            writer.saveAsTable(table, format="parquet", path=path)
        self._folders[table] = path
        return table

    def _drop(self, table: str) -> None:
        self._spark.sql(f"DROP TABLE {table}")
        filesystem, path = files.get_filesystem_and_path(
            self._spark, self._folders.pop(table)
        )
        filesystem.delete(path, True)


def _extract_suffixes(
    length: int, depth: int, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield suffix rows for the anchors in a batch of documents.

    The first row of each prefix gets salt 0 and is matched against the rest of the corpus. The
    others are already known to match, and are salted so that frequent prefixes do not cause skew.
    """
    data, offsets = utf8_bytes(docs["text"])
    if len(data) < length:
        return
    anchors = find_anchors(data, offsets, length, depth)
    chunk_counts = -(-anchors.windows // _MAX_WINDOWS)
    rows = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    window_offsets = concat_ranges(0, chunk_counts) * _MAX_WINDOWS
    doc_indices = anchors.owners[rows]
    prefixes = to_fixed_size_binary(anchors.heads[rows])
    codes = prefixes.dictionary_encode().indices.to_numpy()
    _, first_indices, prefix_counts = np.unique(
        codes, return_index=True, return_counts=True
    )
    is_periodic = (anchors.last_places > anchors.places)[rows]
    yield pa.record_batch(
        {
            "head": prefixes.cast(pa.binary()),
            "salt": np.arange(len(rows)) - first_indices[codes],
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": (
                anchors.firsts[rows] + window_offsets - offsets[doc_indices]
            ).astype(np.int32),
            "windows": np.minimum(
                anchors.windows[rows] - window_offsets, _MAX_WINDOWS
            ).astype(np.int32),
            "is_tied": (prefix_counts[codes] > 1) | is_periodic,
        }
    )
