"""Partition and cluster a table so that lookups on one column can skip most of its files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork import sizing
from shelfwork.operators.key_sets import build_key_set

BUCKET_COLUMN = "key_bucket"
_TARGET_FILE_BYTES = 128 << 20
_MIN_WRITE_TASKS = 8
# A row group's Bloom filter is capped at 1 MB, which fits this many keys at this false positive rate.
_ROW_GROUP_ROWS = 250_000
_BLOOM_FILTER_FPP = 1e-4


@dataclass(frozen=True)
class TableLayout:
    """A Parquet layout partitioned by `key`, or by its hash bucket for high-cardinality keys.

    Free-text keys must be bucketed, since partition paths cannot distinguish empty strings from null.

    Within a bucket, each append is sorted by key separately and so spans the full key range. Bloom
    filters still skip row groups that lack a key, and page min/max statistics locate it in the rest.
    """

    key: str
    buckets: int | None = None

    def write(self, rows: DataFrame, path: str) -> None:
        """Write new files, salting the range partitioning to spread hot keys across tasks."""
        partition_column = self.key
        sort_columns = [self.key]
        salt = F.xxhash64(*rows.columns, sizing.deterministic_salt(rows))
        if self.buckets:
            rows = rows.withColumn(BUCKET_COLUMN, self._bucket(F.col(self.key)))
            partition_column = BUCKET_COLUMN
            sort_columns = [BUCKET_COLUMN, self.key]
        num_partitions = max(
            _MIN_WRITE_TASKS, sizing.estimate_input_bytes(rows) // _TARGET_FILE_BYTES
        )
        num_partitions = min(
            num_partitions, sizing.get_shuffle_partitions(rows.sparkSession)
        )
        (
            rows.withColumn("_tie_break", salt)
            .repartitionByRange(num_partitions, *sort_columns, "_tie_break")
            .drop("_tie_break")
            .sortWithinPartitions(*sort_columns)
            .write.options(**self._bloom_filter() if self.buckets else {})
            .partitionBy(partition_column)
            .parquet(path)
        )

    def read(
        self, df: DataFrame, values: DataFrame | Sequence | None = None
    ) -> DataFrame:
        """Return all rows, or only those whose key is in `values`, using partition pruning.

        `values` is a list or a single-column DataFrame of any size.
        """
        is_bucketed = BUCKET_COLUMN in df.columns
        if isinstance(values, DataFrame):
            key_set = build_key_set(df, self.key, values)
            if is_bucketed:
                # Spark evaluates the subquery before the scan and reads only matching partitions.
                bucket_ids = key_set.rows.select(
                    F.collect_set(self._bucket(F.col("key")))
                ).scalar()
                df = df.filter(F.array_contains(bucket_ids, F.col(BUCKET_COLUMN)))
            df = key_set.select(df, self.key)
        elif values is not None:
            key_literals = [
                F.lit(value).cast(df.schema[self.key].dataType) for value in values
            ]
            df = df.filter(F.col(self.key).isin(key_literals))
            if is_bucketed:
                df = df.filter(
                    F.col(BUCKET_COLUMN).isin(
                        [self._bucket(key) for key in key_literals]
                    )
                )
        return df.drop(BUCKET_COLUMN)

    def _bloom_filter(self) -> dict[str, bool | int | float]:
        """Return writer options for row group Bloom filters, using the smallest of 11 sizes that fits."""
        return {
            f"parquet.bloom.filter.enabled#{self.key}": True,
            f"parquet.bloom.filter.fpp#{self.key}": _BLOOM_FILTER_FPP,
            f"parquet.bloom.filter.candidates.number#{self.key}": 11,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.block.row.count.limit": _ROW_GROUP_ROWS,
            # With dictionary encoding, Parquet omits the Bloom filter and lookups read every key.
            f"parquet.enable.dictionary#{self.key}": False,
        }

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.hash(key), F.lit(self.buckets))
