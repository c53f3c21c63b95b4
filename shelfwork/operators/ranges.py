"""Range partitioning with bounds embedded in the query plan as literals.

`repartitionByRange` resamples its bounds whenever its plan runs, and computes its input an extra
time to do so. Here the bounds are sampled once, from any cheaper table with a similar key
distribution, and each row's range ID is an ordinary column. Aggregates and windows by that column
need no further shuffle, and a retried task assigns every row to the same partition as before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfwork import sizing

RANGE_COLUMN = "_range"

_SAMPLE_PER_RANGE = 200
_MAX_SAMPLE_SIZE = 1_000_000


def partition_by_range(
    df: DataFrame, order_by: Sequence[str], sample_from: DataFrame | None = None
) -> DataFrame:
    """Add a `RANGE_COLUMN` ascending with `order_by`, nulls first, with one partition per range.

    Ranges are balanced if the key distribution matches that of `sample_from`; they are correctly
    ordered either way. Rows with equal keys are salted so they can span multiple ranges.
    """
    is_small = sizing.is_small(df)
    num_ranges = (
        sizing.MIN_FILES if is_small else sizing.get_shuffle_partitions(df.sparkSession)
    )
    keyed = df.withColumn(
        "_key", _range_sort_key(order_by, F.xxhash64(sizing.deterministic_salt(df)))
    )
    key_type = keyed.schema["_key"].dataType.simpleString()
    sample = downsample((df if sample_from is None else sample_from).select(*order_by))
    sample_key = _range_sort_key(
        order_by, F.xxhash64(F.monotonically_increasing_id())
    ).try_cast(key_type)
    bounds = _compute_range_bounds(sample.select(sample_key.alias("key")), num_ranges)

    # Binary search for the number of bounds below the key, one projection per step. The initial
    # zero is not a literal, or a join on the range would become a nested loop with empty bounds.
    assigned = keyed.withColumn(RANGE_COLUMN, F.expr("int(_key._draw % 1)"))
    for power in reversed(range((num_ranges - 1).bit_length())):
        candidate = F.col(RANGE_COLUMN) + 2**power
        exceeds_bound = F.get(bounds, candidate - 1) < F.col("_key")
        assigned = assigned.withColumn(
            RANGE_COLUMN,
            F.when(exceeds_bound, candidate).otherwise(F.col(RANGE_COLUMN)),
        )
    return assigned.drop("_key").repartitionById(num_ranges, RANGE_COLUMN)


def sample_size(spark: SparkSession) -> int:
    """Return the number of rows to sample when estimating range bounds in this session."""
    return min(
        _SAMPLE_PER_RANGE * sizing.get_shuffle_partitions(spark), _MAX_SAMPLE_SIZE
    )


def downsample(df: DataFrame) -> DataFrame:
    """Return a uniform sample of about `sample_size` rows, or all rows if there are fewer."""
    target_size = sample_size(df.sparkSession)
    if sizing.is_small(df):
        return df.orderBy(F.rand(0)).limit(target_size)
    return df.sample(target_size / max(df.count(), target_size), seed=0)


def _range_sort_key(order_by: Sequence[str], salt: Column) -> Column:
    return F.struct(*order_by, salt.alias("_draw"))


def _compute_range_bounds(sample: DataFrame, num_ranges: int) -> Column:
    """Return a constant array of the `num_ranges` - 1 keys that split the sample evenly."""
    quantiles_sql = f"transform(sequence(1L, {num_ranges}), n -> get(keys, int(n * size(keys) DIV {num_ranges})))"
    keys = sample.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    (bounds_json,) = keys.select(
        F.to_json(F.array_compact(F.expr(quantiles_sql)))
    ).first()
    # Sort again in case a value does not survive the JSON round trip unchanged.
    return F.sort_array(
        F.from_json(F.lit(bounds_json), ArrayType(sample.schema["key"].dataType))
    )
