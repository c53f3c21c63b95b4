"""Row numbering and ranking without moving a whole table or large group into one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork import sizing
from shelfwork.functions.columns import pushdown_barrier
from shelfwork.operators.joins import fan_out_join, skew_join
from shelfwork.operators.ranges import RANGE_COLUMN, partition_by_range
from shelfwork.scratch import materialize

# monotonically_increasing_id() is documented to count a partition's rows in its low 33 bits.
_ROW_BITS = 33
_BLOCK_ROWS = 100_000

Order = Sequence[Column | str]


class Serial(NamedTuple):
    """Specification of a column that numbers rows consecutively from `start`.

    If `per` is set, rows with equal values in those columns share a number, as in a dense rank.
    `per` must be a prefix of the sort columns.
    """

    name: str
    start: int = 1
    per: Sequence[str] = ()


def assign_ids(
    rows: DataFrame,
    order_by: Order,
    start: int = 1,
    name: str = "id",
    where: str | None = None,
) -> DataFrame:
    """Prepend a column of consecutive ids from `start`, in the given sort order.

    Rows are range-partitioned and numbered within each partition; only the partition counts are
    collected. Rows that fail the optional SQL predicate `where` are kept with a null id. The sorted
    rows are materialized, so ids are stable across actions and executor loss. If the result is only
    written to a table, use `with_serial_columns` to avoid that extra copy.
    """
    sort_columns = ["_skipped", *order_by]
    # Identical rows compress so well that Spark would coalesce partitions without an explicit count.
    partition_args = (
        []
        if sizing.is_small(rows)
        else [sizing.get_shuffle_partitions(rows.sparkSession)]
    )
    partitioned = materialize(
        rows.selectExpr("*", f"({where or 'true'}) IS NOT TRUE AS _skipped")
        .withColumn("_tie_break", sizing.deterministic_salt(rows))
        .repartitionByRange(*partition_args, *sort_columns, "_tie_break")
        .drop("_tie_break")
        .sortWithinPartitions(*sort_columns)
        .withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_id_sql = f"CAST(shiftright(_slot, {_ROW_BITS}) AS int)"
    row_counts = dict(partitioned.groupBy(F.expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    return partitioned.selectExpr(
        f"CASE WHEN NOT _skipped THEN {offset_sql} + _slot % {1 << _ROW_BITS} END AS `{name}`",
        "* EXCEPT (_skipped, _slot)",
    )


def with_serial_columns(
    rows: DataFrame,
    order_by: Sequence[str],
    serials: Sequence[Serial],
    where: str | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Prepend serial columns using a single shuffle and no materialization.

    Rows are range-partitioned, with bounds sampled from `like` if given. One branch of the plan
    counts each range and the other numbers the rows within it; Spark reuses the shuffle for both.
    Ties, and rows that share a number, may span any number of ranges.

    Rows that fail the optional SQL predicate `where` are kept with null serials. Each action on the
    result recomputes the plan, so tied rows may swap numbers between actions.
    """
    if invalid := [s for s in serials if list(s.per) != list(order_by[: len(s.per)])]:
        raise ValueError(f"{invalid[0].per} are not the leading columns of {order_by}")
    # Exchange reuse requires identical shuffles, so prevent column pruning in both branches.
    all_columns = pushdown_barrier(
        **{name: F.col(f"`{name}`") for name in rows.columns}
    )
    partitioned = partition_by_range(rows, order_by, like).select(
        RANGE_COLUMN, all_columns
    )
    partitioned = partitioned.selectExpr("*", f"({where or 'true'}) IS TRUE AS _counts")

    window = Window.partitionBy(RANGE_COLUMN, "_counts")
    local_ranks, serial_exprs = {}, []
    for i, (name, start, per) in enumerate(serials):
        rank = F.dense_rank() if per else F.row_number()
        local_ranks[f"_place{i}"] = rank.over(window.orderBy(*(per or order_by)))
        serial_exprs.append(f"""
            CASE WHEN NOT _counts THEN NULL
                 WHEN _place{i} <= _size{i} THEN {start - 1}L + _before{i} + _place{i}
                 ELSE raise_error('the rows changed while they were being numbered')
            END AS `{name}`""")
    # Safe to broadcast: there is one row per range, and configuration limits the range count.
    offsets = F.broadcast(_offsets(partitioned.filter("_counts"), serials))
    ranked = partitioned.withColumns(local_ranks).join(offsets, RANGE_COLUMN, "left")
    return ranked.selectExpr(*serial_exprs, *(f"`{name}`" for name in rows.columns))


def _offsets(counted: DataFrame, serials: Sequence[Serial]) -> DataFrame:
    """Compute each range's value count and starting offset for every serial column."""
    window = Window.partitionBy(F.col(RANGE_COLUMN) >= 0).orderBy(RANGE_COLUMN)
    sizes, bounds, overlaps = {}, [], {}
    for i, serial in enumerate(serials):
        sizes[i], overlaps[f"_overlap{i}"] = F.count("*"), F.lit(0)
        if serial.per:
            group = F.struct(*serial.per)
            sizes[i] = F.count_distinct(group)
            bounds += [
                F.min(group).alias(f"_first{i}"),
                F.max(group).alias(f"_last{i}"),
            ]
            spans_boundary = (
                F.lag(f"_last{i}").over(window).eqNullSafe(F.col(f"_first{i}"))
            )
            overlaps[f"_overlap{i}"] = spans_boundary.cast("int")

    def build_offset_column(i: int) -> Column:
        size = F.col(f"_size{i}")
        return (F.sum(size - F.col(f"_overlap{i}")).over(window) - size).alias(
            f"_before{i}"
        )

    return (
        counted.groupBy(RANGE_COLUMN)
        .agg(*(size.alias(f"_size{i}") for i, size in sizes.items()), *bounds)
        .withColumns(overlaps)
        .select(
            RANGE_COLUMN,
            *(f"_size{i}" for i in sizes),
            *map(build_offset_column, sizes),
        )
    )


def rank_within(
    rows: DataFrame, group: Sequence[str], order_by: Order, name: str
) -> DataFrame:
    """Number the rows of each group from 1, letting a large group span many tasks."""
    if sizing.is_small(rows):
        window = Window.partitionBy(*group).orderBy(*order_by)
        return rows.withColumn(name, F.row_number().over(window).cast("bigint"))
    # Wrapping the group columns in a struct makes the join null-safe.
    numbered = assign_ids(rows, [*group, *order_by], name="_number")
    numbered = numbered.withColumn("_group", F.struct(*group))
    group_starts = numbered.groupBy("_group").agg(F.min("_number").alias("_first"))
    return skew_join(numbered, group_starts, "_group").select(
        *rows.columns, F.expr(f"_number - _first + 1 AS `{name}`")
    )


def with_exclusive_running_total(
    rows: DataFrame, group: Sequence[str], order_by: Order, amount: str, name: str
) -> DataFrame:
    """Add the sum of `amount` over the preceding rows of each group. Group keys must be non-null.

    Large groups are summed in two stages: within blocks of rows, then across the block totals.
    """

    def sum_preceding(partition_columns: Sequence[str], sort_columns: Order) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(*sort_columns)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(amount).over(cumulative_window) - F.col(amount)

    if sizing.is_small(rows):
        return rows.withColumn(name, sum_preceding(group, order_by))
    block_keys = [*group, "_block"]
    ranked = rank_within(rows, group, order_by, "_place")
    ranked = ranked.selectExpr("*", f"_place DIV {_BLOCK_ROWS} AS _block")
    offsets = (
        ranked.groupBy(*block_keys)
        .agg(F.sum(amount).alias(amount))
        .select(*block_keys, sum_preceding(group, ["_block"]).alias("_offset"))
    )
    total = sum_preceding(block_keys, ["_place"]) + F.col("_offset")
    return ranked.join(offsets, block_keys).select(*rows.columns, total.alias(name))


def top_k(rows: DataFrame, group: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the first `k` rows of each group, with their row number in `pos`.

    Spark applies the limit in every task before the shuffle, so a large group shuffles few rows.
    """
    if k < 1:
        raise ValueError(f"the number of rows to keep must be at least 1, not {k}")
    window = Window.partitionBy(*group).orderBy(*order_by)
    return rows.withColumn("pos", F.row_number().over(window)).filter(
        f"pos <= {int(k)}"
    )


def join_top_ranked(
    wanted: DataFrame, ranked_lists: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join each `wanted` row to the entries of its list whose `rank` is at most its `depth`.

    Lists are split into blocks that double in size, and each row joins only the blocks within its
    depth. The cost therefore scales with the requested depths rather than the list lengths.
    """

    def block_id_sql(position: str) -> str:
        return f"length(bin(({position} - 1) DIV 8 + 1))"

    requested_blocks = wanted.selectExpr(
        "*", f"explode(sequence(1, {block_id_sql('depth')})) AS _block"
    )
    list_blocks = ranked_lists.selectExpr("*", f"{block_id_sql('rank')} AS _block")
    return (
        fan_out_join(requested_blocks, list_blocks, [*on, "_block"])
        .filter("rank <= depth")
        .drop("_block")
    )
