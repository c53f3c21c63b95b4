"""Resample a corpus to target source weights, where a document may belong to several sources.

Word counts are aggregated by *pattern*, the set of sources a document belongs to. A min-cost flow
allocates each pattern's words to the source quotas, upsampling only as much as necessary. Each
pattern's documents are then treated as a repeating sequence in seeded hash order, and each source
gets a contiguous range of it. A document copy is assigned to the range containing its midpoint.

To avoid a global sort, word counts are aggregated by hash segment. Only the few segments containing
a range boundary, the *cuts*, are sorted. All other documents are assigned without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfwork import sizing
from shelfwork.llm.frames import private_name, store
from shelfwork.llm.routing import SourcePattern, solve_min_cost_flow, allocate_budget
from shelfwork.scratch import release_materialized

# Each pattern is split into at least this many hash segments per shuffle partition.
_SEGMENTS_PER_PARTITION = 8


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    count = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(count, F.lit(0)).cast("bigint")


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    most_patterns: int = 100_000,
) -> DataFrame:
    """Annotate each row with its allocation in a mix of `budget` times the corpus word count.

    The `source` column holds a name or an array of names. The budget is split by `weights`, with
    each source capped at `max_copies` times its size and each document at `max_copies` copies.
    A source deviates from its target by at most one document per pattern it appears in, unless
    sources compete for the same documents. More than `most_patterns` patterns raises ValueError.

    Adds or replaces the columns `size` (word count), `uses` (the source assigned to each copy) and
    `quotas` (the `source`, `size` and `target` of each source the row belongs to).

    Null is treated as a regular source, and sources without a weight get no allocation. A text that
    is null or has no words has size 0 and is assigned like its neighbours in hash order. Duplicate
    rows and rows with null ids count as separate documents. The result is deterministic for the
    same rows and seed. Empty input gives an empty result.
    """
    plan_col = private_name("mix")
    planned = _build_mix_plan(
        docs, plan_col, weights, budget, max_copies, seed, most_patterns
    )
    return planned.withColumns(
        {f: F.col(plan_col)[f] for f in ("size", "uses", "quotas")}
    ).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    most_patterns: int = 100_000,
) -> DataFrame:
    """Return each row, unchanged, once per copy allocated by `plan_mix`."""
    plan_col = private_name("mix")
    source_col = private_name("use")
    planned = _build_mix_plan(
        docs, plan_col, weights, budget, max_copies, seed, most_patterns
    )
    return planned.withColumn(source_col, F.explode(F.col(plan_col)["uses"])).drop(
        plan_col, source_col
    )


def _build_mix_plan(
    docs: DataFrame,
    plan_col: str,
    weights: Mapping[str | None, float],
    budget: float,
    max_copies: int,
    seed: int,
    most_patterns: int,
) -> DataFrame:
    if budget < 0 or max_copies < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "budget and weights cannot be negative, and one copy must be allowed"
        )
    spark = docs.sparkSession
    pattern_col, segment_col, hash_col, size_col, layout_col = map(
        private_name, ["pattern", "segment", "draw", "size", "line"]
    )
    is_array = isinstance(docs.schema["source"].dataType, ArrayType)
    sources = (F.col("source") if is_array else F.array("source")).cast("array<string>")
    segment_bits = (
        _SEGMENTS_PER_PARTITION * sizing.get_shuffle_partitions(spark)
    ).bit_length()
    segmented_docs = docs.withColumns(
        {
            pattern_col: F.sort_array(
                F.array_distinct(F.coalesce(sources, F.array(F.lit(None))))
            ),
            hash_col: F.xxhash64(F.lit(seed), "doc_id", "text"),
        }
    ).withColumn(segment_col, F.shiftright(hash_col, 64 - segment_bits))

    doc_word_count = word_count("text")
    segments = store(
        segmented_docs.groupBy(pattern_col, segment_col).agg(
            F.sum(doc_word_count).alias("words")
        )
    )
    totals = segments.groupBy(pattern_col).sum("words").take(most_patterns + 1)
    if len(totals) > most_patterns:
        raise ValueError(f"the sources combine into more than {most_patterns} patterns")
    allocations = spark.createDataFrame(
        _allocate_patterns(
            {tuple(names): num_words for names, num_words in totals},
            weights,
            budget,
            max_copies,
        ),
        f"{pattern_col} array<string>, length long, shares array<struct<source: string, end: long>>, "
        "quotas array<struct<source: string, size: long, target: double>>",
    )
    layouts = store(
        allocations.join(
            _compute_cut_points(segments, allocations, pattern_col, segment_col),
            pattern_col,
            "left",
        ).select(
            pattern_col,
            F.struct("length", "shares", "quotas", "cuts").alias(layout_col),
        )
    )
    release_materialized(segments)

    # Safe to broadcast: there is one row per pattern, and the pattern count was checked above.
    joined = segmented_docs.join(F.broadcast(layouts), pattern_col).withColumn(
        size_col, doc_word_count
    )
    preceding_cuts = F.filter(
        F.col(layout_col)["cuts"], lambda cut: cut["segment"] <= F.col(segment_col)
    )
    last_cut = F.try_element_at(preceding_cuts, F.lit(-1))
    is_cut = last_cut["segment"].eqNullSafe(F.col(segment_col))
    running_window = Window.partitionBy(pattern_col, segment_col).orderBy(hash_col)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    midpoint = (
        last_cut["start"]
        + F.sum(size_col).over(running_window)
        - F.ceil(F.col(size_col) / 2)
    )
    boundary_docs = joined.filter(is_cut).withColumn(plan_col, midpoint)
    # All offsets between two cuts get the same assignment, so use the first one for all of them.
    interior_docs = joined.filter(~is_cut).withColumn(
        plan_col, F.coalesce(last_cut["end"], F.lit(0))
    )
    plan_struct = F.struct(
        F.col(size_col).alias("size"),
        _assign_sources(F.col(plan_col), F.col(layout_col), max_copies).alias("uses"),
        F.col(layout_col)["quotas"].alias("quotas"),
    )
    planned = interior_docs.union(boundary_docs).withColumn(plan_col, plan_struct)
    return planned.drop(pattern_col, segment_col, hash_col, size_col, layout_col)


def _compute_cut_points(
    segments: DataFrame, allocations: DataFrame, pattern_col: str, segment_col: str
) -> DataFrame:
    """Return each pattern's sorted `cuts` (at most one per source range) with their offsets."""
    end = F.sum("words").over(Window.partitionBy(pattern_col).orderBy(segment_col))
    cut = F.struct(F.col(segment_col).alias("segment"), "start", "end")
    return (
        segments.withColumns({"start": end - F.col("words"), "end": end})
        .join(F.broadcast(allocations), pattern_col)
        .filter(
            "exists(shares, share -> try_mod(share.end, length) BETWEEN start + 1 AND `end`)"
        )
        .groupBy(pattern_col)
        .agg(F.sort_array(F.collect_list(cut)).alias("cuts"))
    )


def _allocate_patterns(
    totals: dict[tuple, int],
    weights: Mapping[str | None, float],
    budget: float,
    max_copies: int,
) -> list[tuple]:
    """Return (source names, word count, source range ends, source quotas) for each pattern."""
    sources = sorted(
        {name for names in totals for name in names}, key=lambda n: (n is None, n)
    )
    source_ids = {name: i for i, name in enumerate(sources)}
    pattern_sizes: dict[SourcePattern, int] = {
        tuple(map(source_ids.get, p)): num_words for p, num_words in totals.items()
    }
    source_sizes = [0] * len(sources)
    for pattern, num_words in pattern_sizes.items():
        for source_id in pattern:
            source_sizes[source_id] += num_words
    targets = allocate_budget(
        budget * sum(pattern_sizes.values()),
        [weights.get(name, 0) for name in sources],
        [max_copies * size for size in source_sizes],
    )
    flows = solve_min_cost_flow(
        pattern_sizes, [round(target) for target in targets], max_copies
    )
    return [
        (
            [sources[source_id] for source_id in pattern],
            pattern_sizes[pattern],
            [
                (sources[source_id], end)
                for source_id, end in zip(allocation, accumulate(allocation.values()))
            ],
            [
                (sources[source_id], source_sizes[source_id], targets[source_id])
                for source_id in pattern
            ],
        )
        for pattern, allocation in flows.items()
    ]


def _assign_sources(midpoint: Column, layout: Column, max_copies: int) -> Column:
    """Return the source whose range contains each copy's midpoint, omitting unassigned copies."""

    def find_source_range(copy_index: Column) -> Column:
        offset = copy_index * layout["length"] + F.least(midpoint, layout["length"] - 1)
        return F.get(F.filter(layout["shares"], lambda share: offset < share["end"]), 0)

    copy_indices = F.sequence(F.lit(0), F.lit(max_copies - 1))
    return F.array_compact(F.transform(copy_indices, find_source_range))["source"]
