"""Near-duplicate detection using locality-sensitive hashing (LSH) on HyperMinHash sketches.

1. Sketch every text and deduplicate documents with identical shingle sets.
2. Put documents in the same bucket when their registers match across a whole band.
3. Compare each document with the pivot (minimum id) of each of its buckets. This connects a cluster
   of near duplicates in time linear in its size.
4. In buckets that still span multiple components, compare the cross-component pairs. If these would
   exceed one tile, first apply an exact prefix filter on their rarest shingles.

This finds the same components as an all-pairs comparison within every bucket. Comparisons check the
sketches first and fetch the texts only for likely matches. They run in tiles of bounded size, each
returning a spanning forest, so candidate pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.functions.columns import aliased_exprs
from shelfwork.llm import hyperminhash
from shelfwork.llm.arrays import runs, utf8_bytes
from shelfwork.llm.frames import (
    label_components,
    select_id_and_text,
    materialize_lookup,
    map_batches,
    map_groups,
    private_name,
    assign_tiles,
    store,
)
from shelfwork.llm.rare_shingles import build_prefix_groups
from shelfwork.operators.components import local_connected_components
from shelfwork.scratch import discarding_steps

# Long documents take multiple slots (the `seats` column) in a block, one per this many shingles.
_SHINGLES_PER_SLOT = 1000
# Prune pairs whose estimated similarity is more than this many standard errors below the threshold.
_MARGIN_STANDARD_ERRORS = 5.5


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with Jaccard similarity s shares no bucket with probability (1 - s^band_width)^bands: by
    default 5e-6 at the threshold and 6e-9 at 0.85. `block_size` bounds memory usage per task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_width: int = 6
    block_size: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )
        if min(self.shingle_words, self.bands, self.band_width, self.block_size) < 1:
            raise ValueError(f"all sizes must be at least 1: {self}")

    @property
    def registers(self) -> int:
        """The number of registers per sketch."""
        return self.bands * self.band_width

    @property
    def fraction(self) -> Fraction:
        """The threshold as a rational number, for exact comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to go on to exact verification."""
        standard_error = math.sqrt(
            self.threshold * (1 - self.threshold) / self.registers
        )
        return self.threshold - _MARGIN_STANDARD_ERRORS * standard_error


def find_near_duplicate_groups(
    docs: DataFrame, resemblance: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Documents are linked if the exact Jaccard similarity of their shingle sets meets the threshold.
    `component_id` is the minimum id in the connected component, and only that document is kept.

    A text that is null or has no words has no shingles and is never linked. A row with a null id is
    never linked either; it is kept and has a null component. Duplicate rows are preserved, and
    different texts with the same id count as one document with the union of their links. Empty
    input gives an empty result.
    """
    sketches = store(
        map_batches(
            select_id_and_text(docs),
            partial(_sketch_batch, resemblance),
            "doc_id long, n_shingles long, digest binary, registers binary",
        )
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    with discarding_steps() as keep:
        distinct_sketches = store(
            sketches.filter(is_linkable)
            .groupBy("digest", "n_shingles", "registers")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        components = _cluster_documents(
            distinct_sketches, select_id_and_text(docs), resemblance
        )
        representatives = keep(
            distinct_sketches.join(components, "doc_id", "left").select(
                "digest", F.coalesce("leader", "doc_id").alias("leader")
            )
        )
    component_id = F.when(is_linkable, F.col("leader")).otherwise(F.col("doc_id"))
    return sketches.join(representatives, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows marked as kept by `find_near_duplicate_groups`, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    key_col = private_name("key")
    row_number_col = private_name("nth")
    groups = find_near_duplicate_groups(docs, resemblance)
    duplicate_ids = materialize_lookup(
        groups.filter("NOT kept").select(F.col("doc_id").alias(key_col))
    )
    # Use the text hash as the join key for null ids to avoid skewing them into one partition.
    keyed_docs = docs.withColumn(
        key_col, F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    )
    retained_docs = keyed_docs.join(duplicate_ids, key_col, "left_anti")
    # Removing exact duplicates shuffles the texts, so skip it when the ids are already unique.
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return retained_docs.drop(key_col)
    dedup_window = Window.partitionBy(key_col, F.xxhash64("text")).orderBy(
        F.col("text").isNull()
    )
    return (
        retained_docs.withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )


def _cluster_documents(
    sketches: DataFrame, texts: DataFrame, resemblance: NearDuplicateConfig
) -> DataFrame:
    """Map each linked `doc_id` to its component `leader`, given one sketch per distinct set."""
    members = _find_shared_buckets(sketches, resemblance)
    candidate_ids = materialize_lookup(members.select("doc_id").distinct())
    sketches = store(
        sketches.select("doc_id", "registers").join(
            candidate_ids, "doc_id", "left_semi"
        )
    )
    texts = store(texts.join(candidate_ids, "doc_id", "left_semi"))

    def find_edges(seats: DataFrame) -> DataFrame:
        likely_matches = map_groups(
            seats.join(sketches, "doc_id"),
            "tile",
            partial(_filter_by_sketch_similarity, resemblance),
            "doc_id long, label long, tile long, side tinyint",
        )
        verify = partial(_verify_links, resemblance)
        return store(
            map_groups(
                likely_matches.join(texts, "doc_id"), "tile", verify, "a long, b long"
            )
        )

    pivot_members = members.selectExpr(
        "pivot AS anchor",
        "doc_id",
        "doc_id AS label",
        "seats",
        "doc_id = pivot AS is_insider",
    )
    pivot_edges = find_edges(
        _tile_by_anchor(pivot_members, resemblance, among_others=False)
    )
    components = store(label_components(pivot_edges)).withColumnRenamed(
        "node", "doc_id"
    )

    remaining_edges = find_edges(
        _tile_unresolved_members(
            _find_unresolved_members(members, components), texts, resemblance
        )
    )
    if remaining_edges.isEmpty():
        return components
    component_edges = components.selectExpr("doc_id AS a", "leader AS b")
    return label_components(component_edges.union(remaining_edges)).withColumnRenamed(
        "node", "doc_id"
    )


def _find_shared_buckets(
    sketches: DataFrame, resemblance: NearDuplicateConfig
) -> DataFrame:
    """Return the members of multi-document LSH buckets, with each bucket's size and minimum id."""
    band_bytes = 2 * resemblance.band_width
    band_hash_exprs = [
        f"xxhash64({band}, substring(registers, {1 + band * band_bytes}, {band_bytes}))"
        for band in range(resemblance.bands)
    ]
    banded = sketches.selectExpr(
        "doc_id",
        f"ceil(n_shingles / {_SHINGLES_PER_SLOT}) AS seats",
        f"explode(array({', '.join(band_hash_exprs)})) AS bucket",
    )
    buckets = banded.groupBy("bucket").agg(
        *aliased_exprs(pivot="min(doc_id)", members="count(*)")
    )
    return store(banded.join(store(buckets.filter("members > 1")), "bucket"))


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, using the largest component as the anchor."""
    labelled = store(
        members.filter("members > 2")
        .join(components, "doc_id", "left")
        .selectExpr(
            "bucket", "doc_id", "seats", "coalesce(leader, doc_id) AS label", "size"
        )
    )
    anchors = labelled.groupBy("bucket").agg(
        *aliased_exprs(
            anchor="max_by(label, struct(size, label))",
            is_mixed="min(label) < max(label)",
        )
    )
    return store(
        labelled.join(store(anchors.filter("is_mixed")), "bucket")
        .selectExpr(
            "anchor", "doc_id", "label", "seats", "label = anchor AS is_insider"
        )
        .distinct()
    )


def _tile_unresolved_members(
    members: DataFrame, texts: DataFrame, resemblance: NearDuplicateConfig
) -> DataFrame:
    """Assign members to tiles, prefix-filtering groups whose non-anchor members exceed a block."""
    non_anchor_slots = (
        members.filter("NOT is_insider")
        .groupBy("anchor")
        .agg(F.sum("seats").alias("taken"))
    )
    skewed_anchors = store(non_anchor_slots.filter(f"taken > {resemblance.block_size}"))
    if skewed_anchors.isEmpty():
        return _tile_by_anchor(members, resemblance, among_others=True)
    docs = members.join(skewed_anchors, "anchor", "left_semi").groupBy(
        "doc_id", "label"
    )
    docs = materialize_lookup(docs.agg(F.max("seats").alias("seats")))
    docs = store(texts.join(docs, "doc_id").distinct())
    all_pairs_groups, bipartite_groups = build_prefix_groups(
        docs, resemblance.shingle_words, resemblance.fraction
    )
    all_pairs_groups = members.join(skewed_anchors, "anchor", "left_anti").unionByName(
        all_pairs_groups
    )
    all_pairs_tiles = _tile_by_anchor(all_pairs_groups, resemblance, among_others=True)
    return all_pairs_tiles.union(
        _tile_by_anchor(bipartite_groups, resemblance, among_others=False)
    )


def _tile_by_anchor(
    members: DataFrame, resemblance: NearDuplicateConfig, among_others: bool
) -> DataFrame:
    """Assign tiles that compare each anchor's `is_insider` members with its other members.

    With `among_others`, the other members are also compared with each other. Buckets with the same
    anchor are merged so that near duplicates, which share most buckets, are not compared per band.
    """
    members = store(
        members.select("anchor", "doc_id", "label", "seats", "is_insider").distinct()
    )
    block_size = resemblance.block_size
    block_counts = members.groupBy("anchor").agg(
        *aliased_exprs(
            others=f"ceil(sum(if(is_insider, 0, seats)) / {block_size})",
            own=f"ceil(sum(if(is_insider, seats, 0)) / {block_size})",
        )
    )
    with_block_counts = members.join(
        store(block_counts if among_others else block_counts.filter("own > 0")),
        "anchor",
    )
    tile_assignments = assign_tiles(
        with_block_counts, "anchor", "doc_id", "is_insider", among_others
    )
    return tile_assignments.select("doc_id", "label", "tile", "side")


def _sketch_batch(
    resemblance: NearDuplicateConfig, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    shingle_sets = hyperminhash.build_shingle_sets(
        docs["text"], resemblance.shingle_words
    )
    sketches = hyperminhash.build_sketches(shingle_sets, resemblance.registers)
    yield pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "registers": [sketch.tobytes() for sketch in sketches],
        }
    )


def _iter_tiles(seats: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the left and right sides of each tile."""
    row_indices = np.arange(len(seats))
    sides = seats["side"].to_numpy()
    for tile in runs(seats["tile"].to_numpy()):
        yield row_indices[tile][sides[tile] <= 0], row_indices[tile][sides[tile] >= 0]


def _filter_by_sketch_similarity(
    resemblance: NearDuplicateConfig, seats: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    sketches = utf8_bytes(seats["registers"])[0].view("<u2").reshape(len(seats), -1)
    labels = seats["label"].to_numpy()
    has_candidate = np.zeros(len(seats), bool)
    for left, right in _iter_tiles(seats):
        estimates = hyperminhash.estimate_jaccard(sketches[left], sketches[right])
        is_candidate = (estimates >= resemblance.least_estimate) & (
            labels[left, None] != labels[right]
        )
        has_candidate[left[is_candidate.any(axis=1)]] = has_candidate[
            right[is_candidate.any(axis=0)]
        ] = True
    yield seats.select(["doc_id", "label", "tile", "side"]).filter(has_candidate)


def _verify_links(
    resemblance: NearDuplicateConfig, seats: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Check exact Jaccard similarity and yield a spanning forest of each tile's matching labels."""
    shingle_sets = hyperminhash.build_shingle_sets(
        seats["text"], resemblance.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    labels = seats["label"].to_numpy()
    threshold = resemblance.fraction
    tile_nodes, tile_roots = [], []
    for left, right in _iter_tiles(seats):
        intersection = hyperminhash.intersection_sizes(
            [shingle_sets[i] for i in left], [shingle_sets[i] for i in right]
        )
        union = sizes[left, None] + sizes[right] - intersection
        src, dst = np.nonzero(
            threshold.denominator * intersection >= threshold.numerator * union
        )
        nodes, codes = np.unique(
            labels[np.concatenate([left, right])], return_inverse=True
        )
        tile_nodes.append(nodes)
        tile_roots.append(
            nodes[
                local_connected_components(
                    len(nodes), codes[src], codes[len(left) + dst]
                )
            ]
        )
    src = np.concatenate(tile_nodes)
    dst = np.concatenate(tile_roots)
    yield pa.record_batch({"a": src, "b": dst}).filter(src != dst)
