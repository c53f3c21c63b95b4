"""Find near-duplicate embeddings with collision-counting LSH over sorted 1-D projections.

1. Reduce each vector to random projections, quantized to one byte each, and shuffle only those.
2. Sort them in several passes, generating candidate pairs from the window around each query.
3. Count each candidate pair's collisions across all projections.
4. Fetch the vectors of rows in pairs with enough collisions, and compute their cosine similarity.

The work runs in tiles of bounded size, which return link counts and a spanning forest, so pairs are
never materialized as rows. Sorting cannot separate a dense cluster of near-duplicates (the `crowd`
column). However, vectors within half the threshold angle of the same centre are all linked, so
their links are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.columns import aliased_exprs
from shelfwork.llm import projections
from shelfwork.llm.arrays import utf8_bytes
from shelfwork.llm.frames import (
    label_components,
    map_groups,
    assign_tiles,
    store,
    vectorized,
)
from shelfwork.llm.projections import CosineLSHConfig
from shelfwork.operators.components import local_connected_components
from shelfwork.scratch import discarding_steps

# Dense clusters are detected as vectors that share this many sign bits. Only the largest get
# special handling; the rest are tiled as usual.
_CLUSTER_SIGN_BITS = 20
_MAX_DENSE_CLUSTERS = 1024
_NO_CLUSTER = -1
_DIGEST_FIELD = "digest struct<x: long, y: long>"


def embedding_duplicate_groups(
    vectors: DataFrame,
    closeness: CosineLSHConfig = CosineLSHConfig(),
    within: str | None = "label",
) -> DataFrame:
    """Return `n_links`, `component_id` and a `kept` flag for each row of `vec_id` and `embedding`.

    Rows are linked if they share a value in the `within` column (None compares all rows) and their
    double-precision cosine similarity is at least the threshold. `component_id` is the minimum id
    in the row's connected component.

    A row has no links if its id or group is null, or if its vector is null, empty, zero or contains
    a null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows are
    linked like any identical vectors and preserved in the output. Empty input returns an empty
    result.
    """
    group = F.lit(0) if within is None else vectors[within]
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), "embedding", group.alias("label")
    )
    is_valid = F.expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    digest = F.struct(
        *aliased_exprs(
            x="xxhash64(0, label, embedding)", y="xxhash64(1, label, embedding)"
        )
    )
    rows = rows.withColumn("digest", F.when(is_valid, digest))

    with discarding_steps() as keep:
        distinct_vectors = store(
            rows.dropna(subset="digest")
            .groupBy("digest", "label", "embedding")
            .agg(*aliased_exprs(node="min(vec_id)", copies="count(*)"))
            .withColumn("space", F.xxhash64("label", F.size("embedding")))
        )
        projected = _add_lsh_columns(distinct_vectors, closeness)
        candidates = map_groups(
            _assign_vector_tiles(projected, closeness),
            "tile",
            partial(_filter_rows_with_candidates, closeness),
            f"{_DIGEST_FIELD}, sort int, place int, tile long, side tinyint",
        )
        tile_links = map_groups(
            store(candidates).join(projected, "digest"),
            "tile",
            partial(_count_links, closeness),
            f"{_DIGEST_FIELD}, links long, a long, b long",
        )
        all_links = store(tile_links.union(_link_within_clusters(projected)))
        link_counts = all_links.groupBy("digest").agg(F.sum("links").alias("links"))
        results = keep(
            distinct_vectors.join(link_counts, "digest", "left")
            .join(label_components(all_links.select("a", "b")), "node", "left")
            .selectExpr(
                "digest",
                "coalesce(links, 0) + copies - 1 AS links",
                "coalesce(leader, node) AS leader",
            )
        )
    return rows.join(results, "digest", "left").selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
        "coalesce(leader = vec_id, true) AS kept",
    )


def _add_lsh_columns(
    distinct_vectors: DataFrame, closeness: CosineLSHConfig
) -> DataFrame:
    """Add each vector's cluster (`crowd`), projections (`places`) and per-`space` sort `keys`."""
    halvings_by_log_size = F.lit([closeness.halvings(2**power) for power in range(64)])
    spaces = distinct_vectors.groupBy("space").agg(
        halvings_by_log_size[F.log2(F.count("*")).cast("int")].alias("halvings")
    )
    project_udf = vectorized(
        partial(_project_embeddings, closeness), "places binary, keys array<long>"
    )
    cluster_udf = vectorized(
        partial(
            _assign_clusters,
            closeness,
            _find_dense_cluster_centres(distinct_vectors, closeness),
        ),
        "int",
    )
    lsh_columns = {
        "own": project_udf("embedding", "halvings"),
        "crowd": cluster_udf("embedding", "space"),
    }
    return store(
        distinct_vectors.join(store(spaces), "space")
        .withColumns(lsh_columns)
        .select("digest", "node", "copies", "space", "embedding", "crowd", "own.*")
    )


def _find_dense_cluster_centres(
    distinct_vectors: DataFrame, closeness: CosineLSHConfig
) -> list[tuple[int, list[float]]]:
    """Return (space, representative vector) for the largest clusters exceeding the block size."""
    sign_hash_udf = vectorized(
        partial(_compute_sign_hashes, CosineLSHConfig(projections=_CLUSTER_SIGN_BITS)),
        "long",
    )
    largest_clusters = (
        distinct_vectors.withColumn("code", sign_hash_udf("embedding"))
        .groupBy("space", "code")
        .agg(*aliased_exprs(node="min(node)", size="count(*)"))
        .filter(f"size > {closeness.block_size}")
        .orderBy(F.desc("size"), "node")
        .take(_MAX_DENSE_CLUSTERS)
    )
    centres = distinct_vectors.filter(
        F.col("node").isin([row.node for row in largest_clusters])
    ).orderBy("node")
    return [(row.space, row.embedding) for row in centres.take(len(largest_clusters))]


def _link_within_clusters(projected: DataFrame) -> DataFrame:
    members = projected.filter(F.col("crowd") != _NO_CLUSTER)
    cluster_stats = members.groupBy("crowd").agg(
        *aliased_exprs(everyone="sum(copies)", least="min(node)")
    )
    return members.join(F.broadcast(cluster_stats), "crowd").selectExpr(
        "digest", "everyone - copies AS links", "node AS a", "least AS b"
    )


def _assign_vector_tiles(projected: DataFrame, closeness: CosineLSHConfig) -> DataFrame:
    """For each `sort`, assign vectors to their cell's tiles. `place` is the position in the cell."""
    members = projected.selectExpr("*", "posexplode(keys) AS (sort, key)").selectExpr(
        "xxhash64(space, sort, key DIV 256) AS cell",
        "int(key % 256) AS place",
        *["digest", "sort", "crowd", "places"],
    )
    cluster_size = f"if(crowd = {_NO_CLUSTER}, 0, count)"
    agg_exprs = aliased_exprs(
        main_crowd=f"max_by(crowd, nullif({cluster_size}, 0))",
        own=f"ceil(max({cluster_size}) / {closeness.block_size})",
        others=f"ceil((sum(count) - max({cluster_size})) / {closeness.block_size})",
    )
    block_counts = (
        members.groupBy("cell", "crowd").count().groupBy("cell").agg(*agg_exprs)
    )
    with_block_counts = members.join(store(block_counts), "cell")
    return assign_tiles(with_block_counts, "cell", "digest", "crowd = main_crowd").drop(
        "cell", "main_crowd"
    )


def _group_by_dimension(
    embeddings: pa.Array, *extra_keys: pa.Array
) -> Iterator[np.ndarray]:
    """Yield row indices grouped by vector dimension and any `extra_keys`."""
    group_keys = np.column_stack([pc.list_value_length(embeddings), *extra_keys])
    return (
        np.flatnonzero((group_keys == key).all(axis=1))
        for key in np.unique(group_keys, axis=0)
    )


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    matrix = (
        embeddings.flatten().cast(pa.float64()).to_numpy().reshape(len(embeddings), -1)
    )
    # Rescale first to avoid overflow or underflow when squaring.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_clusters(
    closeness: CosineLSHConfig,
    centres: list[tuple],
    embeddings: pa.Array,
    spaces: pa.Array,
) -> pa.Array:
    """Assign each vector to the first centre within half the threshold angle, less a margin."""
    min_cosine = math.cos(math.acos(closeness.threshold) / 2) + 1e-9
    cluster_ids = np.full(len(embeddings), _NO_CLUSTER, np.int32)
    spaces = spaces.to_numpy()
    for cluster_id, (space, centre) in enumerate(centres):
        if len(
            rows := np.flatnonzero((spaces == space) & (cluster_ids == _NO_CLUSTER))
        ):
            cosines = (
                _l2_normalize(embeddings.take(rows))
                @ _l2_normalize(pa.array([centre]))[0]
            )
            cluster_ids[rows[cosines >= min_cosine]] = cluster_id
    return pa.array(cluster_ids)


def _compute_sign_hashes(lines: CosineLSHConfig, embeddings: pa.Array) -> pa.Array:
    hashes = np.empty(len(embeddings), np.int64)
    for rows in _group_by_dimension(embeddings):
        sign_bits = (
            projections.project(_l2_normalize(embeddings.take(rows)), lines) >> 7
        )
        hashes[rows] = sign_bits @ (1 << np.arange(lines.projections))
    return pa.array(hashes)


def _project_embeddings(
    closeness: CosineLSHConfig, embeddings: pa.Array, halvings: pa.Array
) -> pa.Array:
    signatures = [None] * len(embeddings)
    keys = [None] * len(embeddings)
    for rows in _group_by_dimension(embeddings, halvings):
        vectors = _l2_normalize(embeddings.take(rows))
        sort_keys = projections.compute_sort_keys(
            vectors, halvings[rows[0]].as_py(), closeness
        )
        for row, signature, row_keys in zip(
            rows, projections.project(vectors, closeness), sort_keys
        ):
            signatures[row], keys[row] = signature.tobytes(), row_keys
    fields = [pa.array(signatures, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
    return pa.StructArray.from_arrays(fields, ["places", "keys"])


def _find_candidate_pairs(
    seats: pa.RecordBatch, closeness: CosineLSHConfig
) -> Iterator[np.ndarray]:
    """Yield row pairs that share a window, need comparing in this tile and collide often enough."""
    tiles, positions, sides, cluster_ids = (
        seats[c].to_numpy() for c in ("tile", "place", "side", "crowd")
    )
    signatures = utf8_bytes(seats["places"])[0].reshape(len(seats), -1)
    min_collisions = closeness.least_collisions
    for a, b in projections.pairs_in_windows(tiles, positions, closeness):
        should_compare = (sides[a] == -sides[b]) & (
            (cluster_ids[a] != cluster_ids[b]) | (cluster_ids[a] == _NO_CLUSTER)
        )
        pairs = np.stack([a[should_compare], b[should_compare]])
        yield pairs[
            :,
            projections.count_collisions(*signatures[pairs], closeness)
            >= min_collisions,
        ]


def _filter_rows_with_candidates(
    closeness: CosineLSHConfig, seats: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    has_candidate = np.zeros(len(seats), bool)
    for pairs in _find_candidate_pairs(seats, closeness):
        has_candidate[pairs] = True
    yield seats.select(["digest", "sort", "place", "tile", "side"]).filter(
        has_candidate
    )


def _count_links(
    closeness: CosineLSHConfig, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's linked vectors with their link count and an edge to their component root."""
    for batch in map(
        tiles.take,
        _group_by_dimension(tiles["embedding"], tiles["keys"].value_lengths()),
    ):
        copies = batch["copies"].to_numpy()
        nodes = batch["node"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for pairs in _find_verified_pairs(batch, closeness):
            np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1]].ravel())
            roots = local_connected_components(len(batch), *roots[pairs])[roots]
        columns = {
            "digest": batch["digest"],
            "links": link_counts,
            "a": nodes,
            "b": nodes[roots],
        }
        yield pa.record_batch(columns).filter(link_counts > 0)


def _find_verified_pairs(
    seats: pa.RecordBatch, closeness: CosineLSHConfig
) -> Iterator[np.ndarray]:
    """Yield row pairs that meet the threshold, unless an earlier sort or a cluster covers them."""
    vectors = _l2_normalize(seats["embedding"])
    sort_ids = seats["sort"].to_numpy()
    keys = seats["keys"].flatten().to_numpy().reshape(len(seats), -1).T.copy()
    for pairs in _find_candidate_pairs(seats, closeness):
        for sort_id in range(sort_ids.max()):
            shares_window = projections.share_window(*keys[sort_id, pairs], closeness)
            pairs = pairs[:, ~shares_window | (sort_ids[pairs[0]] <= sort_id)]
        for chunk in np.array_split(
            pairs, 1 + pairs.size * vectors.shape[1] // 2**22, axis=1
        ):
            yield chunk[
                :, np.einsum("ij,ij->i", *vectors[chunk]) >= closeness.threshold
            ]
