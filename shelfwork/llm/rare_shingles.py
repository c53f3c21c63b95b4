"""Prefix filtering on rare shingles, for documents that sketches cannot distinguish.

Pages that share a template collide in many LSH bands without being near duplicates. With shingles
globally ordered rarest first, however, two sufficiently similar sets must share one of their first
few (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). That shingle is
in the *prefix* of the larger set and in the shorter *core* (indexing prefix) of the smaller set.
The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwork.functions.columns import aliased_exprs
from shelfwork.llm.frames import map_batches, store
from shelfwork.llm.hyperminhash import build_shingle_sets
from shelfwork.scratch import release_materialized


def build_prefix_groups(
    docs: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Build two sets of candidate groups covering all near-duplicate pairs with different labels.

    Takes distinct rows of `doc_id`, `label`, `seats` and `text`. Returns group memberships, with
    the group key `anchor` and an `is_insider` flag. Two insiders need not be compared. In the
    second set of groups, two non-insiders need not be compared either.
    """
    members = _find_shared_prefix_shingles(docs, width, threshold)
    by_label = members.groupBy("shingle", "label").agg(
        *aliased_exprs(
            cores="count_if(in_core)", members="bit_xor(xxhash64(own, in_core))"
        )
    )
    # Shingles with the same documents and `in_core` flags collapse into one group.
    groups = store(
        by_label.groupBy("shingle")
        .agg(
            *aliased_exprs(
                anchor="bit_xor(members)",
                main="max_by(label, struct(cores, label))",
                matters="count(*) > 1 AND max(cores) > 0",
            )
        )
        .filter("matters")
    )
    # Core members outside the main label are compared with all members. Core members within it
    # must still be compared with the non-core members of other labels.
    grouped = members.join(groups, "shingle")
    symmetric_groups = grouped.selectExpr(
        "*", "label = main OR NOT in_core AS is_insider"
    )
    bipartite_groups = grouped.filter("in_core = (label = main)").selectExpr(
        "* EXCEPT (anchor)", "~anchor AS anchor", "in_core AS is_insider"
    )
    output_columns = ["anchor", "doc_id", "label", "seats", "is_insider"]
    return symmetric_groups.select(output_columns), bipartite_groups.select(
        output_columns
    )


def _find_shared_prefix_shingles(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each text's prefix shingles that occur in another text, with an `in_core` flag."""
    docs = docs.selectExpr("*", "xxhash64(doc_id, text) AS own")
    explode_batch = partial(_explode_shingles, width)
    doc_shingles = map_batches(
        docs.select("own", "text"), explode_batch, "own long, size long, shingle long"
    )
    shared_shingles = store(doc_shingles.groupBy("shingle").count().filter("count > 1"))
    numer, denom = threshold.as_integer_ratio()
    # A shingle is in the prefix if it and the more frequent ones could reach the required overlap.
    reverse_rank = "dense_rank() OVER (PARTITION BY own ORDER BY count DESC, shingle)"
    prefixes = store(
        doc_shingles.join(shared_shingles, "shingle")
        .selectExpr("own", "size", "shingle", f"bigint({reverse_rank}) AS rest")
        .filter(f"rest * {denom} >= size * {numer}")
        .selectExpr(
            "own", "shingle", f"rest * {numer + denom} >= size * {2 * numer} AS in_core"
        )
        .join(docs.drop("text"), "own")
        .distinct()
    )
    release_materialized(shared_shingles)
    return prefixes


def _explode_shingles(width: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    shingle_sets = build_shingle_sets(docs["text"], width)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    columns = np.repeat([docs["own"], sizes], sizes, axis=1)
    shingles = np.concatenate(shingle_sets).view(np.int64)
    yield pa.record_batch([*columns, shingles], ["own", "size", "shingle"])
