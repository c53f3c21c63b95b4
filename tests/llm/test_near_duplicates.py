"""Near-duplicate groups match an all-pairs comparison without its quadratic cost."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwork.llm import hyperminhash
from shelfwork.llm.arrays import rebatch_by_key
from shelfwork.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    words,
)
from tests.support import assert_rows, work_done


def make_overlapping_sets(
    size: int, n_shared: int, n_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (n_pairs, 2 * size - n_shared), np.uint64
    )
    return hashes[:, :size], hashes[:, -size:]


@pytest.mark.parametrize("size", [9, 90, 9000])
def test_jaccard_estimates_are_unbiased_with_bounded_variance(size):
    sets = make_overlapping_sets(size, size // 9 * 8, 200)
    left, right = (hyperminhash.build_sketches(hashes, 240) for hashes in sets)
    estimates = hyperminhash.estimate_jaccard(left, right).diagonal()
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 0.03
    band_matches = (left == right).reshape(200, 40, 6).all(axis=2)
    assert band_matches.mean() == pytest.approx(0.8**6, abs=0.02)


def test_jaccard_estimate_corrects_for_random_register_collisions():
    left, right = (
        hyperminhash.build_sketches(hashes, 240)
        for hashes in make_overlapping_sets(2000, 0, 300)
    )
    collision_rate = (left[:, None] == right).mean()
    assert collision_rate > 1e-4
    assert abs(hyperminhash.estimate_jaccard(left, right).mean()) < collision_rate / 5


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_no_group_is_split_between_batches(size):
    keys = [1, 1, 1, 1, 2, 3, 3, 4, 4, 4, 4, 4, 5]
    batches = [
        b["k"].to_pylist()
        for b in rebatch_by_key(pa.table({"k": keys}).to_batches(size), "k")
    ]
    assert sum(batches, []) == keys
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))


@pytest.mark.parametrize(("width", "block_size"), [(2, 512), (5, 8)])
def test_groups_near_threshold_match_all_pairs_reference(spark, width, block_size):
    rng = random.Random(width)
    original = words(rng, 40 * width)
    template = words(rng, 60)
    long_doc = words(rng, 60_000)
    texts = [replace_random_words(rng, original, rng.randint(1, 5)) for _ in range(120)]
    texts += [template + words(rng, rng.randint(3, 20)) for _ in range(60)]
    texts += [
        long_doc,
        replace_random_words(rng, long_doc, 300),
        original * 2,
        ["ab"],
        ["AB"],
        ["É"],
        ["é"],
        ["ab", "c"],
    ]
    chain = words(rng, 400)
    texts += [chain[start : start + 99 + width] for start in range(0, 290, 11)]
    texts = [
        rng.choice([" ", "\n\t"]).join(text) for text in texts
    ] + EDGE_CASE_TEXTS * 2
    docs = list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))

    result_df = find_near_duplicate_groups(
        make_documents(spark, docs), NearDuplicateConfig(width, block_size=block_size)
    )
    assert_rows(result_df, plain.near_duplicate_groups(docs, width))


def test_jaccard_threshold_is_inclusive(spark, large):
    docs = [(1, "a b c d e f"), (2, "a b c d e"), (3, "u v w x y"), (4, "u v w x")]
    assert_rows(
        find_near_duplicate_groups(make_documents(spark, docs), NearDuplicateConfig(2)),
        [(1, 5, 1, True), (2, 4, 1, False), (3, 4, 3, True), (4, 3, 4, True)],
    )


def test_groups_large_cluster_without_materializing_all_pairs(spark):
    rng, n_copies = random.Random(0), 4000
    original = words(rng, 200)
    docs = [
        (n, " ".join(replace_random_words(rng, original, n % 3)))
        for n in range(n_copies)
    ]
    with work_done(spark) as metrics:
        groups = find_near_duplicate_groups(make_documents(spark, docs))
        assert_rows(groups.select("component_id"), [(0,)] * n_copies)
    assert metrics["shuffled"] < 100 * n_copies


def test_shuffle_size_scales_linearly_with_templated_pages(spark):
    rng, shuffle_bytes = random.Random(0), []
    template = words(rng, 150)
    for count in (1000, 2000):
        pages = [template + words(rng, 35) for _ in range(count)]
        pages[-20:] = [replace_random_words(rng, page, 1) for page in pages[-40:-20]]
        docs = make_documents(spark, enumerate(map(" ".join, pages)))
        with work_done(spark) as metrics:
            dropped = find_near_duplicate_groups(
                docs, NearDuplicateConfig(block_size=32)
            ).filter("NOT kept")
        expected = [(n, n - 20) for n in range(count - 20, count)]
        assert_rows(dropped.select("doc_id", "component_id"), expected)
        shuffle_bytes.append(metrics["bytes_shuffled"])
    assert shuffle_bytes[1] < 2.3 * shuffle_bytes[0]


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "A"), (None, "a"), (3, "b"), (3, "c"), (4, "c")]
    docs = make_documents(spark, rows)
    assert_rows(
        find_near_duplicate_groups(docs).drop("n_shingles"),
        [(1, 1, True), (3, 3, True)] * 2
        + [(2, 1, False), (None, None, True), (4, 3, False)],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "text"), [(1, "a"), (None, "a"), (3, "b"), (3, "c")]
    )


def test_drops_duplicates_without_shuffling_documents_when_ids_are_unique(spark):
    docs = make_documents(spark, [(1, "a"), (2, "A"), (3, "b"), (None, "a")])
    deduped_df = drop_near_duplicates(docs)
    with work_done(spark) as metrics:
        assert_rows(
            deduped_df.select("doc_id", "text"), [(1, "a"), (3, "b"), (None, "a")]
        )
    assert deduped_df.columns == docs.columns and metrics["shuffled"] == 0


def test_rejects_invalid_config():
    for kwargs in ({"threshold": 0}, {"threshold": 80}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            NearDuplicateConfig(**kwargs)
