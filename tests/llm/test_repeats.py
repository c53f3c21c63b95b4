"""Suffix-index deduplication removes the same bytes as a brute-force sliding-window search."""

from __future__ import annotations

import random

import pytest

from shelfwork.llm import anchors, queries, suffix_index
from shelfwork.llm.repeats import remove_repeated_spans, remove_repeats
from shelfwork.llm.suffix_index import SuffixIndex
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    sample,
    words,
)
from tests.support import assert_rows, plan_of, sample_dir, settings


def collect_results(df) -> list[tuple]:
    return [
        (doc_id, (n_bytes, list(map(tuple, removed_spans)), bytes(kept_bytes)))
        for doc_id, n_bytes, removed_spans, kept_bytes in df.collect()
    ]


@pytest.mark.parametrize(
    ("length", "depth", "batches", "crowd"),
    [(100, 24, 4, 1000), (20, 8, 3, 3), (16, 16, 1, 50)],
)
def test_removed_bytes_match_reference(
    spark, monkeypatch, length, depth, batches, crowd
):
    monkeypatch.setattr(anchors, "_BLOCK_WINDOWS", 700)
    rng = random.Random(length)
    passage = " ".join(words(rng, 60))
    original = words(rng, 300)
    texts = [" ".join([*words(rng, 9), passage, *words(rng, n % 4)]) for n in range(80)]
    texts += [" ".join(replace_random_words(rng, original, n % 9)) for n in range(40)]
    texts += ["".join(rng.choices("a\0", k=3000)) for _ in range(5)]
    texts += ["".join(rng.choices(["é" * 30, "è", "ab" * 20], k=40)) for _ in range(10)]
    texts += [
        unit * count
        for unit in ("z", "xyz", passage[:70])
        for count in (length, 101, 3000)
    ]
    texts += [
        passage[: length - 1],
        passage[:length],
        "q" * 60,
        "q" * 60,
        *EDGE_CASE_TEXTS,
    ]
    texts += [" ".join(words(rng, 40_000)) * 2]
    docs = list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        actual = collect_results(
            remove_repeats(make_documents(spark, docs), length, depth, batches, crowd)
        )
    assert sorted(actual) == sorted(plain.without_repeats(docs, length).items())


def test_sample_documents_match_reference(spark):
    expected = plain.without_repeats(sample(spark, "documents", "doc_id", "text"), 100)
    assert_rows(
        queries.repeated_passages(spark, sample_dir("sf0.001")),
        [
            (doc_id, size, size - len(kept_bytes), len(spans), plain.sha256(kept_bytes))
            for doc_id, (size, spans, kept_bytes) in expected.items()
        ],
    )


def test_handles_duplicate_rows_and_null_ids(spark, large):
    text, other = (" ".join(words(random.Random(seed), 50))[:150] for seed in (0, 1))
    docs = [
        (1, text),
        (1, text),
        (None, text),
        (2, text),
        (2, other),
        (3, other),
        (3, other),
    ]
    result_df = remove_repeats(make_documents(spark, docs), batches=2).selectExpr(
        "doc_id", "length(kept)"
    )
    assert_rows(
        result_df, [(1, 150), (1, 150), (None, 150), (2, 0), (2, 150), (3, 0), (3, 0)]
    )


def test_levels_compact_in_powers_of_two_without_data_loss(spark):
    rng = random.Random(0)
    texts = [" ".join(words(rng, 40)) for _ in range(4)]
    level_sizes, matched_ids = [], []
    with SuffixIndex(spark) as index:
        for doc_id, text in enumerate([*texts, texts[0]]):
            matches = index.add(make_documents(spark, [(doc_id, text)]))
            matched_ids.append({row.doc_id for row in matches.collect()})
            level_sizes.append([level.batches for level in index.levels])
        with settings(spark, {suffix_index._BUCKET_ORDERING_CONF: "true"}):
            plan = plan_of(index._merge_scan(*(level.table for level in index.levels)))
        assert (
            "SortMergeJoin" in plan and "Exchange" not in plan and "Sort " not in plan
        )
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert matched_ids == [set(), set(), set(), set(), {4}]
    assert spark.catalog.listTables(pattern="suffixes_*") == []


def test_deduplicates_batches_incrementally_regardless_of_ids(spark, large):
    rng = random.Random(1)
    passage = " ".join(words(rng, 30))
    unique_text = " ".join(words(rng, 90))
    original = words(rng, 120)

    def make_texts_with_passage(count: int) -> list[str]:
        return [
            " ".join([*words(rng, 9), passage, *words(rng, 9)]) for _ in range(count)
        ]

    # The passage's prefix keys start unique, then repeat, become hot keys, and finally appear once.
    second_batch_texts = make_texts_with_passage(3)
    batches = [
        [*make_texts_with_passage(1), unique_text, " ".join(original), "ab" * 3000],
        [
            *second_batch_texts,
            " ".join(replace_random_words(rng, original, 3)),
            *EDGE_CASE_TEXTS,
        ],
        [],
        [*make_texts_with_passage(40), "ba" * 60],
        [
            second_batch_texts[2],
            unique_text[37:300],
            unique_text[400:499],
            " ".join(replace_random_words(rng, original, 2)),
        ],
    ]
    expected = plain.without_repeats(
        [
            ((batch_id, doc_id), text)
            for batch_id, texts in enumerate(batches)
            for doc_id, text in enumerate(texts)
        ],
        100,
    )
    with SuffixIndex(spark, crowd=10, shards=3) as index:
        for batch_id, texts in enumerate(batches):
            docs = make_documents(spark, enumerate(texts))
            actual = dict(collect_results(remove_repeated_spans(docs, index.add(docs))))
            assert actual == {
                doc_id: expected[batch_id, doc_id] for doc_id in range(len(texts))
            }
