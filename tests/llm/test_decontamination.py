"""Contamination results match a brute-force n-gram search, with or without benchmark sharding."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfwork.llm import decontamination
from shelfwork.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    words,
)
from tests.support import plan_of


def make_benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def make_contaminated_corpus() -> tuple[list, list[tuple]]:
    """Return synthetic texts and the benchmark items they quote, some short or templated."""
    rng = random.Random(1)
    template = words(rng, 12)
    passages = [words(rng, size) for size in (1, 3, 9, 10, 11, 30, 30)]
    passages += [template + words(rng, 6) for _ in range(5)]
    items = [(i, " ".join(passage)) for i, passage in enumerate(passages)]
    items += [
        items[5],
        (5, "Ñandú İ \U0001f4da"),
        (None, "no id"),
        (20, None),
        (21, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "No-ID",
        "ñandú İ \U0001f4da",
        "é Ñandú\0İ_\U0001f4da",
        "no",
        "id",
    ]
    for _ in range(150):
        tokens = []
        for passage in rng.choices(passages, k=rng.randint(0, 4)):
            tokens += (
                words(rng, rng.randint(0, 2)) + passage[rng.choice([0, 0, 1]) :][:14]
            )
        tokens = [rng.choice([word, word.upper()]) for word in tokens]
        texts.append("".join(word + rng.choice([" ", ", ", "\n"]) for word in tokens))
    return texts + texts[-20:], items


def assert_matches_reference(spark, texts, items, config=OverlapConfig()):
    docs = make_documents(
        spark, [(i % 3 or None, text) for i, text in enumerate(texts)]
    )
    result_df = find_contamination(docs, make_benchmark(spark, items), config)
    assert result_df.columns == [*docs.columns, "n_words", "n_hit", "items", "spans"]
    rows = result_df.collect()
    assert sorted(str(row.text) for row in rows) == sorted(map(str, texts))
    for row in rows:
        actual = row.n_words, row.n_hit, row["items"], list(map(tuple, row.spans))
        assert actual == plain.measure_contamination(
            row.text, items, config.window_words
        )


@pytest.mark.parametrize("width", [1, 4, 10])
def test_contamination_matches_reference(spark, width):
    assert_matches_reference(spark, *make_contaminated_corpus(), OverlapConfig(width))


def test_sharded_benchmark_matches_reference(spark, any_size):
    texts, items = make_contaminated_corpus()
    shards = decontamination._shards(make_benchmark(spark, items), 400)
    sizes = [shard.selectExpr("sum(octet_length(text))").first()[0] for shard in shards]
    assert len(sizes) > 2 and max(sizes) <= 400 + max(
        len(text or "") for _, text in items
    )
    assert_matches_reference(spark, texts, items, OverlapConfig(shard_bytes=400))


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    # Force collisions: with a zero multiplier, a window's hash is the hash of its last word.
    monkeypatch.setattr(decontamination, "_MULTIPLIER", np.uint64(0))
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 30))) for _ in range(120)]
    assert_matches_reference(
        spark, texts[8:], list(enumerate(texts[:8])), OverlapConfig(6)
    )


def test_long_text_and_benchmark_item_are_not_truncated(spark):
    rng = random.Random(3)
    item = words(rng, 50_000)
    text = " ".join(words(rng, 300_000) + item[-10:])
    assert_matches_reference(spark, [text], [(1, " ".join(item))])


@pytest.mark.parametrize("items", [[], [(1, None), (2, "...")]])
def test_benchmark_without_words_has_no_matches(spark, items):
    assert_matches_reference(spark, EDGE_CASE_TEXTS, items)


def test_removes_spans_or_documents_without_shuffle(spark):
    benchmark = make_benchmark(spark, [(1, "What is two plus two?")])
    texts = [
        "Él: what IS two plus two?\n\nFour. What is two plus two",
        "two plus two",
        None,
    ]
    docs = make_documents(spark, enumerate(texts))
    stripped_df = remove_contaminated_spans(docs, benchmark)
    filtered_df = drop_contaminated(docs, benchmark)
    assert [row.text for row in stripped_df.collect()] == [
        "Él: ?\n\nFour. ",
        *texts[1:],
    ]
    assert [row.text for row in filtered_df.collect()] == texts[1:]
    assert drop_contaminated(docs, benchmark, tolerated=0.9).count() == 3
    assert drop_contaminated(docs.limit(0), benchmark).collect() == []
    for df in (stripped_df, filtered_df):
        assert df.columns == docs.columns
        assert "Exchange" not in plan_of(df) and plan_of(df).count("ArrowEval") == 1
