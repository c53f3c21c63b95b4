"""Periodic runs match a brute-force search, and collapsing them preserves the surrounding text."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwork.llm.periodic_runs import (
    RunThresholds,
    collapse_runs,
    find_runs,
    find_symbol_runs,
)
from shelfwork.llm.wavelet import NO_SUCCESSOR, WaveletTree
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, words
from tests.support import plan_of


def make_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate words with nested repeats so block occurrences form arithmetic progressions."""
    if not depth:
        return rng.choices("ab", k=rng.randint(1, 3))
    unit = make_nested_repeats(rng, depth - 1)
    repeated = (unit * 12)[rng.randrange(len(unit)) : rng.randint(1, 9 * len(unit))]
    return (
        rng.choices("abc", k=rng.randint(0, 1))
        + repeated
        + rng.choices("abc", k=rng.randint(1, 2))
    )


def assert_matches_reference(spark, texts, thresholds=RunThresholds()):
    rows = (
        find_runs(make_documents(spark, enumerate(texts)), thresholds)
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(rows, texts, strict=True):
        tokens = (text or "").encode().split()
        expected = plain.find_periodic_runs(
            tokens, thresholds.least_repeats, thresholds.least_words
        )
        assert list(map(tuple, row.runs)) == expected, text
        assert (row.collapsed or "").encode().split() == plain.remove_periodic_runs(
            tokens, expected
        )
        assert expected or row.collapsed == text


@settings(deadline=None)
@given(st.lists(st.integers(0, 300), max_size=140), st.randoms(use_true_random=True))
def test_range_successors_match_linear_search(values, rng):
    ranges = np.sort(
        [[rng.randint(0, len(values)) for _ in range(50)] for _ in "ab"], axis=0
    )
    lower_bounds = np.array([rng.randint(0, 600) for _ in range(50)])
    expected = [
        min(
            (value for value in values[start:end] if value >= bound),
            default=NO_SUCCESSOR,
        )
        for start, end, bound in zip(*ranges, lower_bounds)
    ]
    assert (
        WaveletTree(np.array(values, np.int32))
        .successors(ranges, lower_bounds)
        .tolist()
        == expected
    )


@pytest.mark.parametrize(
    "looping", [RunThresholds(), RunThresholds(3, 1), RunThresholds(7, 20)]
)
def test_short_texts_and_nested_repeats_match_reference(spark, looping):
    rng = random.Random(1)
    short_texts = [" ".join(letters) for letters in product("ab", repeat=12)]
    nested_texts = [
        " ".join(make_nested_repeats(rng, rng.randint(1, 4))) for _ in range(600)
    ]
    assert_matches_reference(spark, short_texts + nested_texts, looping)


def test_run_requires_four_full_repeats_for_every_period(spark):
    rng, texts = random.Random(2), []
    for period in range(1, 140):
        for unit in (words(rng, period), ["x"] * (period - 1) + ["y"]):
            prefix = words(rng, rng.randrange(period + 1))
            texts += [" ".join(prefix + unit * 4), " ".join(prefix + (unit * 4)[:-1])]
    assert_matches_reference(spark, texts)


def test_runs_do_not_span_documents_and_edge_case_texts_are_preserved(spark):
    assert_matches_reference(
        spark, [*EDGE_CASE_TEXTS, *["a a a"] * 40, "A a A a a a", "é é " * 7]
    )


def test_long_text_is_not_truncated(spark):
    unit = words(random.Random(3), 70_001)
    text = " ".join(["first", *unit * 4, "last", *["again"] * 200_000])
    (row,) = (
        find_runs(make_documents(spark, [(1, text)]))
        .select("runs", "collapsed")
        .collect()
    )
    assert list(map(tuple, row.runs)) == [(1, 280_004, 70_001), (280_006, 200_000, 1)]
    assert row.collapsed == " ".join(["first", *unit, "last", "again"])


def test_fibonacci_word_runs_match_reference():
    previous, word = [0], [0, 1]
    while len(word) < 2000:
        previous, word = word, word + previous
    starts, ends, periods = find_symbol_runs(
        np.array([-1, *word, -2]), RunThresholds(3, 1)
    )
    assert list(zip(starts - 1, ends - starts, periods)) == plain.find_periodic_runs(
        word, 3, 1
    )


def test_collapse_preserves_whitespace_rows_and_columns_without_shuffle(spark):
    text = "Título\n\n  ha ha\tha ha ha ha\nend.\n"
    docs = make_documents(spark, [(None, text), (1, text), (1, text), (2, None)])
    collapsed = collapse_runs(docs)
    assert collapsed.columns == docs.columns
    assert [row.text for row in collapsed.collect()] == [
        "Título\n\n  ha\nend.\n"
    ] * 3 + [None]
    assert (
        "Exchange" not in plan_of(collapsed)
        and plan_of(collapsed).count("ArrowEval") == 1
    )
    assert find_runs(find_runs(docs)).columns == [*docs.columns, "runs", "collapsed"]
    assert find_runs(docs.limit(0)).collect() == []


def test_rejects_repeat_threshold_below_three():
    with pytest.raises(ValueError, match="at least 3"):
        RunThresholds(least_repeats=2)
