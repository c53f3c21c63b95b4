"""Tests that the title and score lookup tables stay up to date and let matching skip most files."""

from __future__ import annotations

import pytest

from shelfwork.plans.scoring.scores import (
    add_scores,
    match_stored_scores,
    score_and_match,
)
from shelfwork.sources.store import Store
from tests.support import assert_rows, failing_commits, count_files_read, plan_of


@pytest.fixture
def inbox(export):
    """Return a factory that exports 40 titles with distinct scores, plus the given requests."""
    return lambda *requests: export(
        books=[(1, "T1")],
        editions=[("A", 1)],
        scores=[(n, "A", f"T{n}", n, 1) for n in range(1, 41)],
        requests=[
            {"seq": seq, "command": "score", "title": "T1", "score": score}
            for seq, score in requests
        ],
    )


def test_jobs_that_write_scores_append_to_both_lookup_tables(spark, inbox, out_dir):
    add_scores(spark, inbox((50, 2)), out_dir)
    score_and_match(spark, inbox(), out_dir)
    files_before = set(Store(spark, out_dir).table("records_by_score").inputFiles())
    add_scores(spark, inbox((51, 99)), out_dir)

    matches_df = match_stored_scores(spark, out_dir, "T1")
    assert_rows(
        matches_df.select("seed_seq", "seq", "added"),
        [(1, 1, False), (50, 2, False), (50, 50, True), (51, 51, True)],
    )
    assert "PartitionFilters: []" not in plan_of(matches_df)
    store = Store(spark, out_dir)
    assert files_before < set(store.table("records_by_score").inputFiles())
    assert count_files_read(store.lookup("records_by_title", ["T1"])) <= 4


@pytest.mark.parametrize("after_commit", [False, True])
def test_rerun_after_failure_does_not_append_duplicates(
    spark, inbox, out_dir, after_commit
):
    data_dir = inbox((50, 99), (50, 99), (51, 0))
    with failing_commits(after_commit), pytest.raises(OSError, match="stopped"):
        score_and_match(spark, data_dir, out_dir, "T1")
    matches_df = score_and_match(spark, data_dir, out_dir, "T1")
    assert_rows(matches_df, [(1, 1, "T1", 1, False), (50, 50, "T1", 99, True)])
    rejected_df = Store(spark, out_dir).table("rejected_scores")
    assert_rows(rejected_df.select("seq", "reason"), [(51, "bad_score")])


def test_match_stored_scores_requires_lookup_tables(spark, empty_dir):
    with pytest.raises(FileNotFoundError, match="records_by_title"):
        match_stored_scores(spark, empty_dir)
