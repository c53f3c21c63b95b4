"""Tests that every job with a SQL spec returns the same result as that spec."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfwork.cli import JOBS
from shelfwork.specs import has_spec, load_spec_sql
from tests.support import LARGE_INPUT_SETTINGS, assert_matches_sql, plan_of, sample_dir

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|Window [^\n]*\n[^\n]*Sort [^\n]*\n[^\n]*Exchange SinglePartition"
)


def compare(name, spark, data_dir):
    actual_df = JOBS[name](spark, data_dir)
    assert not UNSCALABLE_PLAN_PATTERN.search(plan_of(actual_df))
    assert_matches_sql(actual_df, load_spec_sql(name), data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark jobs."""
    large_input_session = spark.newSession()
    for key, value in LARGE_INPUT_SETTINGS.items():
        large_input_session.conf.set(key, value)
    inputs = {
        "sample": (spark, sample_dir("sf0.01")),
        "awkward": (large_input_session, awkward_dir),
        "empty": (spark, empty_dir),
    }
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(compare, name, *inputs[tables])
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_spec(name)])
def test_job_matches_sql_spec(comparisons, name, tables):
    comparisons[name, tables].result()
