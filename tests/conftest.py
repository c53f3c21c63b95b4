"""Shared fixtures for a local SparkSession and test data exports."""

from __future__ import annotations

from itertools import count

import pytest

from shelfwork.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_INPUT_SETTINGS, settings, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shelfwork-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def large(spark):
    """Force every operator to use its large-input code path."""
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test on both the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("large")


@pytest.fixture
def export(tmp_path):
    """Return a factory that writes the given tables as a new export and returns its directory."""
    counter = count()
    return lambda **tables: write_export(tmp_path / f"export{next(counter)}", **tables)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))
