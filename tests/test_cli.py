"""Tests for running jobs from the CLI with parameters passed as options."""

from __future__ import annotations

from pathlib import Path

import pytest

from shelfwork.cli import JOBS, main
from shelfwork.sources.store import Store
from tests.support import assert_rows, write_table


def test_save_option_writes_result_as_parquet(spark, export, out_dir):
    data_dir = export(users=[(1,)])
    main(
        [
            "users_never_bought",
            "--data-dir",
            data_dir,
            "--features",
            "a",
            "b'",
            "--save",
            out_dir,
        ]
    )
    assert_rows(spark.read.parquet(out_dir), [("a", 1), ("b'", 1)])


def test_prints_result_to_stdout(spark, export, capsys):
    main(["next_invoice_id", "--data-dir", export(sales=[(1, 41)])])
    assert "42" in capsys.readouterr().out


def test_streaming_job_processes_available_files(spark, tmp_path, out_dir):
    write_table(tmp_path / "inbox" / "a.parquet", "sales", [(1, 1, 7, "A", 5)])
    input_dir = str(tmp_path / "inbox")
    trigger_json = '{"files_per_batch": 1}'
    main(
        [
            "stream_user_expenses",
            "--sales-inbox",
            input_dir,
            "--out-dir",
            out_dir,
            "--pace",
            trigger_json,
        ]
    )
    assert_rows(Store(spark, out_dir).table("user_expenses"), [(7, 1, 5, None)])


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["suggest"])
    assert "--data-dir" in capsys.readouterr().err


def test_invalid_argument_prints_one_line_error(spark, empty_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["suggest", "--data-dir", empty_dir, "--score", "0"])
    assert (
        capsys.readouterr().err
        == "shelfwork suggest: a score runs from 1 to 100, not 0\n"
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
