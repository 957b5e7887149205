"""Tests for behaviour shared by all table-based jobs in the catalog."""

import pytest

from rankseat.cli import EXIT_BAD_INPUT, main
from rankseat.jobs.catalog import JOBS
from tests.support.checks import run_jobs


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty):
    return run_jobs(spark, JOBS, empty)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result().num_rows == 0


def test_cli_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.parametrize(
    ("name", "table"),
    [("group_demand", "course_groups"), ("apply_move_orders", "placements")],
)
def test_cli_runs_job(spark, sample, tmp_path, capsys, name, table):
    assert main(["run", name, "--data", sample.folder, "--output", str(tmp_path)]) == 0
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == len(
        sample.rows(table)
    )


def test_cli_reports_missing_table_as_bad_input(spark, tmp_path, capsys):
    path_args = ["--data", str(tmp_path), "--output", str(tmp_path)]
    assert main(["run", "group_sizes", *path_args]) == EXIT_BAD_INPUT
    assert "placements.parquet" in capsys.readouterr().err
