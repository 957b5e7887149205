"""Compare each job that has a reference SQL query with that query's result in DuckDB."""

from importlib.resources import files

import pytest

from tests.support.checks import force_large_data_paths, assert_same_rows, run_jobs

STATEMENTS = {
    path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
    for path in (files("rankseat.jobs") / "sql").iterdir()
}


@pytest.fixture(scope="module", params=["sample", "awkward rows with every key hot"])
def outcome(request, spark, large_sample, awkward):
    if request.param == "sample":
        return large_sample, run_jobs(spark, STATEMENTS, large_sample)
    with force_large_data_paths(spark):
        return awkward, run_jobs(spark, STATEMENTS, awkward)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(outcome, name):
    data, results = outcome
    expected = data.sql(STATEMENTS[name])
    assert expected.num_rows
    assert_same_rows(results[name].result(), expected)
