"""Tests that allocation jobs minimize shuffles of person rows."""

import re

import pytest

from rankseat.allocation import exact
from rankseat.jobs import allocation as jobs
from rankseat.jobs.inputs import InputTables
from rankseat.jobs.planning import capacity_sweep
from rankseat.jobs.reports import write_course_reports
from rankseat.operators import rosters
from rankseat.operators.signups import merge_on_time_signups
from rankseat.plans import per_course
from tests.support import models
from tests.support.checks import (
    force_large_data_paths,
    assert_same_rows,
    collect_rows,
    force_distributed_solver,
)
from tests.support.data import write_tables


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def write_courses(folder, *courses):
    """Write courses with a group capacity of 2.

    Each course is a list of independent components, and each component has its own four groups.
    """
    persons, groups = [], []
    for course, components in enumerate(courses):
        for component, preferences in enumerate(components):
            groups += [(course, 10 * group + component, None) for group in (1, 2, 3, 4)]
            for person, choices in enumerate(preferences.split()):
                group_ids = (10 * int(group) + component for group in choices)
                persons.append((course, 10 * person + component, None, *group_ids))
    course_rows = [
        (course, None, None, None, 2, None, None) for course in range(len(courses))
    ]
    return write_tables(
        folder, courses=course_rows, course_groups=groups, persons=persons
    )


@pytest.fixture
def crowded(tmp_path):
    return write_courses(tmp_path, ["123 129 199 199 299 399"] * 3, ["129 129 129 299"])


@pytest.fixture
def sent_to_tasks(monkeypatch):
    calls = []
    original_solve = per_course.solve_in_tasks

    def solve_spy(df, *args):
        calls.append((df.count(), get_executed_plan(df)))
        return original_solve(df, *args)

    monkeypatch.setattr(per_course, "solve_in_tasks", solve_spy)
    return calls


def test_solver_input_plan_has_no_join(spark, crowded, sent_to_tasks):
    jobs.allocate_courses(spark, crowded.folder)
    assert ["Join" in plan for _, plan in sent_to_tasks] == [False]


def test_on_time_signup_merge_shuffles_by_person_once(spark, crowded):
    inputs = InputTables(spark, crowded.folder)
    with force_large_data_paths(spark):
        plan = get_executed_plan(
            merge_on_time_signups(inputs.persons, inputs.signup_events, inputs.courses)
        )
    assert len(re.findall("Exchange .*person_id", plan)) == 1


def test_row_numbering_is_split_only_for_large_reports(spark, crowded, monkeypatch):
    expected = collect_rows(write_course_reports(spark, crowded.folder))
    split_courses = set()
    original_number_rows = rosters.number_rows

    def number_rows_spy(lines_df, *args, split):
        split_courses.update(
            collect_rows(lines_df.select("course_id")) if split else []
        )
        return original_number_rows(lines_df, *args, split=split)

    monkeypatch.setattr(rosters, "number_rows", number_rows_spy)
    with force_distributed_solver(spark, above=10):
        assert_same_rows(write_course_reports(spark, crowded.folder), expected)
    assert split_courses == {(0,)}


def test_capacity_sweep_sends_each_person_to_solver_once(spark, crowded, sent_to_tasks):
    capacity_sweep(spark, crowded.folder)
    assert [count for count, _ in sent_to_tasks] == [len(crowded.rows("persons"))]


def test_capacity_sweep_is_independent_of_task_row_limit(spark, crowded):
    expected = collect_rows(capacity_sweep(spark, crowded.folder))
    with force_distributed_solver(spark, above=20):
        assert_same_rows(capacity_sweep(spark, crowded.folder), expected)


def test_each_resumable_phase_reads_saved_moves_without_join(
    spark, crowded, sent_to_tasks
):
    jobs.resume_allocation(spark, crowded.folder)
    assert ["Join" in plan for _, plan in sent_to_tasks] == [False] * 6


def test_independent_components_of_large_course_skip_distributed_passes(
    spark, tmp_path, monkeypatch
):
    components = [
        "123 129 199 199 299 399",
        "129 139 199 299 399",
        "124 199 199 239 299 399 499",
    ]
    data = write_courses(tmp_path, components * 3)
    monkeypatch.delattr(exact, "sum_before")
    with force_distributed_solver(spark, above=4):
        log_df = jobs.allocation_move_log(spark, data.folder)
    assert_same_rows(log_df, models.log_rows(models.allocate_all(data)))
