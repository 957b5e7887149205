"""Test optimal seating against an augmenting-path reference and, for tiny courses, brute force."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankseat.jobs.allocation import rebalance_long_chains
from rankseat.jobs.planning import minimum_capacity, optimal_allocation
from rankseat.optimal.small_courses import minimum_capacity_in_task, seats_in_task
from rankseat.plans.skew import DEFAULT_TASK_ROWS, task_rows
from tests.support import models
from tests.support.checks import (
    assert_same_rows,
    collect_rows,
    force_distributed_solver,
)
from tests.support.data import MAX_BIGINT, generate_edge_case_tables, write_tables

group_id_strategy = st.one_of(st.integers(0, 4), st.none())
preference_list_strategy = st.tuples(
    st.integers(0, 2), group_id_strategy, group_id_strategy
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(preference_list_strategy, max_size=6), st.integers(1, 2))
def test_tiny_courses_match_brute_force(pref_rows, capacity):
    groups = set(range(4))
    pref_lists = dict(enumerate(pref_rows))
    pref_counts = [(*prefs, count) for prefs, count in Counter(pref_rows).items()]
    seat_counts = [
        row[4:]
        for row in seats_in_task(pref_counts, [(group, capacity) for group in groups])
    ]
    totals = sum(map(sum, seat_counts)), sum(
        a + 2 * b + 3 * c for a, b, c in seat_counts
    )
    assert totals == models.brute_force_totals(pref_lists, groups, capacity)
    assert totals == models.compute_optimal_totals(pref_lists, groups, capacity)

    for _, min_capacity in minimum_capacity_in_task(
        pref_counts, [(group,) for group in groups]
    ):
        assert models.brute_force_totals(pref_lists, groups, min_capacity)[0] == len(
            pref_rows
        )
        assert models.brute_force_totals(pref_lists, groups, min_capacity - 1)[0] < len(
            pref_rows
        )


@pytest.fixture
def large_courses(spark, tmp_path):
    with force_distributed_solver(spark, above=30):
        yield write_tables(tmp_path, **generate_edge_case_tables(seed=2, courses=8))


@pytest.fixture
def course_in_parts(spark, tmp_path):
    """One large course with five small components and group IDs that would collide as floats."""
    rng = random.Random(3)
    components = [[MAX_BIGINT - 5 * i - n for n in range(5)] for i in range(5)]
    groups = [(1, group, None) for component in components for group in component[1:]]
    persons = [
        (1, n, None, *rng.choices([*rng.choice(components), None], k=3))
        for n in range(90)
    ]
    courses = [(1, None, None, None, 4, None, None)]
    with force_distributed_solver(spark, above=40):
        yield write_tables(
            tmp_path, persons=persons, course_groups=groups, courses=courses
        )


@pytest.fixture(params=["sample", "awkward", "course_in_parts", "large_courses"])
def data(request):
    return request.getfixturevalue(request.param)


def by_course(job, spark, data):
    """Return the job's rows by course, checking distributed runs against the single-task solver."""
    rows_by_course = defaultdict(list)
    rows = collect_rows(job(spark, data.folder))
    if task_rows(spark) < DEFAULT_TASK_ROWS:
        with force_distributed_solver(spark, above=DEFAULT_TASK_ROWS):
            assert_same_rows(job(spark, data.folder), rows)
    for course, *values in rows:
        rows_by_course[course].append(values)
    return rows_by_course


def test_optimal_allocation(spark, data):
    groups = data.groups()
    capacities = data.capacities()
    result = by_course(optimal_allocation, spark, data)
    assert result.keys() == data.lists().keys()
    for course, pref_lists in data.lists().items():
        assert sorted(row[0] for row in result[course]) == sorted(pref_lists)
        seated = [row[:3] for row in result[course] if row[1:3] != [None, None]]
        assert all(
            g in groups[course] and pref_lists[p].index(g) + 1 == rank
            for p, g, rank in seated
        )
        assert (
            max(Counter(row[1] for row in seated).values(), default=0)
            <= capacities[course]
        )
        optimal_totals = models.compute_optimal_totals(
            pref_lists, groups[course], capacities[course]
        )
        assert (len(seated), sum(row[2] for row in seated)) == optimal_totals
        assert {tuple(row[3:]) for row in result[course]} == {optimal_totals}


def test_minimum_capacity(spark, data):
    groups = data.groups()
    capacities = data.capacities()
    result = by_course(minimum_capacity, spark, data)
    assert result.keys() == data.lists().keys()
    for course, pref_lists in data.lists().items():
        ((placeable, min_capacity, is_sufficient),) = result[course]
        assert placeable == sum(
            not groups[course].isdisjoint(prefs) for prefs in pref_lists.values()
        )
        assert (
            models.compute_optimal_totals(pref_lists, groups[course], min_capacity)[0]
            == placeable
        )
        assert (
            min_capacity == 0
            or models.compute_optimal_totals(
                pref_lists, groups[course], min_capacity - 1
            )[0]
            < placeable
        )
        assert is_sufficient == (capacities[course] >= min_capacity)


def test_rebalance_long_chains_minimizes_overflow(spark, data):
    groups = data.groups()
    capacities = data.capacities()
    result = by_course(rebalance_long_chains, spark, data)
    assert result.keys() == data.lists().keys()
    for course, pref_lists in data.lists().items():
        capacity, rows = capacities[course], result[course]
        assert sorted(row[0] for row in rows) == sorted(pref_lists)
        sizes_before = Counter(
            prefs[0] for prefs in pref_lists.values() if prefs[0] in groups[course]
        )
        sizes_after = Counter(row[1] for row in rows)
        for group, size in sizes_before.items():
            assert min(size, capacity) <= sizes_after[group] <= max(size, capacity)
        for person, group, rank, _ in rows:
            first_choice = pref_lists[person][0]
            assert pref_lists[person].index(group) + 1 == rank
            assert rank == 1 or (
                group in sizes_before
                and first_choice in sizes_before
                and sizes_after[first_choice] >= capacity
            )

        eligible_prefs = {
            person: prefs
            for person, prefs in pref_lists.items()
            if prefs[0] in sizes_before
        }
        min_overflow = (
            len(eligible_prefs)
            - models.compute_optimal_totals(
                eligible_prefs, set(sizes_before), capacity
            )[0]
        )
        assert (
            sum(max(sizes_after[group] - capacity, 0) for group in sizes_before)
            == min_overflow
        )
        assert {row[3] for row in rows} == {min_overflow}


def test_optimal_allocation_when_graph_exceeds_task_limit(spark, tmp_path):
    pref_rows = [(n % 7, n % 7 + 1, n % 5) for n in range(14)] + [(5, 6, 4)] * 2
    data = write_tables(
        tmp_path,
        persons=[(1, person, None, *prefs) for person, prefs in enumerate(pref_rows)],
        course_groups=[(1, group, None) for group in range(8)],
        courses=[(1, None, None, None, 2, None, None)],
    )
    with force_distributed_solver(spark, above=0):
        assert {row[3] for row in by_course(optimal_allocation, spark, data)[1]} == {16}
