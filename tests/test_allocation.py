"""Tests of the six allocation phases against hand-computed cases and a sequential reference."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankseat.allocation import resumable
from rankseat.allocation.engine import AllocationMode, allocate, rebalance
from rankseat.allocation.phases import PHASES
from rankseat.allocation.small_courses import picks_in_task
from rankseat.jobs import allocation as jobs
from rankseat.jobs.inputs import InputTables
from rankseat.jobs.planning import capacity_sweep, groups_worth_opening
from rankseat.operators.courses import rekey_as_courses
from rankseat.operators.integrity import KeyViolationError
from rankseat.sources.store import Store
from tests.support import models
from tests.support.checks import (
    force_large_data_paths,
    assert_same_rows,
    collect_rows,
    force_distributed_solver,
)
from tests.support.data import write_tables

# Each case is (capacity, preferences of persons 1, 2, ..., expected non-first-choice placements).
# Groups 1 to 4 and 9 are listed, and nobody ranks 9 first.
CASES = {
    "an empty group takes nobody": (2, "199 199 199", {}),
    "the least overfull source goes first": (
        2,
        "139 139 139 139 239 239 239 399",
        {5: (3, 2)},
    ),
    "the emptiest destination goes first": (
        3,
        "129 139 199 199 299 299 399",
        {2: (3, 2)},
    ),
    "a chain ends in the emptiest group": (
        3,
        "129 199 199 199 239 249 299 399 399 499",
        {1: (2, 2), 6: (4, 2)},
    ),
    "two second choices beat a third": (
        2,
        "124 199 199 239 299 399 499",
        {1: (2, 2), 4: (3, 2)},
    ),
    "a chain may pass an unlisted group": (
        2,
        "179 199 199 729 299",
        {1: (7, 2), 4: (2, 2)},
    ),
    "a person may move twice": (2, "123 129 199 199 299 399", {1: (3, 3), 2: (2, 2)}),
    "a chain of three is not found": (2, "129 199 199 239 299 349 399 499", {}),
}


@pytest.fixture(scope="module")
def hand_worked(spark, tmp_path_factory):
    tables = defaultdict(list)
    for course, (capacity, preferences, _) in enumerate(CASES.values()):
        tables["courses"].append((course, None, None, None, capacity, None, None))
        tables["course_groups"] += [(course, group, None) for group in (1, 2, 3, 4, 9)]
        for person, choices in enumerate(preferences.split(), start=1):
            tables["persons"].append((course, person, None, *map(int, choices)))
    data = write_tables(tmp_path_factory.mktemp("cases"), **tables)
    return collect_rows(jobs.allocate_courses(spark, data.folder))


@pytest.mark.parametrize("case", CASES)
def test_allocation_matches_hand_computed_case(hand_worked, case):
    course = list(CASES).index(case)
    moved = {
        p: (group, rank)
        for c, p, group, rank in hand_worked
        if c == course and rank > 1
    }
    assert moved == CASES[case][2]


group_id_strategy = st.one_of(st.integers(0, 7), st.integers(0, 2), st.none())


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(group_id_strategy, group_id_strategy, group_id_strategy), min_size=10
    ),
    st.integers(1, 4),
)
def test_single_task_picks_match_reference(preferences, capacity):
    groups = set(range(7))
    group_sizes = Counter(first_choice for first_choice, _, _ in preferences)
    log = picks_in_task(
        [(person, *choices) for person, choices in enumerate(preferences)],
        [(group, group_sizes[group], capacity) for group in groups],
        PHASES,
    )
    expected = models.allocate_course(dict(enumerate(preferences)), groups, capacity)
    assert [pick[1:] for pick in log] == expected.log


@pytest.fixture(scope="module", params=["large_sample", "awkward"])
def solved(request):
    data = request.getfixturevalue(request.param)
    return data, models.allocate_all(data)


def test_placements_are_stored(spark, solved, tmp_path):
    data, results = solved
    jobs.allocate_courses(spark, data.folder, str(tmp_path))
    stored_df = Store(spark, str(tmp_path)).read("placements")
    assert_same_rows(stored_df, models.placement_rows(results))


def test_move_log(spark, solved):
    data, results = solved
    expected = models.log_rows(results)
    assert {row[2] for row in expected} == set(models.PHASE_RANKS)
    assert_same_rows(jobs.allocation_move_log(spark, data.folder), expected)


def test_unresolved_groups(spark, solved):
    data, results = solved
    groups = data.groups()
    capacities = data.capacities()
    preferences = data.lists()
    expected = []
    for course, result in results.items():
        overflow = models.compute_overflow(
            result.seats, groups[course], capacities[course]
        )
        first_choice_counts = Counter(
            choices[0] for choices in preferences[course].values()
        )
        for position, g in enumerate(
            sorted(overflow, key=lambda g: (-overflow[g], g)), start=1
        ):
            member_count = capacities[course] + overflow[g]
            expected.append(
                (course, g, first_choice_counts[g], member_count, overflow[g], position)
            )
    assert_same_rows(jobs.unresolved_groups(spark, data.folder), expected)


def test_groups_worth_opening(spark, solved):
    data, results = solved
    groups = data.groups()
    capacities = data.capacities()
    preferences = data.lists()
    expected = []
    for course, (seats, _) in results.items():
        overflow = Counter(
            models.compute_overflow(seats, groups[course], capacities[course])
        )
        for group in groups[course] - {seat[0] for seat in seats.values()}:
            source_groups = (
                seats[p][0] for p in seats if group in preferences[course][p]
            )
            if candidate_counts := Counter(
                src for src in source_groups if src in overflow
            ):
                overflow_reduction = min(
                    (candidate_counts & overflow).total(), capacities[course]
                )
                expected.append(
                    (course, group, candidate_counts.total(), overflow_reduction)
                )
    assert expected
    assert_same_rows(groups_worth_opening(spark, data.folder), expected)


def test_reallocation_changes(spark, solved):
    data, results = solved
    old = {row[:2]: row[2] for row in data.rows("placements")}
    new = {row[:2]: row[2] for row in models.placement_rows(results)}
    expected = [
        *((*key, "added", None, new[key]) for key in new.keys() - old.keys()),
        *((*key, "dropped", old[key], None) for key in old.keys() - new.keys()),
        *(
            (*key, "moved", old[key], new[key])
            for key in old
            if old[key] != new.get(key, old[key])
        ),
    ]
    assert_same_rows(jobs.reallocation_changes(spark, data.folder), expected)


def test_move_log_matches_reference_for_large_courses(spark, large_sample):
    with force_distributed_solver(spark, above=100):
        log_df = jobs.allocation_move_log(spark, large_sample.folder)
    assert_same_rows(log_df, models.log_rows(models.allocate_all(large_sample)))


def test_move_log_matches_reference_for_skewed_groups(spark, awkward):
    with force_large_data_paths(spark):
        log_df = jobs.allocation_move_log(spark, awkward.folder)
    assert_same_rows(log_df, models.log_rows(models.allocate_all(awkward)))


def test_bulk_picks_are_valid_in_sequence_and_exhaust_every_phase(
    spark, solved, tmp_path
):
    data, exact_results = solved
    inputs = InputTables(spark, data.folder)
    log = defaultdict(list)
    picks_df = allocate(inputs.persons, inputs.groups, AllocationMode.BULK).picks
    for course, _, phase, *pick in sorted(collect_rows(picks_df)):
        log[course, phase].append(tuple(pick))
    groups = data.groups()
    capacities = data.capacities()
    bulk_results = {}
    for course, preferences in data.lists().items():
        state = (
            models.assign_first_choices(preferences),
            preferences,
            groups[course],
            capacities[course],
        )
        for phase in models.PHASE_RANKS:
            for pick in log[course, phase]:
                assert pick in [
                    candidate[1:]
                    for candidate in models.find_candidate_picks(*state, phase)
                ]
                models.apply_pick(state[0], phase, pick[0], *pick[2:])
            assert not models.find_candidate_picks(*state, phase)
        assert not any(
            models.find_candidate_picks(*state, phase) for phase in models.PHASE_RANKS
        )
        bulk_results[course] = models.AllocationResult(state[0], [])
    assert models.placement_rows(bulk_results) != models.placement_rows(exact_results)
    jobs.allocate_courses_bulk(spark, data.folder, str(tmp_path))
    stored_df = Store(spark, str(tmp_path)).read("placements")
    assert_same_rows(stored_df, models.placement_rows(bulk_results))


def test_bulk_picks_are_independent_of_task_row_limit(spark, awkward):
    inputs = InputTables(spark, awkward.folder)
    single_task_df = allocate(inputs.persons, inputs.groups, AllocationMode.BULK).picks
    with force_distributed_solver(spark, above=20):
        distributed_df = allocate(
            inputs.persons, inputs.groups, AllocationMode.BULK
        ).picks
    assert_same_rows(distributed_df, collect_rows(single_task_df))


def test_bulk_lottery_is_independent_of_row_order(spark, awkward):
    inputs = InputTables(spark, awkward.folder)
    orderings = inputs.persons, inputs.persons.repartition(5).sortWithinPartitions(
        F.desc("person_id")
    )
    with force_distributed_solver(spark, above=100):
        original_picks_df, reordered_picks_df = (
            rebalance(
                inputs.placements,
                persons_df,
                inputs.groups,
                PHASES[:1],
                AllocationMode.BULK,
            ).picks
            for persons_df in orderings
        )
    assert_same_rows(original_picks_df, collect_rows(reordered_picks_df))


def compute_expected_rebalance(data, phases):
    groups = data.groups()
    capacities = data.capacities()
    preferences = data.lists()
    for course, rows in data.by_course("placements").items():
        initial_seats = {
            person: (group, rank, "stayed") for person, group, rank in rows
        }
        constraints = groups[course], capacities[course]
        result = models.allocate_course(
            preferences[course], *constraints, initial_seats, phases
        )
        yield from ((course, person, *seat) for person, seat in result.seats.items())


def test_rebalance_direct(spark, solved):
    data, _ = solved
    expected = [
        (*row[:-1], row[-1] != "stayed")
        for row in compute_expected_rebalance(data, [1, 3])
    ]
    assert_same_rows(jobs.rebalance_direct(spark, data.folder), expected)


def test_rebalance_chained(spark, solved):
    data, _ = solved
    assert_same_rows(
        jobs.rebalance_chained(spark, data.folder),
        compute_expected_rebalance(data, [1, 2]),
    )


@pytest.mark.parametrize(
    "phases", [PHASES[1:2], (*PHASES[:2], PHASES[3]), PHASES[::-1]]
)
def test_rejects_chain_phase_without_preceding_direct_phase(spark, empty, phases):
    inputs = InputTables(spark, empty.folder)
    with pytest.raises(ValueError, match="Phase"):
        rebalance(inputs.placements, inputs.persons, inputs.groups, phases)


def test_capacity_sweep(spark, awkward):
    groups = awkward.groups()
    capacities = awkward.capacities()
    preferences = awkward.lists()
    expected = []
    for extra in (0, 1, 2, 5):
        for course, (seats, _) in models.allocate_all(awkward, extra=extra).items():
            overflow = models.compute_overflow(
                seats, groups[course], capacities[course] + extra
            )
            satisfied_counts = models.count_satisfied_preferences(
                seats, preferences[course]
            )
            expected.append((course, extra, sum(overflow.values()), *satisfied_counts))
    assert_same_rows(capacity_sweep(spark, awkward.folder), expected)


def test_supports_arbitrary_columns_as_course_key(spark):
    key_cols = ["site", "year"]
    sites = [("north", 2025), ("south", 2025)]
    persons_df = spark.createDataFrame(
        [
            (*site, person, 1 + person // 3, 2, None)
            for site in sites
            for person in range(4)
        ],
        "site string, year int, person_id bigint, pref_1 bigint, pref_2 bigint, pref_3 bigint",
    )
    groups_df = spark.createDataFrame(
        [
            (*site, group, capacity)
            for site, capacity in zip(sites, (2, 3))
            for group in (1, 2)
        ],
        "site string, year int, group_id bigint, capacity int",
    )
    picks_df = allocate(
        rekey_as_courses(persons_df, key_cols), rekey_as_courses(groups_df, key_cols)
    ).picks
    assert_same_rows(
        picks_df.select("course_id.site", "mover_id", "dst"), [("north", 0, 2)]
    )


@pytest.mark.parametrize(
    "tables",
    [
        {"persons": [(1, 7, "a", 1, 2, 3), (1, 7, "b", 3, 2, 1)]},
        {"persons": [(1, None, "a", 1, 2, 3)]},
        {"course_groups": [(1, 7, "a"), (1, 7, "a")]},
    ],
)
@pytest.mark.parametrize("job", [jobs.allocate_courses, jobs.allocate_courses_bulk])
def test_rejects_duplicate_or_null_keys(spark, tmp_path, job, tables):
    with pytest.raises(KeyViolationError, match="of course 1"):
        job(spark, write_tables(tmp_path, **tables).folder)


def test_interrupted_allocation_resumes_from_last_completed_phase(
    spark, awkward, tmp_path, monkeypatch
):
    inputs = InputTables(spark, awkward.folder)
    store = Store(spark, str(tmp_path))
    store.write("of_another_job", spark.range(1))
    resumable.start_allocation(store, inputs.persons, inputs.groups)
    resumable.continue_allocation(store, until_phase=3)
    store.write("of_another_job", spark.range(2))
    start_paths = store.snapshot().paths("start")
    progress_paths = store.snapshot().paths("progress")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(resumable, "_progress", lambda *_: 1 / 0)
        resumable.continue_allocation(store)
    assert store.snapshot().paths("progress") == progress_paths
    assert (
        len(list((tmp_path / "picks").iterdir()))
        == len(store.snapshot().paths("picks")) + 1
    )

    progress_df = resumable.continue_allocation(Store(spark, str(tmp_path)))
    assert store.snapshot().paths("progress")[:4] == progress_paths
    assert store.snapshot().paths("start") == start_paths
    results = models.allocate_all(awkward)
    assert_same_rows(store.read("placements"), models.placement_rows(results))

    groups = awkward.groups()
    capacities = awkward.capacities()
    expected = []
    for course, preferences in awkward.lists().items():
        for phase in range(7):
            constraints = groups[course], capacities[course]
            seats, log = models.allocate_course(
                preferences, *constraints, phases=range(1, phase + 1)
            )
            overflow = models.compute_overflow(seats, *constraints)
            pick_count = sum(pick[0] == phase for pick in log)
            expected.append(
                (course, phase, pick_count, len(overflow), sum(overflow.values()))
            )
    assert_same_rows(progress_df, expected)
    assert_same_rows(
        jobs.resume_allocation(spark, awkward.folder, str(tmp_path)), expected
    )
    assert store.snapshot().paths("start") == start_paths


def test_allocation_restarts_when_input_changes(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for choices in [(1, None, None), (None, 1, None)]:
        data = write_tables(
            tmp_path / str(choices.index(1)), persons=[(1, 1, None, *choices)]
        )
        assert jobs.resume_allocation(spark, data.folder, output_dir).count() == 7
        assert_same_rows(
            Store(spark, output_dir).read("placements"), [(1, 1, choices[0], 1)]
        )
