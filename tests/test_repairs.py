"""Test enrolment closing, waitlists, clash resolution and bottlenecks against Python reference logic."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from rankseat.jobs.enrolment import close_enrolment
from rankseat.jobs.maintenance import promote_waitlists, resolve_timetable_clashes
from rankseat.jobs.planning import seat_bottlenecks
from rankseat.jobs.reports import write_course_reports
from rankseat.sources.store import Store
from tests.support import models
from tests.support.checks import (
    assert_same_rows,
    collect_rows,
    force_distributed_solver,
)
from tests.support.data import write_tables


def test_close_enrolment_matches_reference(spark, awkward, tmp_path):
    deadlines = {row[0]: row[6] for row in awkward.rows("courses")}
    persons = {row[:2]: (None, *row[2:]) for row in awkward.rows("persons")}
    for (
        event_id,
        *key,
        withdrawn,
        name,
        pref_1,
        pref_2,
        pref_3,
        event_time,
        _,
    ) in models.sort_by_event_time(awkward.rows("signup_events")):
        if event_time <= (deadlines.get(key[0]) or event_time):
            persons[*key] = (
                None if withdrawn else (event_id, name, pref_1, pref_2, pref_3)
            )
    groups = {row[:2]: row for row in awkward.rows("course_groups")}
    for course, person, group, *_ in awkward.rows("removals"):
        persons[course, person] = None
        groups.pop((course, group), None)
    remaining_data = write_tables(
        tmp_path / "left",
        persons=[(*key, *values[1:]) for key, values in persons.items() if values],
        course_groups=list(groups.values()),
        courses=awkward.rows("courses"),
    )
    seats = {
        row[:2]: (*row[2:], None)
        for row in models.placement_rows(models.allocate_all(remaining_data))
    }
    orders = sorted(
        awkward.rows("move_orders"), key=lambda order: (order[-1], order[0])
    )
    seats |= {
        (c, p): (g, rank, move_id)
        for move_id, c, p, g, rank, _ in orders
        if (c, p) in seats
    }
    group_sizes = Counter((key[0], seat[0]) for key, seat in seats.items())
    capacities = remaining_data.capacities()

    def get_status(course, group):
        is_overfull = group_sizes[course, group] > capacities[course]
        return (
            "no_seat"
            if (course, group) not in groups
            else ["seated", "overfull"][is_overfull]
        )

    expected = [
        (c, p, group, rank, persons[c, p][0], move_id, get_status(c, group))
        for (c, p), (group, rank, move_id) in seats.items()
    ]
    assert_same_rows(
        close_enrolment(spark, awkward.folder, remaining_data.folder), expected
    )
    store = Store(spark, remaining_data.folder)
    assert store.snapshot().version == 0 and store.snapshot().paths("reports")
    for table in ("persons", "course_groups"):
        assert_same_rows(store.read(table), remaining_data.rows(table))
    assert_same_rows(
        store.read("report_lines"),
        collect_rows(write_course_reports(spark, remaining_data.folder)),
    )


def simulate_promotions(data):
    groups = data.groups()
    capacities = data.capacities()
    placements = data.by_course("placements")
    for course, pref_lists in data.lists().items():
        initial_seats = {person: group for person, group, _ in placements[course]}
        seats, offers = dict(initial_seats), True

        def get_rank(person, group, pref_lists=pref_lists):
            return (
                [*pref_lists[person], group].index(group) + 1
                if group is not None
                else 4
            )

        while offers:
            offers, group_sizes = defaultdict(list), Counter(seats.values())
            for group in groups[course]:
                candidates = sorted(
                    (get_rank(p, group), -get_rank(p, seats.get(p)), p)
                    for p in pref_lists
                )
                waitlist = [
                    (rank, person)
                    for rank, neg_current_rank, person in candidates
                    if rank < -neg_current_rank
                ]
                for rank, person in waitlist[
                    : max(capacities[course] - group_sizes[group], 0)
                ]:
                    offers[person].append((rank, group))
            seats |= {
                person: min(person_offers)[1]
                for person, person_offers in offers.items()
            }
        for person, new_group in seats.items() - initial_seats.items():
            old_group = initial_seats.get(person)
            yield course, person, old_group, get_rank(
                person, old_group
            ), new_group, get_rank(person, new_group)


@pytest.mark.parametrize("task_rows", [10_000, 20])
def test_promote_waitlists_matches_reference_and_is_idempotent(
    spark, awkward, tmp_path, task_rows
):
    expected = list(simulate_promotions(awkward))
    with force_distributed_solver(spark, above=task_rows):
        assert_same_rows(
            promote_waitlists(spark, awkward.folder, str(tmp_path)), expected
        )
    assert promote_waitlists(spark, awkward.folder, str(tmp_path)).isEmpty()
    expected_placements = {row[:2]: row for row in awkward.rows("placements")}
    expected_placements |= {row[:2]: row[:2] + row[4:] for row in expected}
    assert_same_rows(
        Store(spark, str(tmp_path)).read("placements"), expected_placements.values()
    )


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_only_unresolvable_timetable_clashes_remain(spark, request, tmp_path, name):
    data = request.getfixturevalue(name)
    terms = {row[0]: row[3] for row in data.rows("courses")}
    time_slots = {}
    for course, group, group_name in data.rows("course_groups"):
        slot = (group_name or "").partition(",")[0].strip().encode().lower()
        if slot and terms.get(course) is not None:
            time_slots[course, group] = terms[course], slot

    def count_bookings(seats):
        return Counter(
            (p, time_slots[c, g])
            for (c, p), (g, _) in seats.items()
            if (c, g) in time_slots
        )

    def find_clashes(seats):
        bookings = count_bookings(seats)
        return {
            (c, p)
            for (c, p), (g, _) in seats.items()
            if bookings[p, time_slots.get((c, g))] > 1
        }

    result_df = resolve_timetable_clashes(spark, data.folder, str(tmp_path))
    before = {row[:2]: row[2:] for row in data.rows("placements")}
    after = {
        row[:2]: row[2:]
        for row in collect_rows(Store(spark, str(tmp_path)).read("placements"))
    }
    moved = {key for key in before if before[key] != after[key]}
    unresolved = find_clashes(after)
    bookings = count_bookings(after)
    statuses = dict.fromkeys(unresolved, "clashing") | dict.fromkeys(moved, "moved")
    expected = [
        (*k, before[k][0], after[k][0], statuses.get(k, "kept"))
        for k in find_clashes(before)
    ]
    assert_same_rows(result_df, expected)
    assert (
        moved
        and moved <= find_clashes(before) - unresolved
        and bookings.keys() >= count_bookings(before).keys()
    )

    pref_lists = data.lists()
    groups = data.groups()
    capacities = data.capacities()
    sizes_before, sizes_after = (
        Counter((c, s[c, p][0]) for c, p in s) for s in (before, after)
    )
    for course, person in moved:
        group, rank = after[course, person]
        assert (
            pref_lists[course][person].index(group) + 1 == rank
            and group in groups[course]
        )
        assert (
            sizes_before[course, group]
            and sizes_after[course, group] <= capacities[course]
        )
    for course, person in unresolved:
        for group in groups[course] & set(pref_lists[course].get(person, ())):
            is_available = 0 < sizes_after[course, group] < capacities[course]
            assert not is_available or bookings[person, time_slots.get((course, group))]


def find_bottlenecks_brute_force(option_sets, groups, capacity):
    def count_confined_persons(subset):
        return sum(options <= subset for options in option_sets)

    def compute_shortage(subset):
        return count_confined_persons(subset) - capacity * len(subset)

    subsets = (
        set(subset)
        for n in range(len(groups) + 1)
        for subset in combinations(groups, n)
    )
    bottleneck_groups = max(subsets, key=compute_shortage)
    components = {group: {group} for group in bottleneck_groups}
    for options in filter(bottleneck_groups.issuperset, option_sets):
        merged = set().union(*map(components.get, options))
        components |= dict.fromkeys(merged, merged)
    return {
        (g, min(comp), len(comp), count_confined_persons(comp), compute_shortage(comp))
        for g, comp in components.items()
    }


def test_seat_bottlenecks_match_reference(spark, awkward):
    bottlenecks = collect_rows(seat_bottlenecks(spark, awkward.folder))
    assert len({row[0] for row in bottlenecks}) > 5
    for course, pref_lists in awkward.lists().items():
        groups, capacity = awkward.groups()[course], awkward.capacities()[course]
        option_sets = [
            options for prefs in pref_lists.values() if (options := groups & set(prefs))
        ]
        rows = {row[1:] for row in bottlenecks if row[0] == course}
        unseated_count = (
            len(option_sets)
            - models.compute_optimal_totals(pref_lists, groups, capacity)[0]
        )
        assert sum({row[1]: row[4] for row in rows}.values()) == unseated_count
        assert len(groups) > 12 or rows == find_bottlenecks_brute_force(
            option_sets, groups, capacity
        )
