"""Sequential reference implementations of the rules, written for clarity rather than speed."""

from collections import Counter, defaultdict
from itertools import product
from typing import NamedTuple

import numpy as np

from tests.support.data import DataSet

PHASE_RANKS = {1: (2, None), 2: (2, 2), 3: (3, None), 4: (2, 3), 5: (3, 2), 6: (3, 3)}


class AllocationResult(NamedTuple):
    seats: dict[int, tuple]
    """``(group_id, pref_rank, role)``, keyed by person ID."""

    log: list[tuple]
    """``(phase, mover_id, src, via, displaced_id, dst)`` for each pick, in the order applied."""


def find_candidate_picks(
    seats: dict, preferences: dict, groups: set, capacity: int, phase: int
) -> list[tuple]:
    """Return all currently valid picks as ``(priority, mover, src, via, displaced, dst)``."""
    mover_rank, displaced_rank = PHASE_RANKS[phase]
    group_sizes = Counter(seat[0] for seat in seats.values() if seat[0] in groups)
    members = defaultdict(list)
    for person in seats.keys() & preferences.keys():
        members[seats[person][0]].append(person)
    members.pop(None, None)

    picks = []
    for src in (group for group in group_sizes if group_sizes[group] > capacity):
        for mover in members[src]:
            target = preferences[mover][mover_rank - 1]
            if displaced_rank is None:
                if 0 < group_sizes[target] < capacity:
                    priority = (
                        group_sizes[src],
                        src,
                        group_sizes[target],
                        target,
                        mover,
                    )
                    picks.append((priority, mover, src, None, None, target))
            elif group_sizes[target] <= capacity:
                for displaced in members[target]:
                    dst = preferences[displaced][displaced_rank - 1]
                    if 0 < group_sizes[dst] < capacity:
                        priority = (group_sizes[dst], dst, displaced, mover)
                        picks.append((priority, mover, src, target, displaced, dst))
    return picks


def apply_pick(
    seats: dict, phase: int, mover: int, via: int, displaced: int, dst: int
) -> None:
    mover_rank, displaced_rank = PHASE_RANKS[phase]
    if displaced is None:
        seats[mover] = (dst, mover_rank, "direct")
    else:
        seats[mover] = (via, mover_rank, "mover")
        seats[displaced] = (dst, displaced_rank, "displaced")


def assign_first_choices(preferences: dict) -> dict[int, tuple]:
    return {
        person: (choices[0], 1, "stayed") for person, choices in preferences.items()
    }


def allocate_course(
    preferences, groups, capacity, seats=None, phases=tuple(PHASE_RANKS)
) -> AllocationResult:
    seats = assign_first_choices(preferences) if seats is None else dict(seats)
    log = []
    for phase in phases:
        while picks := find_candidate_picks(
            seats, preferences, groups, capacity, phase
        ):
            _, mover, src, via, displaced, dst = min(picks)
            apply_pick(seats, phase, mover, via, displaced, dst)
            log.append((phase, mover, src, via, displaced, dst))
    return AllocationResult(seats, log)


def allocate_all(
    data: DataSet, preferences: dict | None = None, extra: int = 0
) -> dict[int, AllocationResult]:
    groups = data.groups()
    capacities = data.capacities()
    return {
        course: allocate_course(
            course_preferences, groups[course], capacities[course] + extra
        )
        for course, course_preferences in (
            data.lists() if preferences is None else preferences
        ).items()
    }


def placement_rows(results: dict[int, AllocationResult]) -> list[tuple]:
    return [
        (c, p, *seat[:2])
        for c, (seats, _) in results.items()
        for p, seat in seats.items()
    ]


def log_rows(results: dict[int, AllocationResult]) -> list[tuple]:
    return [
        (c, n, *pick)
        for c, r in results.items()
        for n, pick in enumerate(r.log, start=1)
    ]


def compute_overflow(seats: dict, groups: set, capacity: int) -> dict[int, int]:
    """Return the number of members over capacity for each overfull group."""
    group_sizes = Counter(seat[0] for seat in seats.values())
    return {g: group_sizes[g] - capacity for g in groups if group_sizes[g] > capacity}


def count_satisfied_preferences(seats: dict, preferences: dict) -> list[int]:
    """Count the persons assigned to their first, second and third choice."""
    assignments = [
        (seats[person][0], choices) for person, choices in preferences.items()
    ]
    return [
        sum(g is not None and g == choices[n] for g, choices in assignments)
        for n in range(3)
    ]


def compute_optimal_totals(
    preferences: dict, groups: set, capacity: int
) -> tuple[int, int]:
    """Return the maximum seated count and its minimum rank sum, using shortest augmenting paths."""
    ranks = {
        p: {g: choices.index(g) + 1 for g in choices if g in groups}
        for p, choices in preferences.items()
    }
    assignments = {}
    while True:
        cost, incoming_person, improved = {None: 0}, {}, True
        while improved:
            improved = False
            for person, options in ranks.items():
                current_group = assignments.get(person)
                for group, rank in options.items() if current_group in cost else ():
                    new_cost = (
                        cost[current_group] + rank - options.get(current_group, 0)
                    )
                    if new_cost < cost.get(group, new_cost + 1):
                        cost[group], incoming_person[group], improved = (
                            new_cost,
                            person,
                            True,
                        )
        group_sizes = Counter(assignments.values())
        available_groups = [
            group for group in incoming_person if group_sizes[group] < capacity
        ]
        if not available_groups:
            return len(assignments), sum(
                ranks[person][group] for person, group in assignments.items()
            )
        group = min(available_groups, key=cost.get)
        while group is not None:
            person = incoming_person[group]
            assignments[person], group = group, assignments.get(person)


def brute_force_totals(
    preferences: dict, groups: set, capacity: int
) -> tuple[int, int]:
    options = (
        [
            (None, 0),
            *(
                (group, choices.index(group) + 1)
                for group in groups
                if group in choices
            ),
        ]
        for choices in preferences.values()
    )
    totals = []
    for assignments in product(*options):
        group_sizes = Counter(group for group, rank in assignments if rank)
        if max(group_sizes.values(), default=0) <= capacity:
            totals.append((group_sizes.total(), sum(rank for _, rank in assignments)))
    return max(totals, key=lambda total: (total[0], -total[1]))


def fit_reference_appeals(rankings: Counter, groups: set) -> dict[int, float]:
    """Compute the maximum a posteriori (MAP) appeal of each group using Newton's method."""
    ids = sorted(groups)
    choice_sets = [np.ones(len(ids))]
    weights = [0]
    choice_counts = np.zeros(len(ids))
    for ranking, person_count in rankings.items():
        for position, group in enumerate(ranking):
            choice_sets.append([other not in ranking[:position] for other in ids])
            weights.append(person_count)
            choice_counts[ids.index(group)] += person_count
    appeal = np.ones(len(ids))
    for _ in range(200 if ids else 0):
        probs = np.array(choice_sets) * appeal
        probs /= probs.sum(axis=1, keepdims=True)
        expected = weights @ probs + appeal
        step = np.linalg.solve(
            np.diag(expected) - probs.T * weights @ probs, choice_counts + 1 - expected
        )
        appeal *= np.exp(step / max(1, abs(step).max()))
        if abs(step).max() < 1e-7:
            break
    return dict(zip(ids, appeal))


def sort_by_arrival_time(events: list[tuple]) -> list[tuple]:
    return sorted(events, key=lambda event: (event[-1], event[0]))


def sort_by_event_time(events: list[tuple]) -> list[tuple]:
    return sorted(events, key=lambda event: (event[-2], event[0]))


def get_latest_preferences(events: list[tuple]) -> dict[int, dict[int, tuple]]:
    """Return preferences by course and person for those whose latest event is a submission."""
    preferences = defaultdict(dict)
    for _, course, person, withdrawn, _, *choices, _, _ in sort_by_event_time(events):
        preferences[course][person] = tuple(choices)
        if withdrawn:
            del preferences[course][person]
    return preferences


def alert_rows(data: DataSet) -> list[tuple]:
    groups = data.groups()
    capacities = data.capacities()
    latest_event = {}
    first_choices = {}
    demand = Counter()
    alert_counts = Counter()
    alerts = []
    for event in sort_by_arrival_time(data.rows("signup_events")):
        (
            event_id,
            course,
            person,
            withdrawn,
            _,
            first_choice,
            _,
            _,
            sent_at,
            received_at,
        ) = event
        if latest_event.get((course, person), (sent_at, event_id)) > (
            sent_at,
            event_id,
        ):
            continue
        old = first_choices.get((course, person))
        new = None if withdrawn else first_choice
        latest_event[course, person], first_choices[course, person] = (
            sent_at,
            event_id,
        ), new
        demand[course, old] -= 1
        demand[course, new] += 1
        if (
            old != new
            and new in groups[course]
            and demand[course, new] == capacities[course] + 1
        ):
            alert_counts[course, new] += 1
            alerts.append(
                (event_id, course, new, received_at, alert_counts[course, new])
            )
    return alerts


def first_come_rows(data: DataSet) -> list[tuple]:
    groups = data.groups()
    capacities = data.capacities()
    latest_event = {}
    seats = {}
    group_sizes = Counter()
    for event in sort_by_arrival_time(list(set(data.rows("signup_events")))):
        event_id, course, person, withdrawn, _, *choices, sent_at, _ = event
        if latest_event.get((course, person), (sent_at, event_id)) > (
            sent_at,
            event_id,
        ):
            continue
        latest_event[course, person] = (sent_at, event_id)
        if (course, person) in seats:
            group_sizes[course, seats[course, person][1]] -= 1
        seats[course, person] = ("withdrawn" if withdrawn else "no_seat", None, None)
        for rank, group in enumerate([] if withdrawn else choices, start=1):
            if (
                group in groups[course]
                and group_sizes[course, group] < capacities[course]
            ):
                seats[course, person] = ("seated", group, rank)
                group_sizes[course, group] += 1
                break
    return [(*key, *seat) for key, seat in seats.items()]


def build_report(
    group_names: dict,
    result: AllocationResult,
    preferences: dict,
    capacity: int,
    show_rank: bool,
) -> list[str]:
    lines, seats = [], result.seats
    for group in sorted(group_names):
        members = sorted(person for person in seats if seats[person][0] == group)
        lines.append(f"== ({group}) {group_names[group].strip()} ==")
        lines += [f"{p} ({seats[p][1]})" if show_rank else str(p) for p in members] + [
            ""
        ]
    if overflow := compute_overflow(seats, set(group_names), capacity):
        lines.append("== Overfull groups ==")
        lines += map(str, sorted(overflow, key=lambda group: (-overflow[group], group)))
    lines.append(f"group member maximum: {capacity}")
    return [
        *lines,
        "preferences sastisfied: "
        + "/".join(map(str, count_satisfied_preferences(seats, preferences))),
    ]
