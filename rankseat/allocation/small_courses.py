"""In-memory allocation for a course, or an independent component of one, that fits in one task."""

import heapq
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from operator import itemgetter

from rankseat.allocation.phases import PHASES, Phase
from rankseat.functions.preferences import FALLBACK_RANKS

# mover_id, src, via, displaced_id, dst
Pick = tuple[int, int, int | None, int | None, int]
_source = itemgetter(1)
_destination = itemgetter(4)


def picks_in_task(
    placed: list[tuple], sizes: list[tuple], phases: Sequence[Phase]
) -> list[tuple]:
    """Run ``phases`` on one course and return its pick log.

    ``placed`` holds ``(person_id, group_id, pref_2, pref_3)`` sorted by person id, and ``sizes``
    holds ``(group_id, members, capacity)``.
    """
    return _build_pick_log(_Course(placed, sizes), phases)


def lottery_picks_in_task(
    placed: list[tuple], sizes: list[tuple], phases: Sequence[Phase]
) -> list[tuple]:
    """Like ``picks_in_task``, but using the multi-pass lottery algorithm of ``bulk``.

    Each row of ``placed`` is prefixed with the person's lottery ticket.
    """
    return _build_pick_log(_LotteryCourse([row[1:] for row in placed], sizes), phases)


def later_picks_in_task(
    history: list[tuple], sizes: list[tuple], phases: Sequence[Phase]
) -> list[tuple]:
    """Rebuild the current placements from ``history``, then run ``picks_in_task``.

    ``history`` holds sorted ``(person_id, phase, group_id, pref_2, pref_3)`` rows. Phase 0 is a
    person's initial placement and preferences; every other row is a subsequent move.
    """
    latest_group = {person: group for person, _, group, _, _ in history}
    placed = [
        (row[0], latest_group[row[0]], *row[3:]) for row in history if row[1] == 0
    ]
    return picks_in_task(placed, sizes, phases)


def sweep_in_task(
    persons: list[tuple], groups: list[tuple], extra_seats: Sequence[int]
) -> Iterator[tuple]:
    """Allocate one course for each capacity increase in ``extra_seats``.

    Yields the increase, the remaining excess and the number of persons placed at each rank.
    ``persons`` holds ``(person_id, pref_1, pref_2, pref_3)`` sorted by id, and ``groups`` holds
    ``(group_id, capacity)``.
    """
    members = Counter(first_choice for _, first_choice, _, _ in persons)
    placed = [person for person in persons if person[1] is not None]
    for extra in extra_seats if persons else ():
        course = _Course(
            placed, [(g, members[g], capacity + extra) for g, capacity in groups]
        )
        _build_pick_log(course, PHASES)
        excess = sum(
            course.size[group] - course.capacity[group] for group in course.overfull()
        )
        counts = (
            sum(course.group[row[0]] == row[rank] for row in placed)
            for rank in (1, 2, 3)
        )
        yield extra, excess, *counts


def moves_in_task(candidates: list[tuple], seats: list[tuple]) -> Iterator[tuple]:
    """Yield the picks of one direct phase, each with a course-wide sort key appended.

    ``candidates`` holds ``(person_id, src, dst, src_members, excess)`` sorted by id, and ``seats``
    holds ``(dst, dst_members, free_seats)``.
    """
    sizes = {
        (src, members, members - excess) for _, src, _, members, excess in candidates
    }
    sizes |= {(dst, members, members + free) for dst, members, free in seats}
    course = _Course([(*row[:3], None) for row in candidates], list(sizes))
    initial_sizes = dict(course.size)
    for pick in course.moves(PHASES[0]):
        src, dst = _source(pick), _destination(pick)
        yield *pick, [initial_sizes[src], src, course.size[dst], dst]


def chains_in_task(entrants: list[tuple], exits: list[tuple]) -> Iterator[tuple]:
    """Yield the picks of one chain phase, each with a course-wide sort key appended.

    ``entrants`` holds ``(mover_id, src, via, excess)`` and ``exits`` holds
    ``(displaced_id, via, dst, dst_members, free_seats)``, both sorted by id.
    """
    sizes = {(src, excess, 0) for _, src, _, excess in entrants}
    sizes |= {(dst, members, members + free) for _, _, dst, members, free in exits}
    course = _Course([(*row[:3], None) for row in entrants + exits], list(sizes))
    for pick in course.chains(PHASES[1]):
        yield *pick, [course.size[_destination(pick)], _destination(pick)]


def _build_pick_log(course: "_Course", phases: Sequence[Phase]) -> list[tuple]:
    picks = (
        (phase.number, *pick)
        for phase in phases
        if course.overfull() and course.available()
        for pick in (course.moves(phase) if phase.is_direct else course.chains(phase))
    )
    return [(step, *pick) for step, pick in enumerate(picks, start=1)]


class _Course:
    """Mutable course state: each person's current group and each listed group's size."""

    def __init__(self, placed: list[tuple], sizes: list[tuple]):
        self.group = {person: group for person, group, _, _ in placed}
        self.wanted = {rank: [row[rank] for row in placed] for rank in FALLBACK_RANKS}
        self.size = {group: members for group, members, _ in sizes}
        self.capacity = {group: capacity for group, _, capacity in sizes}

    def overfull(self) -> set[int]:
        return {group for group in self.size if self._room(group) < 0}

    def available(self) -> set[int]:
        return {
            group for group, size in self.size.items() if size and self._room(group) > 0
        }

    def moves(self, phase: Phase) -> Iterator[Pick]:
        """Apply and yield direct moves, starting with the least overfull source group.

        A source that loses a member stays the least overfull, so each is processed in one pass.
        """
        candidates = defaultdict(lambda: defaultdict(list))
        overfull = self.overfull()
        available = self.available()
        for person, src, dst in self._wishes(phase.mover_rank):
            if src in overfull and dst in available:
                candidates[src][dst].append(person)
        for src in sorted(candidates, key=lambda group: (self.size[group], group)):
            seats = (self._seats(dst, queue) for dst, queue in candidates[src].items())
            for _, dst, person in islice(heapq.merge(*seats), -self._room(src)):
                self._move(person, dst)
                yield person, src, None, None, dst

    def chains(self, phase: Phase) -> Iterator[Pick]:
        """Apply and yield chained moves, filling the smallest destination group first.

        The destination's next candidate is displaced by the next entrant to their current group.
        """
        entrants = defaultdict(deque)
        exits = defaultdict(deque)
        overfull = self.overfull()
        available = self.available()
        for person, src, via in self._wishes(phase.mover_rank):
            if src in overfull and via is not None and via not in overfull:
                entrants[via].append(person)
        for person, via, dst in self._wishes(phase.displaced_rank):
            if via in entrants and dst in available:
                exits[dst].append(person)

        dst_heap = sorted((self.size[dst], dst) for dst in exits)
        while dst_heap:
            _, dst = heapq.heappop(dst_heap)
            displaced = exits[dst].popleft()
            via = self.group[displaced]
            queue = entrants[via]
            while queue and self._room(self.group[queue[0]]) >= 0:
                queue.popleft()
            if queue:
                mover = queue.popleft()
                yield mover, self.group[mover], via, displaced, dst
                self._move(mover, via)
                self._move(displaced, dst)
            if exits[dst] and self._room(dst) > 0:
                heapq.heappush(dst_heap, (self.size[dst], dst))

    def _wishes(self, rank: int) -> Iterable[tuple[int, int | None, int | None]]:
        return zip(self.group, self.group.values(), self.wanted[rank])

    def _seats(self, dst: int, queue: list[int]) -> list[tuple[int, int, int]]:
        seat_indices = range(self.size[dst], self.capacity[dst])
        return [
            (seat_index, dst, person) for seat_index, person in zip(seat_indices, queue)
        ]

    def _room(self, group: int) -> int:
        return self.capacity[group] - self.size[group]

    def _move(self, person: int, dst: int) -> None:
        for group, delta in ((self.group[person], -1), (dst, 1)):
            if group in self.size:
                self.size[group] += delta
        self.group[person] = dst


class _LotteryCourse(_Course):
    """Course state with persons stored in lottery order."""

    def moves(self, phase: Phase) -> Iterator[Pick]:
        picks, pending = [], self._wishes(phase.mover_rank)
        while pending := self._still_open(pending, self.overfull(), self.available()):
            picks += self._grant(
                [(person, src, None, None, dst) for person, src, dst in pending]
            )
        return iter(sorted(picks))

    def chains(self, phase: Phase) -> Iterator[Pick]:
        """Apply chained moves in passes, pairing each group's n-th entrant with its n-th exit."""
        via_groups = set(self.group.values()) - self.overfull() - {None}
        entrants, exits = self._wishes(phase.mover_rank), self._wishes(
            phase.displaced_rank
        )
        picks = []
        while True:
            entrants = self._still_open(entrants, self.overfull(), via_groups)
            exits = self._still_open(exits, via_groups, self.available())
            queues = defaultdict(deque)
            for person, via, dst in exits:
                queues[via].append((person, dst))
            pairs = [
                (*row, *queues[row[2]].popleft()) for row in entrants if queues[row[2]]
            ]
            if not pairs:
                return iter(sorted(picks))
            picks += self._grant(pairs)

    def _still_open(
        self, candidates: Iterable[tuple], sources: set, targets: set
    ) -> list[tuple]:
        return [
            (person, src, dst)
            for person, src, dst in candidates
            if src in sources and dst in targets and self.group[person] == src
        ]

    def _grant(self, picks: list[Pick]) -> list[Pick]:
        """Apply and return the picks within the destination's free seats and the source's excess."""
        for get_group in (_destination, _source):
            counts, accepted = Counter(), []
            for pick in picks:
                counts[get_group(pick)] += 1
                if counts[get_group(pick)] <= abs(self._room(get_group(pick))):
                    accepted.append(pick)
            picks = accepted
        for mover, _, via, displaced, dst in picks:
            self._move(mover, dst if via is None else via)
            if via is not None:
                self._move(displaced, dst)
        return picks
