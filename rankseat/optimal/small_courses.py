"""In-memory optimal seating for a course that fits in a single task.

Each preference list is a ``(pref_1, pref_2, pref_3, persons)`` tuple.
"""

from collections.abc import Sequence
from itertools import permutations

import numpy as np

from rankseat.functions.preferences import RANKS
from rankseat.optimal.costs import BLOCKED_DISTANCE, MOVE_COST, RANK_COST, UNSEATED_COST

# Each list has one slot per choice, plus a final unseated slot with no outgoing moves.
_SLOTS = len(RANKS) + 1
_FROM_SLOT, _TO_SLOT = np.array(
    [m for m in permutations(range(_SLOTS), 2) if m[0] < len(RANKS)]
).T


def seats_in_task(lists: list[tuple], groups: list[tuple]) -> list[tuple]:
    """Return each preference list followed by its optimal seat count at each rank."""
    if not lists:
        return []
    capacities = dict(groups)
    seating = _Seating(lists, list(capacities), RANK_COST)
    seating.fit(np.fromiter(capacities.values(), np.int64))
    seat_counts = seating.held.reshape(-1, _SLOTS)[:, :-1].tolist()
    return [(*entry, *counts) for entry, counts in zip(lists, seat_counts)]


def minimum_capacity_in_task(lists: list[tuple], groups: list[tuple]) -> list[tuple]:
    """Find the minimum group capacity that seats all placeable persons.

    Each iteration raises the capacity by the number of unseated persons per blocked group, rounded up.
    """
    if not lists:
        return []
    seating = _Seating(lists, [group_id for (group_id,) in groups], rank_cost=0)
    num_placeable = seating.seated()
    capacity = 0
    num_unseated = num_placeable
    num_blocked = len(groups)
    while num_unseated:
        capacity += -(-num_unseated // num_blocked)
        capacities = np.full(len(groups), capacity)
        seating.fit(capacities)
        num_unseated = num_placeable - seating.seated()
        num_blocked = np.count_nonzero(seating.distances(capacities) > BLOCKED_DISTANCE)
    return [(num_placeable, int(capacity))]


class _Seating:
    """Flow network of person counts per slot (``held``) and the moves between each list's slots.

    Groups are indexed from 0. One extra index, ``nowhere``, is the sink for unseated persons.
    """

    def __init__(self, lists: list[tuple], group_ids: Sequence[int], rank_cost: int):
        self.nowhere = len(group_ids)
        group_index = {group_id: i for i, group_id in enumerate(group_ids)}
        slot_groups = np.full((len(lists), _SLOTS), self.nowhere)
        for slot in range(len(RANKS)):
            choices = np.array(
                [group_index.get(entry[slot], self.nowhere) for entry in lists]
            )
            is_new = (slot_groups != choices[:, None]).all(axis=1)
            slot_groups[is_new, slot] = choices[is_new]
        usable = slot_groups < self.nowhere
        usable[:, -1] = True
        self.group = slot_groups.ravel()
        best_slot = np.arange(len(lists)) * _SLOTS + usable.argmax(axis=1)
        self.start = np.zeros(slot_groups.size, np.int64)
        self.start[best_slot] = [entry[-1] for entry in lists]
        self.held = self.start

        row, move = np.nonzero(usable[:, _FROM_SLOT] & usable[:, _TO_SLOT])
        src = slot_groups[row, _FROM_SLOT[move]]
        dst = slot_groups[row, _TO_SLOT[move]]
        push_order = np.lexsort((row, dst, dst < self.nowhere, src))
        row, move = row[push_order], move[push_order]
        self.tail = row * _SLOTS + _FROM_SLOT[move]
        self.head = row * _SLOTS + _TO_SLOT[move]
        self.src, self.dst = self.group[self.tail], self.group[self.head]
        slot_cost = np.append(np.arange(len(RANKS)) * rank_cost, UNSEATED_COST)
        self.cost = (slot_cost[_TO_SLOT] - slot_cost[_FROM_SLOT] + MOVE_COST)[move]

    def fit(self, capacities: np.ndarray) -> None:
        """Recompute the seating from the initial assignment, subject to ``capacities``."""
        self.held = self.start.copy()
        while (self._excess(capacities) > 0).any():
            distance = self.distances(capacities)
            admissible_moves = np.flatnonzero(
                distance[self.src] == self.cost + distance[self.dst]
            )
            tail = self.tail[admissible_moves]
            head = self.head[admissible_moves]
            best_head = np.full(len(self.held), len(self.held))
            np.minimum.at(best_head, tail, head)
            self._push(admissible_moves[head == best_head[tail]], capacities)

    def seated(self) -> int:
        return int(self.held[self.group < self.nowhere].sum())

    def distances(self, capacities: np.ndarray) -> np.ndarray:
        is_feasible = self.held[self.tail] > 0
        src = self.src[is_feasible]
        dst = self.dst[is_feasible]
        cost = self.cost[is_feasible]
        improved = self._excess(capacities) < 0
        distance = np.where(improved, 0, 2 * UNSEATED_COST)
        while improved.any():
            moves = np.flatnonzero(improved[dst])
            previous = distance.copy()
            np.minimum.at(distance, src[moves], cost[moves] + previous[dst[moves]])
            improved = distance < previous
        return distance

    def _push(self, moves: np.ndarray, capacities: np.ndarray) -> None:
        tail = self.tail[moves]
        head = self.head[moves]
        src = self.src[moves]
        src_start_index = np.searchsorted(src, src)
        while True:
            available = self.held[tail]
            offsets = np.cumsum(available) - available
            offsets -= offsets[src_start_index]
            outflow = np.clip(self._excess(capacities)[src] - offsets, 0, available)
            if not outflow.any():
                return
            self.held[tail] -= outflow
            np.add.at(self.held, head, outflow)

    def _excess(self, capacities: np.ndarray) -> np.ndarray:
        """Return members minus capacity per group. The unseated sink always has spare capacity."""
        members = np.bincount(self.group, self.held, self.nowhere + 1).astype(np.int64)
        return np.append(members[:-1] - capacities, -1)
