"""Allocate persons or rebalance stored placements by running phases of moves and chains.

Capacity is a soft limit: nobody is dropped or placed outside their preferences, so overflow may
remain.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.allocation.bulk import bulk_picks, lottery_number
from rankseat.allocation.exact import exact_picks
from rankseat.allocation.phases import (
    PHASES,
    PICK_SCHEMA,
    Phase,
    apply_phase,
    validate_phase_order,
    explode_moves,
    get_latest_moves,
)
from rankseat.allocation.small_courses import (
    later_picks_in_task,
    lottery_picks_in_task,
    picks_in_task,
)
from rankseat.keys import COURSE_KEY, GROUP_KEY, PERSON_KEY
from rankseat.operators.integrity import require_unique_keys
from rankseat.operators.occupancy import (
    group_sizes,
    is_available,
    is_overfull,
    join_placements_to_persons,
    update_group_sizes,
    seed_placements,
)
from rankseat.operators.updates import apply_moves
from rankseat.plans.per_course import (
    RowCountBounds,
    build_course_schema,
    measure_courses,
    solve_per_course,
)
from rankseat.plans.rows import create_empty_df, union_all
from rankseat.plans.scratch import IterationCheckpoint, materialize
from rankseat.plans.skew import lookup_join, number_rows


class AllocationMode(StrEnum):
    """Strategy for choosing between candidates who compete for the same seat."""

    EXACT = "exact"
    """Match the result of making picks sequentially in ``MOVE_ORDER`` and ``CHAIN_ORDER``."""

    BULK = "bulk"
    """Use a deterministic lottery, which needs fewer iterations for very large courses."""


@dataclass(frozen=True)
class Allocation:
    """An initial state and its pick log, from which all results are derived."""

    start: DataFrame
    start_sizes: DataFrame
    picks: DataFrame

    def placements(self) -> DataFrame:
        """Return the initial rows with their final ``group_id`` and ``pref_rank``.

        ``role`` describes the person's latest move: ``'direct'``, ``'mover'``, ``'displaced'`` or
        ``'stayed'``.
        """
        return apply_moves(self.start, get_latest_moves(self.picks)).fillna(
            "stayed", "role"
        )

    def sizes(self) -> DataFrame:
        """Return each group's final (``members``) and initial (``start_members``) size."""
        return update_group_sizes(
            self.start_sizes.withColumn("start_members", F.col("members")), self.picks
        )


def allocate(
    persons: DataFrame,
    groups: DataFrame,
    mode: AllocationMode = AllocationMode.EXACT,
    *,
    check_keys: bool = True,
) -> Allocation:
    """Assign first choices, then run all six phases. ``groups`` must have a ``capacity`` column.

    Raises ``KeyViolationError`` on duplicate person or group keys. Callers that have already
    validated the keys can skip the check with ``check_keys=False``.
    """
    if check_keys:
        require_unique_keys(persons, groups)
    initial_placements = seed_placements(persons)
    sizes = materialize(
        group_sizes(initial_placements, groups.select(*GROUP_KEY, "capacity"))
    )
    return Allocation(
        initial_placements, sizes, find_picks(initial_placements, sizes, PHASES, mode)
    )


def rebalance(
    placements: DataFrame,
    persons: DataFrame,
    groups: DataFrame,
    phases: Sequence[Phase] = PHASES,
    mode: AllocationMode = AllocationMode.EXACT,
) -> Allocation:
    """Run ``phases`` on stored placements.

    Placements with no matching person occupy a seat but never move.
    """
    validate_phase_order(phases)
    sizes = materialize(group_sizes(placements, groups.select(*GROUP_KEY, "capacity")))
    placed = materialize(join_placements_to_persons(placements, persons))
    return Allocation(placements, sizes, find_picks(placed, sizes, phases, mode))


def find_picks(
    placed: DataFrame,
    sizes: DataFrame,
    phases: Sequence[Phase],
    mode: AllocationMode = AllocationMode.EXACT,
) -> DataFrame:
    """Run ``phases`` and return the materialized pick log.

    Direct moves at both ranks of a chain phase must be exhausted before that phase runs.
    """
    task_solver, phase_picks, sort_cols = {
        AllocationMode.EXACT: (picks_in_task, exact_picks, []),
        AllocationMode.BULK: (
            lottery_picks_in_task,
            bulk_picks,
            [lottery_number("person_id").alias("ticket")],
        ),
    }[AllocationMode(mode)]
    assigned = placed.dropna(subset="group_id")
    return solve_per_course(
        assigned.select(
            *COURSE_KEY, *sort_cols, "person_id", "group_id", "pref_2", "pref_3"
        ),
        _get_contested_group_sizes(sizes),
        PICK_SCHEMA,
        in_task=partial(task_solver, phases=phases),
        across_tasks=partial(
            _find_picks_distributed, phases=phases, phase_picks=phase_picks
        ),
        extent=measure_courses(placed, sizes),
        needs_groups=True,
    )


def find_remaining_picks(
    initial_placements: DataFrame,
    prior_picks: DataFrame,
    sizes: DataFrame,
    phases: Sequence[Phase],
    bounds: RowCountBounds,
) -> DataFrame:
    """Like ``find_picks``, but resume from ``initial_placements`` after ``prior_picks``.

    ``sizes`` must already reflect those picks. Their moves are sent to each course's task together
    with its person rows, so the persons are shuffled only once.
    """

    def solve_distributed(history: DataFrame, sizes: DataFrame) -> DataFrame:
        latest_group = F.max_by("group_id", "phase").alias("group_id")
        fallbacks = (F.max(name).alias(name) for name in ("pref_2", "pref_3"))
        placed = history.groupBy(*PERSON_KEY).agg(latest_group, *fallbacks)
        return _find_picks_distributed(placed, sizes, phases, exact_picks)

    assigned = initial_placements.dropna(subset="group_id").withColumn(
        "phase", F.lit(0)
    )
    history = union_all([assigned, explode_moves(prior_picks)])
    return solve_per_course(
        history.select(*PERSON_KEY, "phase", "group_id", "pref_2", "pref_3"),
        _get_contested_group_sizes(sizes),
        PICK_SCHEMA,
        in_task=partial(later_picks_in_task, phases=phases),
        across_tasks=solve_distributed,
        extent=bounds,
        needs_groups=True,
    )


def _find_picks_distributed(
    placed: DataFrame,
    sizes: DataFrame,
    phases: Sequence[Phase],
    phase_picks: Callable[[DataFrame, DataFrame, Phase], DataFrame],
) -> DataFrame:
    """Run the phases on all large courses together, skipping courses no longer contested."""
    spark = sizes.sparkSession
    placement_checkpoint = IterationCheckpoint(spark)
    size_checkpoint = IterationCheckpoint(spark)
    empty_picks = create_empty_df(
        spark, build_course_schema(sizes, f"{PICK_SCHEMA}, turn array<bigint>")
    )
    pick_log = [empty_picks]
    for phase in phases:
        sizes = size_checkpoint.save(sizes)
        contested_courses = materialize(_get_contested_courses(sizes))
        if contested_courses.isEmpty():
            break
        placed = placement_checkpoint.save(
            lookup_join(placed, contested_courses, COURSE_KEY, "left_semi")
        )
        picks = phase_picks(placed, sizes, phase).withColumn(
            "phase", F.lit(phase.number)
        )
        pick_log.append(
            materialize(union_all([empty_picks, picks]).select(*empty_picks.columns))
        )
        placed = apply_phase(placed, pick_log[-1])
        sizes = update_group_sizes(sizes, pick_log[-1])
    return number_rows(union_all(pick_log), COURSE_KEY, ["phase", "turn"], "step")


def _get_contested_group_sizes(sizes: DataFrame) -> DataFrame:
    contested_sizes = lookup_join(
        sizes, _get_contested_courses(sizes), COURSE_KEY, "left_semi"
    )
    return materialize(contested_sizes.select(*GROUP_KEY, "members", "capacity"))


def _get_contested_courses(sizes: DataFrame) -> DataFrame:
    """Return the courses that have both an overfull and an available group."""
    is_contested = F.bool_or(is_overfull()) & F.bool_or(is_available())
    return (
        sizes.groupBy(*COURSE_KEY)
        .agg(is_contested.alias("contested"))
        .filter("contested")
    )
