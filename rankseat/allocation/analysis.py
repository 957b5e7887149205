"""Diagnostics and what-if analyses that require running an allocation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.allocation.engine import Allocation, allocate
from rankseat.allocation.small_courses import sweep_in_task
from rankseat.functions.preferences import (
    PREFERENCE_COLUMNS,
    explode_fallbacks,
    count_preferences_met,
)
from rankseat.keys import COURSE_KEY, GROUP_KEY, PERSON_KEY, SRC_KEY
from rankseat.operators.candidates import get_source_groups
from rankseat.operators.courses import rekey_as_courses
from rankseat.operators.integrity import require_unique_keys
from rankseat.operators.occupancy import excess, rank_overfull_groups
from rankseat.plans.per_course import solve_per_course
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import lookup_join

EXTRA_SEATS = (0, 1, 2, 5)


def get_unresolved_groups(allocation: Allocation) -> DataFrame:
    """Return the groups still overfull after allocation, ranked per course, largest first."""
    first_choices = F.col("start_members").alias("first_choices")
    return rank_overfull_groups(allocation.sizes()).select(
        *GROUP_KEY, first_choices, "members", "excess", "position"
    )


def find_groups_to_open(allocation: Allocation) -> DataFrame:
    """Return the empty groups that members of still-overfull groups list as a fallback.

    The phases never fill an empty group. ``willing`` counts those members, and ``relief`` is the
    overflow that direct moves would remove if the group opened. Groups are evaluated independently.
    """
    sizes = materialize(allocation.sizes())
    placed = allocation.placements().withColumnRenamed("group_id", "src")
    demand = (
        lookup_join(placed, get_source_groups(sizes), SRC_KEY, "inner")
        .withColumn("group_id", explode_fallbacks())
        .groupBy(*GROUP_KEY, "src", "excess")
        .count()
        .groupBy(*GROUP_KEY)
        .agg(
            F.sum("count").alias("willing"),
            F.sum(F.least("count", "excess")).alias("leaving"),
        )
    )
    return (
        sizes.filter(F.col("members") == 0)
        .join(demand, GROUP_KEY)
        .select(*GROUP_KEY, "willing", F.least("leaving", "capacity").alias("relief"))
    )


def diff_placements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the persons ``'added'``, ``'dropped'`` or ``'moved'`` between ``old`` and ``new``."""
    before = old.select(*PERSON_KEY, F.struct("group_id").alias("old"))
    after = new.select(*PERSON_KEY, F.struct("group_id").alias("new"))
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "dropped")
        .when(F.col("old") != F.col("new"), "moved")
    )
    return (
        before.join(after, PERSON_KEY, "full")
        .select(
            *PERSON_KEY,
            change_type.alias("change"),
            F.col("old.group_id").alias("old_group"),
            F.col("new.group_id").alias("new_group"),
        )
        .dropna(subset="change")
    )


def run_capacity_sweep(
    persons: DataFrame, groups: DataFrame, extra_seats: Sequence[int] = EXTRA_SEATS
) -> DataFrame:
    """Compute remaining overflow and preferences met with ``extra_seats`` added to every group.

    A course that fits in one task is shuffled once and reallocated there for each scenario.
    """
    require_unique_keys(persons, groups)
    scenarios = sorted(set(extra_seats))
    return solve_per_course(
        persons.select(*PERSON_KEY, *PREFERENCE_COLUMNS),
        groups.select(*GROUP_KEY, "capacity"),
        "extra_seats int, excess bigint, first_met bigint, second_met bigint, third_met bigint",
        in_task=partial(sweep_in_task, extra_seats=scenarios),
        across_tasks=partial(_sweep_distributed, extra_seats=scenarios),
    )


def _sweep_distributed(
    persons: DataFrame, groups: DataFrame, extra_seats: list[int]
) -> DataFrame:
    """Run one allocation that treats each (course, extra seats) pair as a separate course."""

    def explode_scenarios(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("extra_seats", F.explode(F.lit(extra_seats)))
        return rekey_as_courses(exploded, by=["course_id", "extra_seats"])

    increased_capacity = F.col("capacity").cast("bigint") + F.col("extra_seats")
    scenario_groups = explode_scenarios(groups).withColumn(
        "capacity", increased_capacity
    )
    allocation = allocate(explode_scenarios(persons), scenario_groups, check_keys=False)
    overflow = (
        allocation.sizes().groupBy(*COURSE_KEY).agg(F.sum(excess()).alias("excess"))
    )
    preferences_met = (
        allocation.placements().groupBy(*COURSE_KEY).agg(*count_preferences_met())
    )
    return (
        preferences_met.join(overflow, COURSE_KEY, "left")
        .fillna(0, "excess")
        .select("course_id.*", "excess", "first_met", "second_met", "third_met")
    )
