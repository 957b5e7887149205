"""Optimal seat allocation, minimum capacity search and bottleneck analysis."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankseat.functions.preferences import PREFERENCE_COLUMNS, RANKS
from rankseat.keys import COURSE_KEY, GROUP_KEY, PERSON_KEY
from rankseat.operators.demand import (
    CHOICES,
    aggregate_preference_lists,
    usable_choices,
    with_choices,
)
from rankseat.operators.integrity import require_unique_keys
from rankseat.operators.network import with_components
from rankseat.operators.occupancy import seed_placements
from rankseat.optimal.costs import SEATS
from rankseat.optimal.large_courses import (
    minimum_capacity_across_tasks,
    seats_across_tasks,
)
from rankseat.optimal.small_courses import minimum_capacity_in_task, seats_in_task
from rankseat.plans.graph import find_nearest_targets
from rankseat.plans.per_course import (
    DistributedSolver,
    LocalSolver,
    solve_per_component,
    solve_per_course,
)
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import has_hot_key_in_counts, lookup_join, number_rows


def allocate_optimally(persons: DataFrame, groups: DataFrame) -> DataFrame:
    """Seat as many persons in preferred groups as ``capacity`` allows, minimizing the sum of ranks.

    Unseated persons get a null group and rank. Every row includes its course's two objective
    values, ``course_seated`` and ``course_rank_sum``.
    """
    require_unique_keys(persons, groups)
    lists = materialize(aggregate_preference_lists(persons))
    quotas = _compute_optimal_quotas(lists, groups)
    rank_sum = sum(rank * F.col(seats) for rank, seats in zip(RANKS, SEATS))
    totals = quotas.groupBy(*COURSE_KEY).agg(
        F.sum(_seated_count()).alias("course_seated"),
        F.sum(rank_sum).alias("course_rank_sum"),
    )
    placements = _assign_seats(persons, lists, quotas, unseated_rank=None)
    return lookup_join(placements, totals, COURSE_KEY)


def allocate_with_long_chains(persons: DataFrame, groups: DataFrame) -> DataFrame:
    """Allocate seats using the six-phase rules, but allow chains of any length.

    Computes the optimal seating over the groups that are someone's first choice, and leaves
    unseated persons in their first choice as overflow. A group with overflow contains only persons
    who ranked it first, since a swap would otherwise lower the sum of ranks, so no group grows
    beyond capacity. The remaining overflow, ``course_excess``, is minimal.
    """
    require_unique_keys(persons, groups)
    lists = materialize(aggregate_preference_lists(persons))
    initial = seed_placements(lists)
    open_groups = materialize(
        groups.join(initial.select(*GROUP_KEY).distinct(), GROUP_KEY, "left_semi")
    )
    quotas = _compute_optimal_quotas(
        lookup_join(initial, open_groups, GROUP_KEY, "left_semi"), open_groups
    )
    overflow = quotas.groupBy(*COURSE_KEY).agg(
        F.sum(F.col("persons") - _seated_count()).alias("course_excess")
    )
    placements = _assign_seats(persons, lists, quotas, unseated_rank=1)
    return lookup_join(placements, overflow, COURSE_KEY).fillna(0, "course_excess")


def find_minimum_capacity(persons: DataFrame, groups: DataFrame) -> DataFrame:
    """Find the minimum group capacity that seats all ``placeable`` persons in each course.

    When persons remain unseated, groups with no chain to a free seat are *blocked*. Only those
    groups can take the unseated persons, which gives a lower bound for the next capacity to try.
    """
    partial_results = _solve_with_decomposition(
        materialize(aggregate_preference_lists(persons)),
        groups.select(*GROUP_KEY),
        "placeable bigint, min_capacity bigint",
        in_task=minimum_capacity_in_task,
        across_tasks=minimum_capacity_across_tasks,
    )
    return partial_results.groupBy(*COURSE_KEY).agg(
        F.sum("placeable").alias("placeable"),
        F.max("min_capacity").alias("min_capacity"),
    )


def find_seat_bottlenecks(persons: DataFrame, groups: DataFrame) -> DataFrame:
    """Find the smallest set of groups with the maximum seat shortage in each course.

    A set's ``shortage`` is the number of persons ``confined`` to it (those with no usable choice
    outside it) minus its capacity. By the max-flow min-cut theorem, the set consists of the groups
    that persons left unseated by the optimal seating can reach by displacing others. Each connected
    component of the set is a bottleneck, identified by its lowest group id.
    """
    quotas = _compute_optimal_quotas(
        materialize(aggregate_preference_lists(persons)), groups
    )
    quotas = materialize(with_choices(quotas, groups))
    choices = quotas.withColumn("group_id", F.explode(usable_choices()))
    unseated_choices = (
        choices.filter(_seated_count() < F.col("persons")).select(*GROUP_KEY).distinct()
    )
    assigned_groups = F.array(
        *(F.when(F.col(seats) > 0, F.col(c)) for seats, c in zip(SEATS, CHOICES))
    )
    arcs = choices.select(
        *COURSE_KEY,
        F.col("group_id").alias("src"),
        F.explode(assigned_groups).alias("dst"),
    )
    arcs = (
        arcs.filter(F.col("src") != F.col("dst"))
        .distinct()
        .withColumn("length", F.lit(1))
    )
    reachable = find_nearest_targets(
        arcs, unseated_choices.withColumn("distance", F.lit(0))
    ).select(*GROUP_KEY)

    lists = quotas.withColumn("options", F.size(usable_choices())).drop(*CHOICES)
    confined = with_choices(lists, reachable).filter(
        F.size(usable_choices()) == F.col("options")
    )
    confined = materialize(confined)
    confined_counts = confined.groupBy(
        *COURSE_KEY, F.least(*CHOICES).alias("group_id")
    ).agg(F.sum("persons").alias("persons"))
    bottleneck_groups = with_components(
        groups.join(reachable, GROUP_KEY), confined
    ).join(confined_counts, GROUP_KEY, "left")
    bottleneck_groups = materialize(
        bottleneck_groups.withColumnRenamed("component_id", "bottleneck_id")
    )
    bottleneck_key = [*COURSE_KEY, "bottleneck_id"]
    totals = bottleneck_groups.groupBy(*bottleneck_key).agg(
        F.count("*").alias("bottleneck_groups"),
        F.sum("persons").alias("confined"),
        (F.sum("persons") - F.sum("capacity")).alias("shortage"),
    )
    return lookup_join(bottleneck_groups, totals, bottleneck_key).select(
        *GROUP_KEY, *totals.drop(*COURSE_KEY).columns
    )


def _solve_with_decomposition(
    lists: DataFrame,
    groups: DataFrame,
    columns: str,
    *,
    in_task: LocalSolver,
    across_tasks: DistributedSolver,
) -> DataFrame:
    """Like ``solve_per_course``, but split large courses into connected components first.

    Persons cannot move between components, so each is solved as an independent course. Most are
    small, which avoids the many iterations that the distributed flow solver needs.
    """

    def solve_components(large_lists: DataFrame, large_groups: DataFrame) -> DataFrame:
        choices = materialize(with_choices(large_lists, large_groups))
        component_groups = materialize(with_components(large_groups, choices))
        labelled = lookup_join(
            choices.withColumn("group_id", F.least(*CHOICES)),
            component_groups,
            GROUP_KEY,
        )
        component_lists = labelled.select(*lists.columns, "component_id")
        return solve_per_component(
            component_lists,
            component_groups,
            columns,
            in_task=in_task,
            across_tasks=across_tasks,
        )

    return solve_per_course(
        lists, groups, columns, in_task=in_task, across_tasks=solve_components
    )


def _compute_optimal_quotas(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each preference list with its optimal seat count at each rank."""
    columns = [*PREFERENCE_COLUMNS, "persons"]
    return _solve_with_decomposition(
        lists.select(*COURSE_KEY, *columns),
        groups.select(*GROUP_KEY, F.greatest("capacity", F.lit(0)).alias("capacity")),
        ", ".join(f"{column} bigint" for column in (*columns, *SEATS)),
        in_task=seats_in_task,
        across_tasks=seats_across_tasks,
    )


def _assign_seats(
    persons: DataFrame, lists: DataFrame, quotas: DataFrame, unseated_rank: int | None
) -> DataFrame:
    """Assign each preference list's seats to its persons, giving the best ranks to the lowest ids."""
    # An array join key makes the join null-safe for lists with null preferences.
    prefs = F.array(*PREFERENCE_COLUMNS).alias("prefs")
    list_key = [*COURSE_KEY, "prefs"]
    applicants = persons.select(*PERSON_KEY, prefs)
    is_skewed = has_hot_key_in_counts(lists, "persons")
    numbered = number_rows(applicants, list_key, ["person_id"], "turn", split=is_skewed)
    cumulative_seats = accumulate(F.col(seats) for seats in SEATS)
    ranks = (
        F.when(F.col("turn") <= seats, rank)
        for rank, seats in zip(RANKS, cumulative_seats)
    )
    rank = F.coalesce(*ranks, F.lit(unseated_rank))
    return lookup_join(
        numbered, quotas.select(*COURSE_KEY, prefs, *SEATS), list_key, split=is_skewed
    ).select(
        *PERSON_KEY,
        F.element_at("prefs", rank).alias("group_id"),
        rank.alias("pref_rank"),
    )


def _seated_count() -> Column:
    return sum(F.col(seats) for seats in SEATS)
