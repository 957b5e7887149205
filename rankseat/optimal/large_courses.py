"""Optimal seat assignment for courses of any size, using joins and running sums.

The state is an *assignments* table: the number of ``persons`` with each preference list assigned
at each ``rank``. Unassigned persons are never reassigned, so they are dropped. The inner loops of
both steps (shortest paths and flow propagation) run on the group graph, which usually fits in a
single task even when the lists do not. The assignments are rewritten once per push.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankseat.functions.preferences import PREFERENCE_COLUMNS, RANKS, preference_rank
from rankseat.keys import COURSE_KEY, GROUP_KEY, SRC_KEY
from rankseat.operators.demand import CHOICES, usable_choices, with_choices
from rankseat.optimal.costs import (
    BLOCKED_DISTANCE,
    MOVE_COST,
    RANK_COST,
    SEATS,
    UNSEATED_COST,
)
from rankseat.plans.graph import find_nearest_targets
from rankseat.plans.iteration import iterate_until_converged
from rankseat.plans.rows import sum_by_key, union_all
from rankseat.plans.scratch import IterationCheckpoint, materialize, scratch_scope
from rankseat.plans.skew import has_hot_key, lookup_join, sum_before
from rankseat.plans.small_graphs import Graph, fits_in_single_task, solve_graphs

_LIST_KEY = [*COURSE_KEY, *PREFERENCE_COLUMNS, *CHOICES]


def seats_across_tasks(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each preference list with its seat count per rank in the optimal assignment."""
    seat_columns = {
        name: F.when(F.col("rank") == r, F.col("persons"))
        for r, name in zip(RANKS, SEATS)
    }
    assignments = _enforce_capacity(
        _assign_best_choice(_filter_placeable_lists(lists, groups)), groups, RANK_COST
    ).withColumns(seat_columns)
    return sum_by_key(
        [lists, assignments.drop("persons")],
        [*COURSE_KEY, *PREFERENCE_COLUMNS],
        ["persons", *SEATS],
    )


def minimum_capacity_across_tasks(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Find the minimum group capacity per course that seats every placeable person.

    Each iteration raises the capacity by a lower bound on the extra seats the blocked groups need.
    """
    tried_capacities = [
        lists.select(*COURSE_KEY, F.lit(0).cast("bigint").alias("capacity"))
    ]
    lists = materialize(_filter_placeable_lists(lists, groups))
    placeable_counts = lists.groupBy(*COURSE_KEY).agg(
        F.sum("persons").alias("placeable")
    )
    unassigned_count = F.col("placeable") - F.col("seated")
    increased_capacity = F.col("capacity") + F.ceil(unassigned_count / F.col("blocked"))

    group_state = groups.withColumns(
        {"capacity": F.lit(0), "members": F.lit(0), "blocked": F.lit(True)}
    )
    assignments = _assign_best_choice(lists)
    while True:
        next_capacities = materialize(
            group_state.groupBy(*COURSE_KEY, "capacity")
            .agg(
                F.sum("members").alias("seated"), F.count_if("blocked").alias("blocked")
            )
            .join(placeable_counts, COURSE_KEY)
            .filter(unassigned_count > 0)
            .select(*COURSE_KEY, increased_capacity.alias("capacity"))
        )
        if next_capacities.isEmpty():
            break
        tried_capacities.append(next_capacities)
        resized_groups = lookup_join(groups, next_capacities, COURSE_KEY, "inner")
        # Warm start: keep the previous assignments and reset only the unassigned to their best choice.
        assigned_deductions = _assign_best_choice(assignments).withColumn(
            "persons", -F.col("persons")
        )
        initial_assignments = _merged(
            union_all([_assign_best_choice(lists), assigned_deductions, assignments])
        )
        assignments = _enforce_capacity(
            lookup_join(initial_assignments, next_capacities, COURSE_KEY, "left_semi"),
            resized_groups,
            rank_cost=0,
        )
        group_state = _compute_sizes(assignments, resized_groups)
        group_state = group_state.join(
            _compute_distances(assignments, group_state, rank_cost=0), GROUP_KEY
        )
        group_state = group_state.withColumn(
            "blocked", F.col("distance") > BLOCKED_DISTANCE
        )
    min_capacities = (
        union_all(tried_capacities)
        .groupBy(*COURSE_KEY)
        .agg(F.max("capacity").alias("min_capacity"))
    )
    return min_capacities.join(placeable_counts, COURSE_KEY, "left").fillna(
        0, "placeable"
    )


def _filter_placeable_lists(lists: DataFrame, groups: DataFrame) -> DataFrame:
    return with_choices(lists, groups).dropna(how="all", subset=CHOICES)


def _assign_best_choice(lists: DataFrame) -> DataFrame:
    return _with_group(lists.withColumn("rank", preference_rank(F.coalesce(*CHOICES))))


def _enforce_capacity(
    assignments: DataFrame, groups: DataFrame, rank_cost: int
) -> DataFrame:
    checkpoint = IterationCheckpoint(groups.sparkSession)
    assignments = checkpoint.save(assignments)
    listed_groups = assignments.select(
        *COURSE_KEY, F.explode(usable_choices()).alias("group_id")
    )
    is_skewed = has_hot_key(listed_groups, GROUP_KEY)
    while True:
        with scratch_scope(groups.sparkSession):
            sizes = materialize(_compute_sizes(assignments, groups))
            if sizes.filter(F.col("surplus") > 0).isEmpty():
                return assignments
            routed = _with_routes(
                assignments,
                _compute_distances(assignments, sizes, rank_cost),
                rank_cost,
            )
            assignments = checkpoint.save(_push(routed, sizes, is_skewed))


def _compute_sizes(assignments: DataFrame, groups: DataFrame) -> DataFrame:
    counts = assignments.groupBy(*GROUP_KEY).agg(F.sum("persons").alias("members"))
    sizes = groups.join(counts, GROUP_KEY, "left").fillna(0, "members")
    return sizes.withColumn("surplus", F.col("members") - F.col("capacity"))


def _compute_distances(
    assignments: DataFrame, sizes: DataFrame, rank_cost: int
) -> DataFrame:
    """Return each group with its ``distance``, the minimum cost of moving one member out."""
    rank = F.col("rank")
    cost = F.lit(rank_cost).cast("bigint")
    arcs = (
        assignments.withColumnRenamed("group_id", "src")
        .select(*SRC_KEY, rank, F.posexplode(F.array(*CHOICES)).alias("index", "dst"))
        .filter(F.col("dst") != F.col("src"))
        .groupBy(*SRC_KEY, "dst")
        .agg(F.min((F.col("index") + 1 - rank) * cost + MOVE_COST).alias("length"))
    )
    free_seat_targets = sizes.filter(F.col("surplus") < 0).withColumn(
        "distance", F.lit(0)
    )
    unassign_targets = assignments.withColumn(
        "distance", UNSEATED_COST + MOVE_COST - rank * cost
    )
    targets = (
        union_all([free_seat_targets, unassign_targets])
        .groupBy(*GROUP_KEY)
        .agg(F.min("distance").alias("distance"))
    )
    return find_nearest_targets(arcs, targets)


def _with_routes(
    assignments: DataFrame, distances: DataFrame, rank_cost: int
) -> DataFrame:
    """Add ``next_rank`` and its group ``dst`` for moves that lie on a shortest path.

    Becoming unassigned is represented as one past the last rank, with a null ``dst``.
    """
    price_columns = []
    for rank, choice in zip(RANKS, CHOICES):
        price = (F.col("distance") + rank * rank_cost).alias(f"price_{rank}")
        price_lookup = distances.select(
            *COURSE_KEY, F.col("group_id").alias(choice), price
        )
        assignments = lookup_join(assignments, price_lookup, [*COURSE_KEY, choice])
        price_columns.append(f"price_{rank}")
    prices = F.array(*price_columns, F.lit(UNSEATED_COST))
    next_rank = F.array_position(
        prices, F.element_at(prices, F.col("rank")) - MOVE_COST
    )
    return (
        assignments.withColumn(
            "next_rank", F.when(next_rank > 0, next_rank.cast("int"))
        )
        .withColumn("dst", _choice_at("next_rank"))
        .drop(*price_columns)
    )


def _push(assignments: DataFrame, sizes: DataFrame, is_skewed: bool) -> DataFrame:
    """Push each group's excess (``shed``: surplus plus inflow), moving only members with a route."""
    persons = F.col("persons")
    next_rank = F.col("next_rank")
    sort_keys = [next_rank.isNull(), "dst", *PREFERENCE_COLUMNS]
    with_offsets = materialize(
        sum_before(assignments, GROUP_KEY, sort_keys, persons, "ahead", split=is_skewed)
    )
    flow_arcs = (
        with_offsets.filter(next_rank.isNotNull())
        .groupBy(*GROUP_KEY, "dst")
        .agg(F.sum(persons).alias("persons"), F.min("ahead").alias("ahead"))
    )
    flow_arcs = materialize(
        lookup_join(flow_arcs, sizes.select(*GROUP_KEY, "surplus"), GROUP_KEY)
    )
    if fits_in_single_task(flow_arcs):
        arcs = flow_arcs.withColumnRenamed("group_id", "src")
        excess = solve_graphs(arcs, "shed bigint", _propagate_flow_local)
    else:
        excess = iterate_until_converged(
            flow_arcs.withColumn("shed", F.col("surplus")), _flow_on
        )
        excess = excess.select(*GROUP_KEY, "shed").distinct()

    moved_count = F.when(next_rank.isNotNull(), _outflow()).otherwise(0)
    rank_counts = F.stack(
        F.lit(2), F.col("rank"), persons - moved_count, next_rank, moved_count
    )
    return _merged(
        lookup_join(with_offsets, excess, GROUP_KEY).select(
            *_LIST_KEY, rank_counts.alias("rank", "persons")
        )
    )


def _outflow() -> Column:
    return F.least(
        F.greatest(F.col("shed") - F.col("ahead"), F.lit(0)), F.col("persons")
    )


def _flow_on(pipes: DataFrame) -> DataFrame:
    by_destination = pipes.groupBy(*COURSE_KEY, F.col("dst").alias("group_id"))
    excess = F.col("surplus") + F.coalesce("inflow", F.lit(0))
    return (
        lookup_join(
            pipes, by_destination.agg(F.sum(_outflow()).alias("inflow")), GROUP_KEY
        )
        .withColumns({"shed": excess, "changed": excess != F.col("shed")})
        .drop("inflow")
    )


def _propagate_flow_local(pipes: Graph) -> list[np.ndarray]:
    persons, offsets = (
        pipes.arcs[column].to_numpy() for column in ("persons", "ahead")
    )
    surplus = np.zeros(pipes.size + 1, np.int64)
    surplus[pipes.src] = pipes.arcs["surplus"]
    excess, previous_excess = surplus, None
    while not np.array_equal(excess, previous_excess):
        excess, previous_excess = surplus.copy(), excess
        np.add.at(
            excess, pipes.dst, np.clip(previous_excess[pipes.src] - offsets, 0, persons)
        )
    return [excess[:-1]]


def _merged(assignments: DataFrame) -> DataFrame:
    """Sum ``persons`` by preference list and rank, keeping only positive totals at valid ranks."""
    totals = assignments.groupBy(*_LIST_KEY, "rank").agg(
        F.sum("persons").alias("persons")
    )
    return _with_group(
        totals.filter((F.col("persons") > 0) & F.col("rank").isin(*RANKS))
    )


def _with_group(assignments: DataFrame) -> DataFrame:
    return assignments.withColumn("group_id", _choice_at("rank"))


def _choice_at(rank_column: str) -> Column:
    return F.try_element_at(F.array(*CHOICES), F.col(rank_column))
