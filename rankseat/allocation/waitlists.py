"""Promote waitlisted persons to higher-ranked groups, iterating until no promotions remain.

In each round, every listed group offers its free seats to persons who rank it above their current
group, ordered by best preference rank, then worst current rank, then lowest id. All persons accept
their best offer simultaneously. Vacated or declined seats are offered in the next round.
"""

from collections import defaultdict
from collections.abc import Iterator
from heapq import nsmallest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.functions.preferences import (
    PREFERENCE_COLUMNS,
    RANKS,
    explode_preferences,
    preference_rank,
)
from rankseat.keys import DST_KEY, GROUP_KEY, PERSON_KEY
from rankseat.operators.occupancy import free_seats, update_group_sizes
from rankseat.operators.updates import apply_moves
from rankseat.plans.per_course import measure_courses, solve_per_course
from rankseat.plans.rows import first_per_key
from rankseat.plans.scratch import IterationCheckpoint, materialize, scratch_scope
from rankseat.plans.skew import has_hot_key, lookup_join, number_rows

# Sentinel rank for a person with no group, or with a group outside their preferences.
UNRANKED = len(RANKS) + 1

_PROMOTION_SCHEMA = (
    "person_id bigint, old_group bigint, old_rank int, new_group bigint, new_rank int"
)


def promote_waitlists(
    persons: DataFrame, placements: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return the promoted persons with their old and new group and rank.

    Empty groups are also eligible destinations.
    """
    group = F.col("group_id")
    waiting = persons.join(placements, PERSON_KEY, "left").select(
        *PERSON_KEY,
        group.alias("old_group"),
        F.coalesce(preference_rank(group), F.lit(UNRANKED)).alias("old_rank"),
        *PREFERENCE_COLUMNS,
    )
    return solve_per_course(
        waiting.filter(F.col("old_rank") > 1),
        sizes.select(*GROUP_KEY, "members", "capacity"),
        _PROMOTION_SCHEMA,
        in_task=_promote_in_task,
        across_tasks=_promote_distributed,
        extent=measure_courses(persons, sizes),
    )


def _promote_in_task(waiting: list[tuple], sizes: list[tuple]) -> Iterator[tuple]:
    vacancies = {group: capacity - members for group, members, capacity in sizes}
    current_group = {}
    current_rank = {}
    queues = defaultdict(list)
    for person, group, old_rank, *preferences in waiting:
        current_group[person], current_rank[person] = group, old_rank
        for dst in vacancies.keys() & preferences:
            queues[dst].append((preferences.index(dst) + 1, person))

    def make_offers() -> list[tuple[int, int, int]]:
        offers = []
        for dst in [
            group for group, queue in queues.items() if queue and vacancies[group] > 0
        ]:
            queue = queues[dst]
            queue[:] = [
                (rank, person) for rank, person in queue if rank < current_rank[person]
            ]
            sort_keys = (
                (rank, -current_rank[person], person) for rank, person in queue
            )
            offers += [
                (rank, person, dst)
                for rank, _, person in nsmallest(vacancies[dst], sort_keys)
            ]
        return offers

    while offers := make_offers():
        for rank, person, group in sorted(offers):
            if rank < current_rank[person]:
                if current_group[person] in vacancies:
                    vacancies[current_group[person]] += 1
                vacancies[group] -= 1
                current_group[person], current_rank[person] = group, rank
    for person, old_group, old_rank, *_ in waiting:
        if current_rank[person] < old_rank:
            yield person, old_group, old_rank, current_group[person], current_rank[
                person
            ]


def _promote_distributed(waiting: DataFrame, sizes: DataFrame) -> DataFrame:
    spark = sizes.sparkSession
    state_checkpoint = IterationCheckpoint(spark)
    sizes_checkpoint = IterationCheckpoint(spark)
    state = waiting.withColumns(
        {"new_group": F.col("old_group"), "new_rank": F.col("old_rank")}
    )
    skewed = has_hot_key(_wishes(state), DST_KEY)
    order = ["want", F.desc("new_rank"), "person_id"]
    while True:
        with scratch_scope(spark):
            seats = sizes.withColumnRenamed("group_id", "dst").withColumn(
                "free", free_seats()
            )
            queues = lookup_join(
                _wishes(state), seats.filter("free > 0"), DST_KEY, "inner"
            )
            offers = number_rows(queues, DST_KEY, order, "turn", split=skewed).filter(
                "turn <= free"
            )
            offers = offers.select(
                *PERSON_KEY, "want", F.col("new_group").alias("src"), "dst"
            )
            accepted = materialize(first_per_key(offers, PERSON_KEY, ["want"]))
            if accepted.isEmpty():
                return state.filter(F.col("new_rank") < F.col("old_rank"))
            moves = accepted.selectExpr(
                *PERSON_KEY, "dst AS new_group", "want AS new_rank"
            )
            state = state_checkpoint.save(apply_moves(state, moves))
            sizes = sizes_checkpoint.save(update_group_sizes(sizes, accepted))


def _wishes(state: DataFrame) -> DataFrame:
    rank = F.col("want")
    preferences = state.select("*", explode_preferences("want", "dst"))
    return preferences.filter(
        (rank == preference_rank(F.col("dst"))) & (rank < F.col("new_rank"))
    )
