"""Group size and occupancy calculations.

Sizes are computed only for groups listed in the groups table. A group is *overfull* if it exceeds
its capacity, and *available* if it is non-empty and below capacity. Empty groups are unavailable
because a group that nobody chose first does not run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankseat.functions.preferences import PREFERENCE_COLUMNS
from rankseat.keys import COURSE_KEY, GROUP_KEY, PERSON_KEY
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import number_rows


def is_overfull() -> Column:
    return F.col("members") > F.col("capacity")


def is_available() -> Column:
    return (F.col("members") > 0) & (F.col("members") < F.col("capacity"))


def excess() -> Column:
    """Return the number of members over capacity, floored at 0."""
    return F.greatest(F.col("members") - F.col("capacity"), F.lit(0))


def free_seats() -> Column:
    """Return the remaining capacity, floored at 0."""
    return F.greatest(F.col("capacity") - F.col("members"), F.lit(0))


def fill_state() -> Column:
    """Classify a group as ``'empty'``, ``'available'``, ``'full'`` or ``'overfull'``."""
    return (
        F.when(F.col("members") == 0, "empty")
        .when(is_available(), "available")
        .when(is_overfull(), "overfull")
        .otherwise("full")
    )


def seed_placements(persons: DataFrame) -> DataFrame:
    """Assign every person to their first choice at rank 1, ignoring capacity."""
    return persons.withColumns({"group_id": F.col("pref_1"), "pref_rank": F.lit(1)})


def join_placements_to_persons(placements: DataFrame, persons: DataFrame) -> DataFrame:
    """Add preference columns to placements, dropping those with no matching person."""
    return placements.join(persons.select(*PERSON_KEY, *PREFERENCE_COLUMNS), PERSON_KEY)


def group_sizes(placements: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each group's placement count to ``groups`` as ``members``, defaulting to 0."""
    counts = placements.groupBy(*GROUP_KEY).agg(F.count("*").alias("members"))
    return groups.join(counts, GROUP_KEY, "left").fillna(0, "members")


def update_group_sizes(sizes: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply ``moves`` to ``sizes``, transferring one member from ``src`` to ``dst`` per move."""
    return (
        sizes.join(compute_net_arrivals(moves), GROUP_KEY, "left")
        .withColumn("members", F.col("members") + F.coalesce("net_arrivals", F.lit(0)))
        .drop("net_arrivals")
    )


def compute_net_arrivals(moves: DataFrame) -> DataFrame:
    """Compute arrivals minus departures for each ``src`` or ``dst`` group in ``moves``."""
    return (
        compute_size_deltas(moves)
        .groupBy(*GROUP_KEY)
        .agg(F.sum("change").alias("net_arrivals"))
    )


def compute_size_deltas(moves: DataFrame) -> DataFrame:
    """Unpivot each move into ``group_id`` and ``change``: -1 for ``src`` and 1 for ``dst``."""
    deltas = F.stack(F.lit(2), F.col("src"), F.lit(-1), F.col("dst"), F.lit(1))
    return moves.select("*", deltas.alias("group_id", "change")).filter(
        F.col("group_id").isNotNull()
    )


def rank_occupied_groups(sizes: DataFrame) -> DataFrame:
    """Rank each course's non-empty groups by descending size."""
    return _filter_and_rank(sizes, F.col("members") > 0, F.desc("members"))


def rank_overfull_groups(sizes: DataFrame) -> DataFrame:
    """Rank each course's overfull groups by descending size and add ``excess``."""
    return _filter_and_rank(
        sizes.withColumn("excess", excess()), is_overfull(), F.desc("members")
    )


def rank_available_groups(sizes: DataFrame) -> DataFrame:
    """Rank each course's available groups by ascending size and add ``free_seats``."""
    return _filter_and_rank(
        sizes.withColumn("free_seats", free_seats()), is_available(), F.asc("members")
    )


def _filter_and_rank(
    sizes: DataFrame, condition: Column, size_order: Column
) -> DataFrame:
    filtered = materialize(sizes.filter(condition))
    return number_rows(filtered, COURSE_KEY, [size_order, "group_id"], "position")
