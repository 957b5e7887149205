"""Manual resolution of overflow that preference-based moves cannot remove."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankseat.functions.preferences import RANKS
from rankseat.keys import COURSE_KEY, GROUP_KEY, PERSON_KEY
from rankseat.operators.occupancy import excess, is_overfull
from rankseat.plans.rows import explode_range
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import has_hot_key_in_counts, lookup_join, number_rows


def build_overflow_worklist(placements: DataFrame, sizes: DataFrame) -> DataFrame:
    """List the members to evict to bring each overfull group to capacity, ranked by ``position``."""
    overfull = sizes.filter(is_overfull()).select(
        *GROUP_KEY, "members", excess().alias("excess")
    )
    is_skewed = has_hot_key_in_counts(overfull, "members")
    members = lookup_join(placements, overfull, GROUP_KEY, "inner")
    return (
        number_rows(members, GROUP_KEY, _eviction_order(), "position", split=is_skewed)
        .filter(F.col("position") <= F.col("excess"))
        .select(*GROUP_KEY, "position", "person_id", "pref_rank")
    )


def place_overflow_anywhere(placements: DataFrame, sizes: DataFrame) -> DataFrame:
    """Assign each person on the worklist to the currently smallest group, ignoring preferences.

    Sorting a course's free seats by the group size just before each seat is taken gives the fill
    order, so the n-th person is joined to the n-th seat. ``dst`` is null if no seat remains.
    """
    worklist = materialize(build_overflow_worklist(placements, sizes))
    queue = number_rows(worklist, COURSE_KEY, _eviction_order(), "turn")
    seats = number_rows(
        materialize(_explode_needed_seats(sizes)),
        COURSE_KEY,
        ["dst_members", "dst"],
        "turn",
    )
    return queue.join(seats, [*COURSE_KEY, "turn"], "left").select(
        *PERSON_KEY, F.col("group_id").alias("src"), "dst", "dst_members"
    )


def _eviction_order() -> list[Column]:
    """Return eviction sort keys: invalid ranks first, then ranks 3 to 1, with ties by person id."""
    rank = F.col("pref_rank")
    return [F.when(rank.isin(*RANKS), rank).desc_nulls_first(), F.col("person_id")]


def _explode_needed_seats(sizes: DataFrame) -> DataFrame:
    """Return one row per free seat, up to the fill level needed to absorb the course's overflow."""
    # Distributing all overflow to equalize the k smallest groups gives an upper bound on the fill
    # level, and the minimum over all k is exact. Each window partition has only one row per
    # distinct group size.
    course_window = Window.partitionBy(*COURSE_KEY)
    running_window = course_window.orderBy("members")
    total_members = F.sum("overflow").over(course_window) + F.sum(
        F.col("members") * F.col("groups")
    ).over(running_window)
    fill_levels = (
        sizes.groupBy(*COURSE_KEY, "members")
        .agg(F.count("*").alias("groups"), F.sum(excess()).alias("overflow"))
        .withColumn(
            "level", F.ceil(total_members / F.sum("groups").over(running_window))
        )
        .groupBy(*COURSE_KEY)
        .agg(F.min("level").alias("level"))
    )
    seats = explode_range(
        lookup_join(sizes, fill_levels, COURSE_KEY),
        F.col("members"),
        F.least("level", "capacity"),
        "dst_members",
    )
    return seats.select(
        *COURSE_KEY, F.col("group_id").alias("dst"), "dst_members"
    ).dropna()
