"""Demand metrics computed from preference lists before allocation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankseat.functions.preferences import (
    ORDINALS,
    PREFERENCE_COLUMNS,
    RANKS,
    explode_fallbacks,
    preference,
    preference_rank,
)
from rankseat.keys import COURSE_KEY, GROUP_KEY
from rankseat.operators.courses import with_capacity
from rankseat.operators.occupancy import excess, group_sizes, seed_placements
from rankseat.plans.rows import union_all
from rankseat.plans.skew import lookup_join

CHOICES = ["choice_1", "choice_2", "choice_3"]


def aggregate_preference_lists(persons: DataFrame) -> DataFrame:
    """Count the ``persons`` who submitted each distinct preference list, per course.

    The row count per course is bounded by the number of possible three-group lists, regardless of
    the number of persons.
    """
    return persons.groupBy(*COURSE_KEY, *PREFERENCE_COLUMNS).agg(
        F.count("*").alias("persons")
    )


def with_choices(preference_lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the usable preferences as ``choice_1`` to ``choice_3``.

    A choice is null if its group is not in ``groups`` or duplicates a higher-ranked preference.
    """
    for rank, pref_col, choice_col in zip(RANKS, PREFERENCE_COLUMNS, CHOICES):
        group_id = F.col("group_id")
        group_lookup = groups.select(
            *COURSE_KEY, group_id.alias(pref_col), group_id.alias(choice_col)
        )
        preference_lists = lookup_join(
            preference_lists, group_lookup, [*COURSE_KEY, pref_col]
        )
        preference_lists = preference_lists.withColumn(
            choice_col,
            F.when(preference_rank(F.col(choice_col)) == rank, F.col(choice_col)),
        )
    return preference_lists


def usable_choices() -> Column:
    """Return the non-null choices as an array in preference order."""
    return F.array_compact(F.array(*CHOICES))


def group_demand(
    persons: DataFrame, groups: DataFrame, courses: DataFrame
) -> DataFrame:
    """Count persons who chose each group at each rank, at any rank and as their only usable choice.

    ``pressure`` is the ratio of first choices to capacity.
    """
    group_id = F.col("group_id")
    demand = (
        with_choices(aggregate_preference_lists(persons), groups)
        .withColumn("group_id", F.explode(usable_choices()))
        .groupBy(*GROUP_KEY)
        .agg(
            *(
                _count_persons_where(preference(r) == group_id).alias(
                    f"{ORDINALS[r]}_choices"
                )
                for r in RANKS
            ),
            F.sum("persons").alias("interested"),
            _count_persons_where(F.size(usable_choices()) == 1).alias("only_choice"),
        )
    )
    return (
        with_capacity(groups, courses)
        .join(demand, GROUP_KEY, "left")
        .fillna(0, demand.drop(*GROUP_KEY).columns)
        .select(
            *demand.columns, F.try_divide("first_choices", "capacity").alias("pressure")
        )
    )


def compute_fallback_flows(persons: DataFrame, groups: DataFrame) -> DataFrame:
    """Count applicants per pair of first choice and fallback group, where both are in ``groups``."""
    fallback = F.col("fallback_group")
    flows = (
        persons.withColumn("fallback_group", explode_fallbacks())
        .filter(fallback != F.col("pref_1"))
        .groupBy(*COURSE_KEY, F.col("pref_1").alias("group_id"), fallback)
        .agg(
            F.count_if(F.col("pref_2") == fallback).alias("as_second"),
            F.count_if(F.col("pref_3") == fallback).alias("as_third"),
            F.count("*").alias("willing"),
        )
    )
    fallback_groups = groups.withColumnRenamed("group_id", "fallback_group")
    flows = lookup_join(
        flows, fallback_groups, [*COURSE_KEY, "fallback_group"], "left_semi"
    )
    return lookup_join(
        flows, group_sizes(seed_placements(persons), groups), GROUP_KEY, "inner"
    ).select(
        *COURSE_KEY,
        F.col("group_id").alias("first_group"),
        fallback,
        "as_second",
        "as_third",
        "willing",
        (F.col("willing") / F.col("members")).alias("share"),
    )


def compute_course_seat_balance(
    persons: DataFrame, groups: DataFrame, courses: DataFrame
) -> DataFrame:
    """Compare applicant and seat counts per course.

    ``strays`` counts applicants whose first choice is not in ``groups``. ``usable_seats`` excludes
    groups that nobody chose first, and ``shortfall`` is the overflow that no sequence of moves can
    remove.
    """
    first_choices = (
        seed_placements(persons).groupBy(*GROUP_KEY).agg(F.count("*").alias("members"))
    )
    demand = first_choices.join(
        groups.select(*GROUP_KEY, F.lit(True).alias("listed")), GROUP_KEY, "full"
    )
    combined = union_all([demand, courses.select(*COURSE_KEY)]).fillna(
        {"members": 0, "listed": False}
    )

    is_listed = F.col("listed")
    members = F.col("members")
    capacity = F.col("capacity")
    seat_deficit = F.col("applicants") - F.col("strays") - F.col("usable_seats")
    return (
        with_capacity(combined, courses)
        .groupBy(*COURSE_KEY, "capacity")
        .agg(
            F.sum(members).alias("applicants"),
            F.sum(F.when(is_listed, 0).otherwise(members)).alias("strays"),
            (F.count_if(is_listed) * capacity).alias("seats"),
            (F.count_if(is_listed & (members > 0)) * capacity).alias("usable_seats"),
            F.sum(F.when(is_listed, excess()).otherwise(0)).alias("excess"),
        )
        .withColumn("shortfall", F.greatest(seat_deficit, F.lit(0)))
    )


def _count_persons_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("persons")).otherwise(0))
