"""Improve stored placements using free seats, waitlists and swaps, without rerunning allocation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.functions.preferences import (
    PREFERENCE_COLUMNS,
    RANKS,
    explode_preferences,
    preference,
    preference_rank,
)
from rankseat.keys import COURSE_KEY, GROUP_KEY, PERSON_KEY
from rankseat.operators.occupancy import free_seats, group_sizes, update_group_sizes
from rankseat.plans.rows import union_all
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import has_hot_key, lookup_join, number_rows

UNRANKED = max(RANKS) + 1


def reseat_unplaced(
    persons: DataFrame, placements: DataFrame, groups: DataFrame
) -> DataFrame:
    """Assign a seat to each person not placed in ``groups``, or nulls if all their choices are full.

    Requests are processed one preference rank at a time, in ascending person id order. Existing
    seats are unchanged, and empty groups are eligible.
    """
    sizes = materialize(group_sizes(placements, groups.select(*GROUP_KEY, "capacity")))
    placed = lookup_join(placements, sizes, GROUP_KEY, "left_semi")
    unplaced = materialize(
        persons.select(*PERSON_KEY, *PREFERENCE_COLUMNS).join(
            placed, PERSON_KEY, "left_anti"
        )
    )

    within_capacity = F.col("turn") <= free_seats()
    null_src = F.lit(None).cast("bigint").alias("src")
    is_skewed = has_hot_key(
        unplaced, *([*COURSE_KEY, pref_col] for pref_col in PREFERENCE_COLUMNS)
    )
    assignments = []
    for rank in RANKS:
        requests = unplaced.withColumns(
            {"group_id": preference(rank), "pref_rank": F.lit(rank)}
        )
        numbered = number_rows(
            requests, GROUP_KEY, ["person_id"], "turn", split=is_skewed
        )
        requests_with_sizes = materialize(
            lookup_join(numbered, sizes, GROUP_KEY, split=is_skewed)
        )
        assignments.append(requests_with_sizes.filter(within_capacity))
        sizes = update_group_sizes(
            sizes,
            assignments[-1].select(
                *COURSE_KEY, null_src, F.col("group_id").alias("dst")
            ),
        )
        unplaced = requests_with_sizes.filter(~within_capacity).select(
            *unplaced.columns
        )
    return union_all([*assignments, unplaced]).select(
        *PERSON_KEY, "group_id", "pref_rank"
    )


def build_upgrade_waitlists(
    persons: DataFrame, placements: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Build each listed group's waitlist of persons who prefer it to their current placement.

    Entries are ranked by best ``wanted_rank``, then worst ``current_rank``, then person id.
    ``seat_free`` indicates whether the group has room for everyone up to that ``position``.
    """
    current_rank = F.coalesce(preference_rank(F.col("group_id")), F.lit(UNRANKED))
    upgrade_requests = (
        persons.join(placements, PERSON_KEY, "left")
        .select(*PERSON_KEY, *PREFERENCE_COLUMNS, current_rank.alias("current_rank"))
        .select("*", explode_preferences("wanted_rank", "group_id"))
        .filter(F.col("wanted_rank") < F.col("current_rank"))
        .filter(F.col("wanted_rank") == preference_rank(F.col("group_id")))
        .select(*GROUP_KEY, "person_id", "wanted_rank", "current_rank")
    )
    vacancies = sizes.select(*GROUP_KEY, free_seats().alias("free_seats"))
    valid_requests = materialize(
        lookup_join(upgrade_requests, vacancies, GROUP_KEY, "inner")
    )
    return (
        number_rows(
            valid_requests,
            GROUP_KEY,
            ["wanted_rank", F.desc("current_rank"), "person_id"],
            "position",
        )
        .withColumn("seat_free", F.col("position") <= F.col("free_seats"))
        .drop("free_seats")
    )


def find_mutual_swaps(placed_persons: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair persons placed in each other's first choice, matching one-to-one in person id order."""
    current_group = F.col("group_id")
    first_choice = F.col("pref_1")
    mismatched = lookup_join(
        placed_persons.filter(current_group != first_choice),
        groups,
        GROUP_KEY,
        "left_semi",
    )
    group_lookup = groups.withColumnRenamed("group_id", "pref_1")
    candidates = lookup_join(
        mismatched, group_lookup, [*COURSE_KEY, "pref_1"], "left_semi"
    ).select(
        *PERSON_KEY,
        F.least(current_group, first_choice).alias("group_a"),
        F.greatest(current_group, first_choice).alias("group_b"),
        (current_group < first_choice).alias("in_a"),
    )
    pair_key = [*COURSE_KEY, "group_a", "group_b"]
    return (
        number_rows(materialize(candidates), [*pair_key, "in_a"], ["person_id"], "turn")
        .groupBy(*pair_key, "turn")
        .agg(
            F.min(F.when(F.col("in_a"), F.col("person_id"))).alias("person_a"),
            F.min(F.when(~F.col("in_a"), F.col("person_id"))).alias("person_b"),
        )
        .dropna()
        .drop("turn")
    )
