"""Data quality checks for invalid preferences, invalid placements and timetable clashes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.functions.preferences import (
    PREFERENCE_COLUMNS,
    RANKS,
    explode_preferences,
    preference,
    preference_rank,
)
from rankseat.keys import GROUP_KEY, PERSON_KEY
from rankseat.operators.occupancy import group_sizes, seed_placements
from rankseat.operators.timetable import (
    PERSON_SLOT_KEY,
    find_clashing_bookings,
    build_timetable,
)
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import lookup_join, tiled_join


def audit_preferences(persons: DataFrame, groups: DataFrame) -> DataFrame:
    """Find ``'missing'``, ``'repeated'``, ``'unlisted'`` and ``'never_opens'`` preferences.

    A group never opens if it is nobody's first choice.
    """
    first_choice_counts = group_sizes(
        seed_placements(persons), groups.select(*GROUP_KEY)
    )
    prefs = persons.select(
        *PERSON_KEY, *PREFERENCE_COLUMNS, explode_preferences("pref_rank", "group_id")
    )
    problem = (
        F.when(F.col("group_id").isNull(), "missing")
        .when(preference_rank(F.col("group_id")) < F.col("pref_rank"), "repeated")
        .when(F.col("members").isNull(), "unlisted")
        .when(F.col("members") == 0, "never_opens")
    )
    return (
        lookup_join(prefs, first_choice_counts, GROUP_KEY)
        .select(*PERSON_KEY, "pref_rank", "group_id", problem.alias("problem"))
        .dropna(subset="problem")
    )


def audit_placements(persons: DataFrame, placements: DataFrame) -> DataFrame:
    """Find persons who are ``'unplaced'``, ``'outside'`` their list or at a ``'wrong_rank'``."""
    assigned_group = F.col("group_id")
    expected_group = F.coalesce(
        *(F.when(F.col("pref_rank") == r, preference(r)) for r in RANKS)
    )
    problem = (
        F.when(assigned_group.isNull(), "unplaced")
        .when(F.col("true_rank").isNull(), "outside")
        .when(~expected_group.eqNullSafe(assigned_group), "wrong_rank")
    )
    return (
        persons.join(placements, PERSON_KEY, "left")
        .withColumn("true_rank", preference_rank(assigned_group))
        .select(
            *PERSON_KEY, problem.alias("problem"), "group_id", "pref_rank", "true_rank"
        )
        .dropna(subset="problem")
    )


def find_timetable_clashes(
    placements: DataFrame, groups: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return one row for each pair of a person's placements that share a term and time slot."""
    timetable = build_timetable(groups, courses)
    bookings = materialize(
        lookup_join(placements.drop("pref_rank"), timetable, GROUP_KEY, "inner")
    )
    clashes = materialize(find_clashing_bookings(bookings))
    side_a, side_b = (
        clashes.withColumnsRenamed(
            {"course_id": f"course_{side}", "group_id": f"group_{side}"}
        )
        for side in "ab"
    )
    return (
        tiled_join(side_a, side_b, PERSON_SLOT_KEY)
        .filter(F.col("course_a") < F.col("course_b"))
        .select(
            "person_id", "course_a", "course_b", "group_a", "group_b", "term", "slot"
        )
    )
