"""Resolve timetable clashes by moving double-booked persons to free seats in other time slots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.functions.preferences import PREFERENCE_COLUMNS, explode_preferences
from rankseat.functions.text import extract_time_slot
from rankseat.keys import COURSE_KEY, DST_KEY, GROUP_KEY, PERSON_KEY
from rankseat.operators.occupancy import free_seats, is_available, update_group_sizes
from rankseat.operators.updates import apply_moves
from rankseat.plans.rows import first_per_key
from rankseat.plans.scratch import IterationCheckpoint, materialize, scratch_scope
from rankseat.plans.skew import has_hot_key, lookup_join, number_rows

PERSON_SLOT_KEY = ["person_id", "term", "slot"]


def build_timetable(groups: DataFrame, courses: DataFrame) -> DataFrame:
    """Return the ``term`` and time ``slot`` of groups that have both. Only these groups can clash."""
    slots = groups.select(
        *GROUP_KEY, extract_time_slot(F.col("group_name")).alias("slot")
    )
    terms = courses.select(*COURSE_KEY, "term").dropna()
    return lookup_join(slots.filter(F.col("slot") != ""), terms, COURSE_KEY, "inner")


def find_clashing_bookings(bookings: DataFrame) -> DataFrame:
    """Return the bookings that share a person, term and slot with another booking."""
    return lookup_join(
        bookings, _find_double_booked_slots(bookings), PERSON_SLOT_KEY, "left_semi"
    )


def resolve_clashes(
    placements: DataFrame, persons: DataFrame, sizes: DataFrame, timetable: DataFrame
) -> DataFrame:
    """Apply repairs until none are possible, and return every placement that initially clashed.

    A repair moves a clashing placement to an available, clash-free group on the person's preference
    list. ``status`` is ``'moved'``, ``'clashing'``, or ``'kept'`` if the conflicting placement moved
    instead. Moved rows have their new ``pref_rank``. ``timetable`` comes from ``build_timetable``.

    Each iteration applies a batch of repairs, each to the best-ranked eligible group. Only persons
    with an initial clash are processed.
    """
    spark = sizes.sparkSession
    bookings = materialize(
        lookup_join(
            placements.select(*PERSON_KEY, "group_id"), timetable, GROUP_KEY, "inner"
        )
    )
    preference_lists = persons.select(*PERSON_KEY, *PREFERENCE_COLUMNS)
    initial_clashes = materialize(
        find_clashing_bookings(bookings).join(preference_lists, PERSON_KEY, "left")
    )
    options = initial_clashes.select(
        *PERSON_KEY, "term", explode_preferences("pref_rank", "group_id")
    )
    options = lookup_join(options, timetable.drop("term"), GROUP_KEY).withColumnRenamed(
        "group_id", "dst"
    )
    options = materialize(options)
    is_skewed = has_hot_key(options, DST_KEY)

    bookings_checkpoint = IterationCheckpoint(spark)
    sizes_checkpoint = IterationCheckpoint(spark)
    affected_keys = initial_clashes.select("person_id", "term").distinct()
    bookings = lookup_join(bookings, affected_keys, affected_keys.columns, "left_semi")
    bookings = bookings_checkpoint.save(
        bookings.withColumn("pref_rank", F.lit(None).cast("int"))
    )
    while True:
        with scratch_scope(spark):
            repairs = _find_repairs(bookings, options, sizes, is_skewed)
            if repairs.isEmpty():
                break
            moves = repairs.selectExpr(
                *PERSON_KEY, "dst AS group_id", "slot", "pref_rank"
            )
            bookings = bookings_checkpoint.save(apply_moves(bookings, moves))
            sizes = sizes_checkpoint.save(update_group_sizes(sizes, repairs))

    status = F.when(F.col("pref_rank").isNotNull(), "moved").when(
        F.col("count") > 1, "clashing"
    )
    return materialize(
        lookup_join(bookings, _find_double_booked_slots(bookings), PERSON_SLOT_KEY)
        .join(
            initial_clashes.selectExpr(*PERSON_KEY, "group_id AS old_group"), PERSON_KEY
        )
        .select(
            *PERSON_KEY,
            "old_group",
            F.col("group_id").alias("new_group"),
            status.otherwise("kept").alias("status"),
            "pref_rank",
        )
    )


def _find_double_booked_slots(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy(*PERSON_SLOT_KEY).count().filter(F.col("count") > 1)


def _find_repairs(
    bookings: DataFrame, options: DataFrame, sizes: DataFrame, split: bool
) -> DataFrame:
    """Return a batch of repairs that are all valid when applied in person id order."""
    vacancies = sizes.filter(is_available()).select(
        *COURSE_KEY,
        F.col("group_id").alias("dst"),
        "members",
        free_seats().alias("free"),
    )
    clashes = lookup_join(
        bookings, _find_double_booked_slots(bookings), PERSON_SLOT_KEY, "inner"
    )
    clashes = clashes.selectExpr(
        *PERSON_KEY, "group_id AS src", "slot AS old_slot", "count AS rivals"
    )
    candidates = options.join(clashes, PERSON_KEY)
    clash_free = lookup_join(
        candidates,
        bookings.select(*PERSON_SLOT_KEY).distinct(),
        PERSON_SLOT_KEY,
        "left_anti",
    )
    compatible = _filter_compatible_repairs(
        lookup_join(clash_free, vacancies, DST_KEY, "inner")
    )
    accepted = number_rows(
        compatible, DST_KEY, ["person_id"], "turn", split=split
    ).filter("turn <= free")
    accepted = materialize(accepted)

    # Empty groups are unavailable, so drop moves into a group after its last member has left.
    departures = accepted.groupBy(*COURSE_KEY, F.col("src").alias("dst")).agg(
        F.count("*").alias("leavers"), F.max("person_id").alias("last_leaver")
    )
    is_dst_empty = (F.col("leavers") == F.col("members")) & (
        F.col("last_leaver") < F.col("person_id")
    )
    return lookup_join(accepted, departures, DST_KEY).filter(
        ~is_dst_empty.eqNullSafe(True)
    )


def _filter_compatible_repairs(repairs: DataFrame) -> DataFrame:
    """Keep the repairs that can be applied together for each person.

    They must target different slots and leave at least one booking in each source slot.
    """
    best = first_per_key(repairs, PERSON_KEY, ["pref_rank"])
    best = best.withColumn(
        "untimed", F.when(F.col("slot").isNull(), F.col("course_id"))
    )
    best = first_per_key(
        best, [*PERSON_SLOT_KEY, "untimed"], ["pref_rank", "course_id"]
    )
    old_slot_key = ["person_id", "term", "old_slot"]
    retained_course = F.when(F.count("*") == F.max("rivals"), F.min("course_id")).alias(
        "stays"
    )
    annotated = lookup_join(
        best, best.groupBy(*old_slot_key).agg(retained_course), old_slot_key
    )
    return annotated.filter(~F.col("course_id").eqNullSafe(F.col("stays")))
