"""Derive preference lists from the sign-up event feed.

An event is either a submission, which replaces the entire list, or a withdrawal. Events may be
duplicated or arrive out of order. A person's latest event is determined by ``event_time``, with
ties broken by the highest ``event_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.functions.preferences import PREFERENCE_COLUMNS
from rankseat.keys import COURSE_KEY, PERSON_KEY
from rankseat.plans.rows import last_per_key, union_all
from rankseat.plans.skew import lookup_join

EVENT_RECENCY = ["event_time", "event_id"]
PERSON_VALUES = ["name", *PREFERENCE_COLUMNS]


def clear_withdrawn_preferences(events: DataFrame) -> DataFrame:
    """Set the preference columns to null on withdrawal events, where they do not apply."""
    return events.withColumns(
        {p: F.when(~F.col("withdrawn"), F.col(p)) for p in PREFERENCE_COLUMNS}
    )


def get_current_preferences(events: DataFrame) -> DataFrame:
    """Return each person's latest event from a batch or streaming DataFrame."""
    projected = events.select(
        *PERSON_KEY, "event_id", "event_time", "withdrawn", *PREFERENCE_COLUMNS
    )
    return last_per_key(
        clear_withdrawn_preferences(projected), PERSON_KEY, EVENT_RECENCY
    )


def merge_signups(persons: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert each person's latest event into ``persons``, dropping those who withdrew.

    ``change`` is ``'inserted'``, ``'updated'`` or ``'unchanged'``.
    """
    values = F.struct(*PERSON_VALUES)
    existing = persons.select(*PERSON_KEY, values.alias("stored"))
    incoming = events.select(
        *PERSON_KEY, *EVENT_RECENCY, "withdrawn", values.alias("sent")
    )
    change_type = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("sent") != F.col("stored"), "updated")
        .otherwise("unchanged")
    )
    return (
        existing.join(
            last_per_key(incoming, PERSON_KEY, EVENT_RECENCY), PERSON_KEY, "full"
        )
        .filter(~F.col("withdrawn").eqNullSafe(True))
        .withColumn("merged", F.coalesce("sent", "stored"))
        .select(*PERSON_KEY, "merged.*", change_type.alias("change"))
    )


def get_preferences_at_deadline(events: DataFrame, courses: DataFrame) -> DataFrame:
    """Return each person's ``status`` and preferences as of their course's deadline.

    ``ignored_events`` counts their distinct late events. A course without a deadline never closes.
    """
    flagged_events = _with_late_flag(events, courses)
    is_late = F.col("too_late")
    event = F.struct(*EVENT_RECENCY, "withdrawn", *PERSON_VALUES)
    latest = F.col("last")
    status = F.when(latest.isNull(), "too_late").when(latest.withdrawn, "withdrawn")
    return (
        flagged_events.groupBy(*PERSON_KEY)
        .agg(
            F.max(F.when(~is_late, event)).alias("last"),
            F.count_distinct(F.when(is_late, F.col("event_id"))).alias(
                "ignored_events"
            ),
        )
        .select(
            *PERSON_KEY,
            status.otherwise("signed_up").alias("status"),
            "last.event_id",
            *(
                F.when(~latest.withdrawn, latest[column]).alias(column)
                for column in PERSON_VALUES
            ),
            "ignored_events",
        )
    )


def merge_on_time_signups(
    persons: DataFrame, events: DataFrame, courses: DataFrame
) -> DataFrame:
    """Upsert each person's latest on-time event with its ``event_id``, dropping those who withdrew."""
    masked_values = {
        column: F.when(~F.col("withdrawn"), F.col(column)) for column in PERSON_VALUES
    }
    on_time = (
        _with_late_flag(events, courses)
        .filter(~F.col("too_late"))
        .withColumns(masked_values)
    )
    # Existing rows have a null event time and sort before any event, so the merge can deduplicate
    # the union in a single shuffle.
    combined = union_all([persons, on_time]).select(
        *PERSON_KEY, "withdrawn", *PERSON_VALUES, *EVENT_RECENCY
    )
    latest = last_per_key(combined, PERSON_KEY, EVENT_RECENCY)
    return latest.filter(~F.col("withdrawn").eqNullSafe(True)).drop(
        "withdrawn", "event_time"
    )


def _with_late_flag(events: DataFrame, courses: DataFrame) -> DataFrame:
    events_with_deadline = lookup_join(
        events, courses.select(*COURSE_KEY, "closes_at"), COURSE_KEY
    )
    is_late = F.coalesce(F.col("event_time") > F.col("closes_at"), F.lit(False))
    return events_with_deadline.withColumn("too_late", is_late)
