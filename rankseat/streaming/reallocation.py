"""Maintain a provisional allocation from the sign-up event stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rankseat.allocation.engine import allocate
from rankseat.keys import COURSE_KEY
from rankseat.operators.signups import get_current_preferences
from rankseat.operators.updates import PLACEMENT_COLUMNS
from rankseat.plans.rows import union_all
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import lookup_join
from rankseat.sources.store import Store, Transaction
from rankseat.sources.tables import SCHEMAS
from rankseat.streaming.sink import commit_each_batch

_TABLES = {
    "preferences": (
        "course_id bigint, person_id bigint, event_id bigint, event_time timestamp, "
        "withdrawn boolean, pref_1 bigint, pref_2 bigint, pref_3 bigint"
    ),
    "placements": SCHEMAS["placements"],
}


def reallocate_courses(
    events: DataFrame, store: Store, groups: DataFrame
) -> DataStreamWriter:
    """Maintain the ``placements`` table by fully reallocating the courses in each micro-batch."""
    return commit_each_batch(
        events, store, _TABLES, partial(_process_batch, groups=groups)
    )


def _process_batch(
    batch: DataFrame, transaction: Transaction, groups: DataFrame
) -> None:
    affected_courses = materialize(batch.select(*COURSE_KEY).distinct())
    stored_preferences = transaction.read_matching(
        "preferences", affected_courses, COURSE_KEY
    )
    latest_preferences = get_current_preferences(union_all([stored_preferences, batch]))
    persons = transaction.upsert("preferences", latest_preferences, COURSE_KEY).filter(
        ~F.col("withdrawn")
    )

    allocation = allocate(
        persons,
        lookup_join(groups, affected_courses, COURSE_KEY, "left_semi"),
        check_keys=False,
    )
    placements = allocation.placements().select(*PLACEMENT_COLUMNS)
    transaction.upsert("placements", placements, COURSE_KEY, clear=affected_courses)
