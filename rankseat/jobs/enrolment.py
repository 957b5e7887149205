"""End-to-end job that closes enrolment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankseat.allocation.engine import allocate
from rankseat.jobs.inputs import InputTables
from rankseat.keys import GROUP_KEY
from rankseat.operators.courses import (
    get_distinct_courses,
    with_capacity,
    with_report_settings,
)
from rankseat.operators.occupancy import group_sizes, is_overfull
from rankseat.operators.rosters import build_report_from_sizes
from rankseat.operators.signups import merge_on_time_signups
from rankseat.operators.updates import (
    PLACEMENT_COLUMNS,
    apply_move_orders,
    drop_removed,
)
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import lookup_join
from rankseat.sources.store import Store
from rankseat.sources.text_files import Layout, save_reports


def close_enrolment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: Layout = Layout.BUNDLES,
) -> DataFrame:
    """Merge on-time sign-ups, apply removals, allocate, apply move orders and publish the results.

    Writes ``persons``, ``course_groups``, ``placements``, ``report_lines`` and the ``reports`` text
    files in one transaction. Returns each placement with its source ``event_id`` and ``move_id``,
    and a ``status``: ``'seated'``, ``'overfull'``, or ``'no_seat'`` if not in a listed group.
    """
    inputs = InputTables(spark, data_dir)
    persons = merge_on_time_signups(
        inputs.persons, inputs.signup_events, inputs.courses
    )
    persons = materialize(drop_removed(persons, inputs.removals, "person_id"))
    with Store(spark, output_dir).transaction() as transaction:
        transaction.write("persons", persons.drop("event_id"))
        groups = drop_removed(inputs.course_groups, inputs.removals, "group_id")
        groups = with_capacity(
            transaction.write("course_groups", groups), inputs.courses
        )
        allocated = allocate(persons.drop("name"), groups).placements()
        placed = materialize(apply_move_orders(allocated, inputs.move_orders))
        transaction.write("placements", placed.select(*PLACEMENT_COLUMNS))

        sizes = materialize(group_sizes(placed, groups))
        courses = materialize(
            with_report_settings(get_distinct_courses(sizes, placed), inputs.courses)
        )
        save_reports(
            transaction, build_report_from_sizes(courses, sizes, placed), layout
        )

    status = F.when(F.col("members").isNull(), "no_seat").when(
        is_overfull(), "overfull"
    )
    return lookup_join(placed, sizes, GROUP_KEY).select(
        *PLACEMENT_COLUMNS,
        "event_id",
        "move_id",
        status.otherwise("seated").alias("status")
    )
