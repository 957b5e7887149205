"""Jobs that report on the stored placements."""

from pyspark.sql import DataFrame, SparkSession

from rankseat.jobs.inputs import InputTables
from rankseat.keys import COURSE_KEY
from rankseat.operators import occupancy, rosters, statistics
from rankseat.operators.courses import get_distinct_courses, with_report_settings
from rankseat.plans.skew import number_rows
from rankseat.sources.store import Store
from rankseat.sources.text_files import Layout, save_reports


def list_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offered groups in timetable order, with normalized names."""
    groups = rosters.list_groups(InputTables(spark, data_dir).course_groups)
    return number_rows(groups, COURSE_KEY, ["group_id"], "position")


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members of each non-empty listed group, largest first."""
    inputs = InputTables(spark, data_dir)
    return occupancy.rank_occupied_groups(
        occupancy.group_sizes(inputs.placements, inputs.course_groups)
    )


def overfull_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the groups that exceed their capacity, largest first."""
    return occupancy.rank_overfull_groups(InputTables(spark, data_dir).sizes).drop(
        "capacity"
    )


def available_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the groups with spare capacity, least occupied first."""
    return occupancy.rank_available_groups(InputTables(spark, data_dir).sizes).drop(
        "capacity"
    )


def group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's numbered member list with names and preference ranks."""
    inputs = InputTables(spark, data_dir)
    return rosters.list_group_members(inputs.placements, inputs.persons)


def group_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one roster per listed group, including empty groups."""
    inputs = InputTables(spark, data_dir)
    return rosters.build_group_rosters(
        inputs.course_groups, inputs.placements, inputs.persons
    )


def roster_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the rosters to support groups too large for a single row."""
    inputs = InputTables(spark, data_dir)
    return rosters.build_roster_pages(
        inputs.course_groups, inputs.placements, inputs.persons
    )


def preference_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the persons placed in their first, second and third choice per course."""
    inputs = InputTables(spark, data_dir)
    courses = get_distinct_courses(inputs.courses, inputs.placements)
    return rosters.compute_preference_satisfaction(inputs.placed, courses)


def write_course_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: Layout = Layout.BUNDLES,
) -> DataFrame:
    """Write each course's text report: rosters, overfull groups, capacity and preferences met.

    Overwrites the ``report_lines`` table and the text files in ``reports``.
    """
    inputs = InputTables(spark, data_dir)
    groups = inputs.course_groups
    placements = inputs.placements
    courses = with_report_settings(
        get_distinct_courses(groups, placements), inputs.courses
    )
    lines = rosters.report_lines(courses, groups, placements, inputs.persons)
    with Store(spark, output_dir).transaction() as transaction:
        return save_reports(transaction, lines, layout)


def satisfaction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up preference satisfaction by term and faculty, with totals."""
    inputs = InputTables(spark, data_dir)
    return statistics.satisfaction_rollup(
        inputs.persons, inputs.placements, inputs.courses
    )


def person_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each person's outcomes across courses to identify repeatedly unmet preferences."""
    inputs = InputTables(spark, data_dir)
    return statistics.summarize_person_outcomes(inputs.persons, inputs.placements)


def approx_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct applicants per faculty, per term and overall."""
    inputs = InputTables(spark, data_dir)
    return statistics.approx_distinct_applicants(inputs.persons, inputs.courses)


def approx_fill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of group fill rates per term."""
    inputs = InputTables(spark, data_dir)
    return statistics.approx_fill_quantiles(inputs.sizes, inputs.courses)
