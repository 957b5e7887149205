"""Jobs that run data quality checks on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from rankseat.jobs.inputs import InputTables
from rankseat.operators import audits, integrity


def dangling_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned placements, whose person or group does not exist in their course."""
    inputs = InputTables(spark, data_dir)
    return integrity.find_orphaned_placements(
        inputs.placements, inputs.persons, inputs.course_groups
    )


def preference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusable preferences so that applicants can correct them before allocation."""
    inputs = InputTables(spark, data_dir)
    return audits.audit_preferences(inputs.persons, inputs.course_groups)


def placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons who are unplaced, placed outside their preferences or have the wrong rank."""
    inputs = InputTables(spark, data_dir)
    return audits.audit_placements(inputs.persons, inputs.placements)


def timetable_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons placed in the same time slot in multiple courses within a term."""
    inputs = InputTables(spark, data_dir)
    return audits.find_timetable_clashes(
        inputs.placements, inputs.course_groups, inputs.courses
    )
