"""Jobs that parse and validate raw person and group file lines staged in tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankseat.jobs.inputs import InputTables
from rankseat.operators.intake import find_duplicate_ids
from rankseat.plans.scratch import materialize
from rankseat.sources.lines import (
    is_invalid_line,
    is_blank_line,
    parse_group_lines,
    parse_person_lines,
)
from rankseat.sources.store import Store


def read_person_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse person lines into typed rows and flag invalid ones.

    Writes the invalid rows, with their raw text, to ``quarantine``.
    """
    parsed = parse_person_lines(InputTables(spark, data_dir).person_lines)
    return _quarantine_bad_lines(parsed, Store(spark, output_dir))


def read_group_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse group lines into typed rows and flag invalid ones.

    Writes the invalid rows, with their raw text, to ``quarantine``.
    """
    parsed = parse_group_lines(InputTables(spark, data_dir).group_lines)
    return _quarantine_bad_lines(parsed, Store(spark, output_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate ids in a course's files that would cause its load to fail."""
    inputs = InputTables(spark, data_dir)
    return find_duplicate_ids(inputs.person_lines, inputs.group_lines)


def _quarantine_bad_lines(parsed: DataFrame, store: Store) -> DataFrame:
    parsed = materialize(
        parsed.withColumn("line", F.when(is_invalid_line(), F.col("line")))
    )
    invalid_lines = parsed.filter(is_invalid_line())
    store.write(
        "quarantine", invalid_lines.select("line_id", "course_id", "line", "status")
    )
    return parsed.filter(~is_blank_line()).drop("line")
