"""Validate course input files in bulk. Loading is all-or-nothing per course."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.functions.preferences import PREFERENCE_COLUMNS
from rankseat.keys import COURSE_KEY
from rankseat.plans.rows import union_all
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import lookup_join
from rankseat.sources.lines import (
    is_invalid_line,
    is_valid_line,
    parse_group_lines,
    parse_person_lines,
)

LINE_KEY = ["kind", "course_id", "key_id"]


class ValidationResult(NamedTuple):
    """The result of validating person and group files."""

    summary: DataFrame
    """One row per course with row counts, error counts and a ``loaded`` flag."""

    persons: DataFrame
    """Person records from the loaded courses."""

    groups: DataFrame
    """Group records from the loaded courses."""

    quarantine: DataFrame
    """The lines that caused a course to be rejected, with the ``reason``."""


def find_duplicate_ids(person_lines: DataFrame, group_lines: DataFrame) -> DataFrame:
    """Find ids duplicated across a file's valid lines, with total and distinct line counts."""
    return (
        _parse_person_and_group_lines(person_lines, group_lines)
        .filter(is_valid_line())
        .groupBy(*LINE_KEY)
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("line").alias("variants"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
        .filter(F.col("occurrences") > 1)
    )


def validate_course_files(
    person_lines: DataFrame, group_lines: DataFrame
) -> ValidationResult:
    """Parse person and group lines, rejecting any course with an invalid line or a duplicate id."""
    lines = materialize(_parse_person_and_group_lines(person_lines, group_lines))
    valid_lines = lines.filter(is_valid_line())
    duplicate_keys = materialize(
        valid_lines.groupBy(*LINE_KEY).count().filter(F.col("count") > 1)
    )

    is_person = F.col("kind") == "person"
    is_group = F.col("kind") == "group"
    summary = materialize(
        lines.groupBy(*COURSE_KEY)
        .agg(
            F.count_if(is_valid_line() & is_person).alias("person_rows"),
            F.count_if(is_valid_line() & is_group).alias("group_rows"),
            F.count_if(is_invalid_line()).alias("bad_lines"),
        )
        .join(
            duplicate_keys.groupBy(*COURSE_KEY).agg(F.count("*").alias("repeated_ids")),
            COURSE_KEY,
            "left",
        )
        .fillna(0, "repeated_ids")
        .withColumn("loaded", F.col("bad_lines") + F.col("repeated_ids") == 0)
    )

    loaded_lines = lookup_join(
        valid_lines, summary.filter(~F.col("loaded")), COURSE_KEY, "left_anti"
    )
    duplicates = lookup_join(valid_lines, duplicate_keys, LINE_KEY, "left_semi")
    quarantined = union_all(
        [
            lines.filter(is_invalid_line()),
            duplicates.withColumn("status", F.lit("repeated_id")),
        ]
    )
    key_id = F.col("key_id")
    return ValidationResult(
        summary=summary,
        persons=loaded_lines.filter(is_person).select(
            *COURSE_KEY, key_id.alias("person_id"), "name", *PREFERENCE_COLUMNS
        ),
        groups=loaded_lines.filter(is_group).select(
            *COURSE_KEY, key_id.alias("group_id"), "group_name"
        ),
        quarantine=quarantined.select(
            *person_lines.columns, "kind", F.col("status").alias("reason")
        ),
    )


def _parse_person_and_group_lines(
    person_lines: DataFrame, group_lines: DataFrame
) -> DataFrame:
    parsed_by_kind = {
        "person": parse_person_lines(person_lines),
        "group": parse_group_lines(group_lines),
    }
    return union_all(
        lines.withColumnRenamed(f"{kind}_id", "key_id").withColumn("kind", F.lit(kind))
        for kind, lines in parsed_by_kind.items()
    )
