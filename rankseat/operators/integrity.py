"""Primary key and referential integrity checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.keys import COURSE_KEY, GROUP_KEY, PERSON_KEY
from rankseat.plans.skew import lookup_join

_MAX_ERROR_EXAMPLES = 5


class KeyViolationError(ValueError):
    """Raised when a person or group id is null or duplicated within its course."""


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their ``occurrences``."""
    has_null = F.array_contains(
        F.array(*(F.isnull(column) for column in key_cols)), True
    )
    counts = df.groupBy(*key_cols).agg(F.count("*").alias("occurrences"))
    return counts.filter((F.col("occurrences") > 1) | has_null)


def require_unique_keys(persons: DataFrame, groups: DataFrame) -> None:
    """Raise ``KeyViolationError`` with a few examples if any key is null or duplicated."""

    def select_keys(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"), *COURSE_KEY, F.col(f"{kind}_id").alias("id")
        )

    all_keys = select_keys(persons, "person").unionByName(select_keys(groups, "group"))
    if violations := find_key_violations(all_keys, all_keys.columns).take(
        _MAX_ERROR_EXAMPLES
    ):
        details = ", ".join(
            f"{row.kind} {row.id} of course {row.course_id}" for row in violations
        )
        raise KeyViolationError(f"Null or repeated keys, such as {details}.")


def find_orphaned_placements(
    placements: DataFrame, persons: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return one row per foreign key violation, with a ``reason`` of ``'person'`` or ``'group'``.

    A null ``group_id`` references no group, so it is not a violation.
    """
    foreign_keys = placements.select(*PERSON_KEY, "group_id")
    missing_person = foreign_keys.join(persons, PERSON_KEY, "left_anti")
    missing_group = lookup_join(
        foreign_keys.dropna(subset="group_id"), groups, GROUP_KEY, "left_anti"
    )
    return missing_person.withColumn("reason", F.lit("person")).unionByName(
        missing_group.withColumn("reason", F.lit("group"))
    )
