"""Join course settings onto DataFrames, using defaults where settings are missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.keys import COURSE_KEY
from rankseat.plans.rows import union_all
from rankseat.plans.skew import lookup_join

DEFAULT_CAPACITY = 20
UNKNOWN = "unknown"


def with_capacity(df: DataFrame, courses: DataFrame) -> DataFrame:
    """Add ``capacity``, the maximum group size for the row's course."""
    return _with_defaults(df, courses, capacity=DEFAULT_CAPACITY)


def with_report_settings(
    df: DataFrame,
    courses: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    show_rank: bool = False,
) -> DataFrame:
    """Add the course's ``capacity`` and ``show_rank``, defaulting to the given values."""
    return _with_defaults(df, courses, capacity=capacity, show_rank=show_rank)


def with_term_and_faculty(df: DataFrame, courses: DataFrame) -> DataFrame:
    """Add ``term`` and ``faculty``, defaulting to ``'unknown'``."""
    return _with_defaults(df, courses, term=UNKNOWN, faculty=UNKNOWN)


def get_distinct_courses(*tables: DataFrame) -> DataFrame:
    """Return the distinct course keys across all ``tables``."""
    return union_all(table.select(*COURSE_KEY) for table in tables).distinct()


def rekey_as_courses(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Treat each distinct value of ``by`` as a course, or all rows as one if ``by`` is empty.

    Operators only use ``course_id`` in comparisons, so it can be a struct of any columns.
    """
    return df.withColumn("course_id", F.struct(*by) if by else F.lit(0).cast("bigint"))


def _with_defaults(df: DataFrame, courses: DataFrame, **defaults: object) -> DataFrame:
    joined = lookup_join(df, courses.select(*COURSE_KEY, *defaults), COURSE_KEY)
    return joined.withColumns(
        {name: F.coalesce(name, F.lit(v)) for name, v in defaults.items()}
    )
