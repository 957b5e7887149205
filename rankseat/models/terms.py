"""Time-based train/test split: train on earlier terms and hold out the latest term."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankseat.keys import COURSE_KEY
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import lookup_join


class TermSplit(NamedTuple):
    """Persons and groups for a subset of terms, limited to courses with applicants."""

    persons: DataFrame
    groups: DataFrame


def split_at_latest_term(
    persons: DataFrame, groups: DataFrame, courses: DataFrame
) -> tuple[TermSplit, TermSplit]:
    """Split the data into earlier terms and the latest term with applicants.

    Courses with a null term are excluded.
    """
    term = F.col("term")
    with_applicants = courses.join(
        persons.select(*COURSE_KEY).distinct(), COURSE_KEY, "left_semi"
    )
    course_terms = materialize(with_applicants.select(*COURSE_KEY, term))
    latest_term = course_terms.agg(F.max(term)).first()[0]

    def build_split(condition: Column) -> TermSplit:
        selected = course_terms.filter(condition)
        return TermSplit(
            *(
                lookup_join(df, selected, COURSE_KEY, "left_semi")
                for df in (persons, groups)
            )
        )

    return build_split(term < F.lit(latest_term)), build_split(
        term == F.lit(latest_term)
    )
