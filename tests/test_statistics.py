"""Tests for per-person statistics: null and duplicate handling, and shuffle size."""

import pytest

from rankseat.operators.statistics import summarize_person_outcomes
from rankseat.sources.tables import SCHEMAS
from tests.support.checks import assert_same_rows, settings


@pytest.fixture
def outcomes(spark):
    def compute_outcomes(applications, placements):
        persons = [
            (course, person, None, *prefs) for course, person, *prefs in applications
        ]
        return summarize_person_outcomes(
            spark.createDataFrame(persons, SCHEMAS["persons"]),
            spark.createDataFrame(
                [(*row, None) for row in placements], SCHEMAS["placements"]
            ),
        )

    return compute_outcomes


def test_outcomes_with_nulls_and_duplicate_rows(outcomes):
    applications = [
        *((course, 1, 10, 20, 30) for course in range(1, 6)),
        *[(1, 2, 10, 20, 20)] * 2,
        (1, 3, None, None, None),
        (None, 3, 10, 20, 30),
        (1, None, 10, 20, 30),
    ]
    placements = [
        *zip(range(1, 5), [1] * 4, [10, 30, 30, 40]),
        (1, 2, 20),
        (1, 2, None),
        (1, 3, None),
        (None, 3, 10),
        (1, None, 10),
        (1, 4, 10),
    ]
    assert_same_rows(
        outcomes(applications, placements),
        [
            (1, 5, 1, 2, 2, 7 / 3, False),
            (2, 4, 0, 2, 2, 2.0, True),
            (3, 2, 0, 0, 2, None, True),
            (None, 1, 0, 0, 1, None, False),
        ],
    )
    assert outcomes([], placements).isEmpty()


def test_shuffle_by_person_contains_only_outcome_counts(spark, outcomes):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        node = (
            outcomes([(1, 1, 10, 20, 30)], [(1, 1, 10)])
            ._jdf.queryExecution()
            .executedPlan()
        )
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert node.output().size() == len(
        ["person_id", "first", "second", "third", "missed"]
    )
