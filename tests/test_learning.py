"""Test models and estimates against exact solutions or by their accuracy on held-out terms."""

import math
from collections import Counter, defaultdict

import pytest

from rankseat.jobs.learning import (
    fit_group_appeal,
    forecast_group_demand,
    suggest_third_choice,
)
from rankseat.jobs.reports import approx_distinct_applicants, approx_fill_quantiles
from rankseat.sources.store import Store
from tests.support import models
from tests.support.checks import (
    assert_same_rows,
    collect_rows,
    force_distributed_solver,
)
from tests.support.data import write_tables


@pytest.fixture(params=["large_sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_appeals_match_reference(spark, data):
    fitted = {
        row[:2]: row[2:] for row in collect_rows(fit_group_appeal(spark, data.folder))
    }
    assert len(fitted) == len(data.rows("course_groups"))
    pref_lists = data.lists()
    for course, groups in data.groups().items():
        ranking_counts = Counter(
            tuple(group for group in dict.fromkeys(prefs) if group in groups)
            for prefs in pref_lists[course].values()
        )
        for group, appeal in models.fit_reference_appeals(
            ranking_counts, groups
        ).items():
            mentions = sum(
                count for ranking, count in ranking_counts.items() if group in ranking
            )
            assert fitted[course, group] == (
                mentions,
                pytest.approx(appeal, rel=0.005, abs=0),
            )
        assert sum(fitted[course, group][1] for group in groups) == pytest.approx(
            len(groups)
        )


def test_appeal_matches_reference(spark, data):
    assert_appeals_match_reference(spark, data)


def test_distributed_appeal_matches_reference(spark, awkward):
    with force_distributed_solver(spark, above=1):
        assert_appeals_match_reference(spark, awkward)


@pytest.mark.parametrize("task_rows", [10_000, 1])
def test_appeal_fit_raises_when_not_converged(spark, awkward, monkeypatch, task_rows):
    monkeypatch.setattr("rankseat.models.appeal.MAX_PASSES", 1)
    with force_distributed_solver(spark, above=task_rows), pytest.raises(
        Exception, match="not settled"
    ):
        fit_group_appeal(spark, awkward.folder)


def test_appeal_with_nearly_identical_preferences(spark, tmp_path):
    rankings = {1: [(1, 2, 3)], 2: [(1, 2, 3), (2, 1, 4), (2, 1, 3)]}
    persons = [
        (c, n, None, *rankings[c][n % len(rankings[c])])
        for c in rankings
        for n in range(50_000)
    ]
    groups = [(course, group, None) for course in rankings for group in range(6)]
    assert_appeals_match_reference(
        spark, write_tables(tmp_path, persons=persons, course_groups=groups)
    )


def get_latest_term_courses(data):
    terms = {row[0]: row[3] for row in data.rows("courses") if row[3] is not None}
    terms = {course: terms[course] for course in data.lists() if course in terms}
    return {course for course, term in terms.items() if term == max(terms.values())}


def rewrite_latest_term_persons(data, output_dir, transform):
    """Copy the persons, courses and groups, applying ``transform`` to persons in the latest term."""
    latest_courses = get_latest_term_courses(data)
    persons = [
        transform(row) if row[0] in latest_courses else row
        for row in reversed(data.rows("persons"))
    ]
    unchanged_tables = {
        table: data.rows(table) for table in ("courses", "course_groups")
    }
    return write_tables(output_dir, persons=persons, **unchanged_tables)


def test_forecast_covers_latest_term(spark, data):
    pref_lists = data.lists()
    groups = data.groups()
    expected = []
    for c in get_latest_term_courses(data):
        first_choice_counts = Counter(prefs[0] for prefs in pref_lists[c].values())
        expected += [
            (c, g, first_choice_counts[g], len(pref_lists[c]) / len(groups[c]))
            for g in groups[c]
        ]
    forecast_df = forecast_group_demand(spark, data.folder)
    assert_same_rows(forecast_df.drop("predicted"), expected)
    assert all(0 <= row[-1] < math.inf for row in collect_rows(forecast_df))


def test_forecast_beats_uniform_baseline_without_label_leakage(
    spark, large_sample, tmp_path
):
    forecast_df = forecast_group_demand(
        spark, large_sample.folder, str(tmp_path / "model")
    )
    assert "demand_model" in Store(spark, str(tmp_path / "model")).snapshot()
    rows = collect_rows(forecast_df.select("actual", "baseline", "predicted"))
    assert sum(abs(a - p) for a, _, p in rows) < 0.8 * sum(
        abs(a - b) for a, b, _ in rows
    )

    masked_data = rewrite_latest_term_persons(
        large_sample, tmp_path / "blind", lambda row: (*row[:3], 1, None, None)
    )
    masked_forecast_df = forecast_group_demand(spark, masked_data.folder)
    assert_same_rows(
        masked_forecast_df.drop("actual"), collect_rows(forecast_df.drop("actual"))
    )


def test_suggestions_are_course_groups_other_than_first_two_choices(spark, data):
    pref_lists = data.lists()
    groups = data.groups()
    expected = []
    for course in get_latest_term_courses(data):
        for person, (first, second, third) in pref_lists[course].items():
            options = groups[course] - {first, second}
            if options and len(options) == len(groups[course]) - 2:
                expected.append(
                    (course, person, len(options), third if third in options else None)
                )
    result_df = suggest_third_choice(spark, data.folder)
    assert_same_rows(result_df.drop("suggested"), expected)
    for course, person, *_, suggested in collect_rows(result_df):
        assert suggested in groups[course] - set(pref_lists[course][person][:2])


def test_suggestions_beat_random_baseline_without_label_leakage(
    spark, large_sample, tmp_path
):
    result_df = suggest_third_choice(spark, large_sample.folder)
    rows = collect_rows(result_df.select("options", "actual", "suggested").dropna())
    assert sum(a == s for _, a, s in rows) > 2 * sum(
        1 / option_count for option_count, _, _ in rows
    )

    masked_data = rewrite_latest_term_persons(
        large_sample, tmp_path, lambda row: (*row[:5], None)
    )
    masked_result_df = suggest_third_choice(spark, masked_data.folder)
    assert_same_rows(
        masked_result_df.drop("actual"), collect_rows(result_df.drop("actual"))
    )


def test_predictions_without_training_data(spark, tmp_path):
    data = write_tables(
        tmp_path,
        courses=[(1, None, None, "2025-1", None, None, None)],
        course_groups=[(1, 1, None), (1, 2, ""), (1, 50, "Sunday " * 500)],
        persons=[(1, person, None, 1, 2, None) for person in range(3)],
    )
    assert (
        collect_rows(forecast_group_demand(spark, data.folder).select("predicted"))
        == [(1.0,)] * 3
    )
    assert (
        collect_rows(suggest_third_choice(spark, data.folder).select("suggested"))
        == [(50,)] * 3
    )


def get_term_and_faculty_labels(data):
    labels = {
        row[0]: (row[3] or "unknown", row[2] or "unknown")
        for row in data.rows("courses")
    }
    return defaultdict(lambda: ("unknown", "unknown"), labels)


def test_approx_distinct_applicants_within_tolerance(spark, data):
    labels = get_term_and_faculty_labels(data)
    person_ids = defaultdict(list)
    for course, person, *_ in data.rows("persons"):
        term, faculty = labels[course]
        for key in (
            ("faculty", term, faculty),
            ("term", term, "all"),
            ("total", "all", "all"),
        ):
            person_ids[key].append(person)
    rows = collect_rows(approx_distinct_applicants(spark, data.folder))
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, len(person_ids[key])) for key in person_ids
    )
    for *key, _, applicant_count in rows:
        assert applicant_count == pytest.approx(
            len(set(person_ids[tuple(key)])), rel=0.03, abs=1
        )


def test_approx_fill_quantiles_within_tolerance(spark, data):
    labels = get_term_and_faculty_labels(data)
    capacities = data.capacities()
    fill_rates = defaultdict(list)
    group_sizes = Counter((row[0], row[2]) for row in data.rows("placements"))
    for course, group, _ in data.rows("course_groups"):
        fill_rates[labels[course][0]].append(
            group_sizes[course, group] / capacities[course]
        )
    rows = collect_rows(approx_fill_quantiles(spark, data.folder))
    assert sorted(row[:3] for row in rows) == [
        (term, p, len(fill_rates[term]))
        for term in sorted(fill_rates)
        for p in (10, 25, 50, 75, 90, 99)
    ]
    for term, percentile, count, fill_rate in rows:
        low = count * (percentile - 1) // 100
        high = math.ceil(count * (percentile + 1) / 100)
        assert fill_rate in sorted(fill_rates[term])[max(low - 1, 0) : high]
