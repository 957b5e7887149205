"""Group membership outputs: member lists, rosters and the text report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankseat.functions.preferences import count_preferences_met
from rankseat.functions.text import strip
from rankseat.keys import COURSE_KEY, GROUP_KEY, PERSON_KEY
from rankseat.operators.occupancy import (
    group_sizes,
    is_overfull,
    join_placements_to_persons,
)
from rankseat.plans.rows import union_all
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import has_hot_key, lookup_join, number_rows, task_rows

ROSTER_PAGE_SIZE = 1_000

# Report line formats. Consumers match SATISFACTION_LINE exactly, so do not fix its spelling.
GROUP_HEADING = "== (%d) %s =="
MEMBER_WITH_RANK = "%d (%s)"
OVERFULL_HEADING = "== Overfull groups =="
CAPACITY_LINE = "group member maximum: %d"
SATISFACTION_LINE = "preferences sastisfied: %d/%d/%d"

_REPORT_SORT_COLUMNS = ["section", "level_1", "level_2", "level_3"]


def list_groups(groups: DataFrame) -> DataFrame:
    """Return the groups with leading and trailing whitespace stripped from their names."""
    return groups.withColumn("group_name", strip(F.col("group_name")))


def list_group_members(placements: DataFrame, persons: DataFrame) -> DataFrame:
    """List each group's members, with ``position`` ordered by person id.

    Unlisted groups are included. Placements with no matching person are dropped.
    """
    numbered = _number_members(placements, persons.select(*PERSON_KEY, "name"))
    return numbered.select(*GROUP_KEY, "position", "person_id", "name", "pref_rank")


def build_roster_pages(
    groups: DataFrame,
    placements: DataFrame,
    persons: DataFrame,
    page_size: int = ROSTER_PAGE_SIZE,
) -> DataFrame:
    """Paginate each listed group's sorted member ids, up to ``page_size`` per row, to bound row size.

    A group without members has one empty page.
    """
    return _with_listed_groups(
        _paginate_members(placements, persons, page_size), groups
    ).fillna(1, "page")


def build_group_rosters(
    groups: DataFrame, placements: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return one row per listed group with all its member ids in sorted order.

    Ids are sorted within each page, so the final aggregation only concatenates completed pages.
    For groups too large for a single string, use ``build_roster_pages``.
    """
    rosters = (
        _paginate_members(placements, persons, ROSTER_PAGE_SIZE)
        .groupBy(*GROUP_KEY)
        .agg(F.sum("members").alias("members"), _concat_sorted("roster", by="page"))
    )
    return _with_listed_groups(rosters, groups)


def compute_preference_satisfaction(
    placed_persons: DataFrame, courses: DataFrame
) -> DataFrame:
    """Add the ``placed`` count and the number of preferences met at each rank to ``courses``."""
    counts = placed_persons.groupBy(*COURSE_KEY).agg(
        F.count("*").alias("placed"), *count_preferences_met()
    )
    return courses.join(counts, COURSE_KEY, "left").fillna(
        0, counts.drop(*COURSE_KEY).columns
    )


def report_lines(
    courses: DataFrame, groups: DataFrame, placements: DataFrame, persons: DataFrame
) -> DataFrame:
    """Build each course's text report as rows of ``line_no`` and ``line``.

    The report lists every group with its members, then the overfull groups by descending size, and
    ends with the capacity and the preferences met. ``courses`` must contain a row with ``capacity``
    and ``show_rank`` for every course that has groups.
    """
    placed_persons = materialize(join_placements_to_persons(placements, persons))
    return build_report_from_sizes(
        courses, group_sizes(placements, groups), placed_persons
    )


def build_report_from_sizes(
    courses: DataFrame, sizes: DataFrame, placed_persons: DataFrame
) -> DataFrame:
    """Build the same report as ``report_lines`` from precomputed inputs.

    ``sizes`` must include ``group_name`` and ``members``. ``placed_persons`` holds placements
    joined with their preference columns.
    """
    named_groups = list_groups(sizes).select(*GROUP_KEY, "group_name", "members")
    groups = materialize(lookup_join(named_groups, courses, COURSE_KEY))
    row_counts = groups.groupBy(*COURSE_KEY).agg(
        F.sum(F.col("members") + 1).alias("rows")
    )
    hot_keys = materialize(
        row_counts.filter(F.col("rows") > task_rows(groups.sparkSession))
    )
    inputs = courses, groups, placed_persons
    if hot_keys.isEmpty():
        return _build_report(*inputs, split=False)
    # Splitting a course for row numbering costs a second shuffle, so only split large reports.
    small_reports = _build_report(
        *(lookup_join(df, hot_keys, COURSE_KEY, "left_anti") for df in inputs),
        split=False,
    )
    large_reports = _build_report(
        *(lookup_join(df, hot_keys, COURSE_KEY, "left_semi") for df in inputs),
        split=True,
    )
    return small_reports.unionByName(large_reports)


def _build_report(
    courses: DataFrame, groups: DataFrame, placed_persons: DataFrame, split: bool
) -> DataFrame:
    members = lookup_join(
        placed_persons, groups.select(*GROUP_KEY, "show_rank"), GROUP_KEY, "inner"
    )
    overfull = groups.filter(is_overfull())
    totals = compute_preference_satisfaction(placed_persons, courses)

    group_id = F.col("group_id")
    person_id = F.col("person_id")
    heading = F.format_string(
        GROUP_HEADING, group_id, F.coalesce("group_name", F.lit(""))
    )
    rank = F.coalesce(F.col("pref_rank").cast("string"), F.lit("None"))
    member_with_rank = F.when(
        F.col("show_rank"), F.format_string(MEMBER_WITH_RANK, person_id, rank)
    )
    satisfaction_line = F.format_string(
        SATISFACTION_LINE, "first_met", "second_met", "third_met"
    )
    lines = union_all(
        [
            _to_report_lines(groups, heading, 1, group_id, 1),
            _to_report_lines(
                members,
                member_with_rank.otherwise(person_id.cast("string")),
                1,
                group_id,
                2,
                person_id,
            ),
            _to_report_lines(groups, F.lit(""), 1, group_id, 3),
            _to_report_lines(
                overfull.select(*COURSE_KEY).distinct(), F.lit(OVERFULL_HEADING), 2
            ),
            _to_report_lines(
                overfull, group_id.cast("string"), 3, -F.col("members"), group_id
            ),
            _to_report_lines(courses, F.format_string(CAPACITY_LINE, "capacity"), 4),
            _to_report_lines(totals, satisfaction_line, 5),
        ]
    )
    numbered = number_rows(
        lines, COURSE_KEY, _REPORT_SORT_COLUMNS, "line_no", split=split
    )
    return numbered.select(*COURSE_KEY, "line_no", "line")


def _to_report_lines(
    df: DataFrame, text: Column, *sort_keys: Column | int
) -> DataFrame:
    """Convert each row to a report line whose position in the report is given by ``sort_keys``."""
    sort_cols = (
        F.lit(value).cast("bigint").alias(name)
        for name, value in zip(_REPORT_SORT_COLUMNS, sort_keys)
    )
    return df.select(*COURSE_KEY, *sort_cols, text.alias("line"))


def _number_members(placements: DataFrame, persons: DataFrame) -> DataFrame:
    placed = placements.dropna(subset="group_id")
    is_skewed = has_hot_key(placed, GROUP_KEY)
    return number_rows(
        placed.join(persons, PERSON_KEY),
        GROUP_KEY,
        ["person_id"],
        "position",
        split=is_skewed,
    )


def _paginate_members(
    placements: DataFrame, persons: DataFrame, page_size: int
) -> DataFrame:
    return (
        _number_members(placements, persons.select(*PERSON_KEY))
        .groupBy(*GROUP_KEY, F.ceil(F.col("position") / page_size).alias("page"))
        .agg(F.count("*").alias("members"), _concat_sorted("person_id", by="position"))
    )


def _concat_sorted(value_col: str, by: str) -> Column:
    entries = F.sort_array(F.collect_list(F.struct(by, value_col)))
    return F.array_join(entries[value_col].cast("array<string>"), ",").alias("roster")


def _with_listed_groups(rosters: DataFrame, groups: DataFrame) -> DataFrame:
    named_groups = list_groups(groups).select(*GROUP_KEY, "group_name")
    return named_groups.join(rosters, GROUP_KEY, "left").fillna(
        {"members": 0, "roster": ""}
    )
