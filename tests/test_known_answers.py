"""End-to-end allocation tests against known results, for the single-task and distributed solvers."""

import os
from pathlib import Path

import pytest

from rankseat.allocation.engine import AllocationMode, allocate
from rankseat.jobs.files import FileSettings, allocate_from_files
from rankseat.jobs.inputs import InputTables
from rankseat.operators.rosters import compute_preference_satisfaction
from rankseat.sources.store import Store
from rankseat.sources.text_files import Layout
from tests.support.checks import assert_same_rows, force_distributed_solver
from tests.support.data import write_tables

# Each entry is (preference list, expected group, expected rank). Groups 1 to 14 are in course_groups,
# and 13 and 14 stay empty. Persons with the first six lists move out of group 1, one list per phase.
LADDER = [
    ((1, 2, 13), 2, 2),
    ((1, 3, 13), 3, 2),
    ((1, 13, 5), 5, 3),
    ((1, 6, 13), 6, 2),
    ((1, 13, 8), 8, 3),
    ((1, 13, 10), 10, 3),
    ((3, 4, 13), 4, 2),
    ((6, 13, 7), 7, 3),
    ((8, 9, 13), 9, 2),
    ((10, 13, 11), 11, 3),
    ((12, 12, 12), 12, 1),
    ((99, 2, 5), 99, 1),
    *(((group, 13, 14), group, 1) for group in (1, 1, *range(1, 12))),
]
PERSONS_PER_LIST = 6


@pytest.fixture(params=[10_000, 100], ids=["in_task", "across_tasks"])
def either_path(spark, request):
    with force_distributed_solver(spark, above=request.param):
        yield


@pytest.mark.parametrize("mode", AllocationMode)
def test_every_phase_moves_persons_from_same_overfull_group(
    spark, tmp_path, either_path, mode
):
    person_cases = list(enumerate(LADDER * PERSONS_PER_LIST))
    data = write_tables(
        tmp_path,
        persons=[(1, person, None, *prefs) for person, (prefs, _, _) in person_cases],
        course_groups=[(1, group, None) for group in range(1, 15)],
        courses=[(1, None, None, None, 2 * PERSONS_PER_LIST, None, None)],
    )
    inputs = InputTables(spark, data.folder)
    result = allocate(inputs.persons, inputs.groups, mode)
    placements_df = result.placements()
    seats_df = placements_df.select("person_id", "group_id", "pref_rank")
    assert_same_rows(seats_df, [(person, *seat) for person, (_, *seat) in person_cases])
    assert_same_rows(
        result.picks.groupBy("phase").count(),
        [(phase, PERSONS_PER_LIST) for phase in range(1, 7)],
    )
    satisfaction_df = compute_preference_satisfaction(
        placements_df, inputs.courses.select("course_id")
    ).drop("course_id")
    assert_same_rows(
        satisfaction_df,
        [tuple(PERSONS_PER_LIST * list_count for list_count in (25, 15, 6, 6))],
    )


def test_report_matches_golden_file_byte_for_byte(spark, tmp_path, either_path):
    paths = [
        os.environ.get(f"KNOWN_{name}_FILE") for name in ("PERSONS", "GROUPS", "REPORT")
    ]
    if not all(path and Path(path).exists() for path in paths):
        pytest.skip("Set KNOWN_PERSONS_FILE, KNOWN_GROUPS_FILE and KNOWN_REPORT_FILE.")
    persons_path, groups_path, report_path = (Path(path).resolve() for path in paths)
    input_dir = os.path.commonpath([persons_path.parent, groups_path.parent])
    relative_paths = (
        str(path.relative_to(input_dir)) for path in (persons_path, groups_path)
    )
    allocate_from_files(
        spark, input_dir, str(tmp_path), FileSettings(Layout.SINGLE, *relative_paths)
    )
    (output_dir,) = Store(spark, str(tmp_path)).snapshot().paths("reports")
    part_files = sorted(Path(output_dir).glob("part-*"))
    assert (
        b"".join(part_file.read_bytes() for part_file in part_files)
        == report_path.read_bytes()
    )
