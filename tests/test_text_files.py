"""Tests for text file ingestion and reports. All names, IDs and malformed lines are synthetic."""

import csv
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rankseat.cli import EXIT_BAD_INPUT, EXIT_COURSES_REJECTED, main
from rankseat.functions.text import split_fields, strip, unquote
from rankseat.jobs.files import FileSettings, allocate_from_files, load_course_files
from rankseat.jobs.reports import group_sizes, write_course_reports
from rankseat.sources.lines import parse_group_lines, parse_person_lines
from rankseat.sources.store import Store
from rankseat.sources.tables import Tables
from rankseat.sources.text_files import Layout, read_lines, write_lines
from tests.support import models
from tests.support.checks import (
    force_large_data_paths,
    assert_same_rows,
    collect_rows,
    settings,
)
from tests.support.data import write_tables

PERSON_LINES = {
    "A b ;1;1;2;3": ("ok", "A b ", 1, 1, 2, 3),
    "B;2;1;2;3;extra": ("ok", "B", 2, 1, 2, 3),
    '; +07 ;"-1";x;': ("ok", "", 7, -1, None, None),
    "C;3;4.0;٣;9223372036854775808": ("ok", "C", 3, None, None, None),
    '"E;""x""" y"z;5;1;2;3': ("ok", 'E;"x" y"z', 5, 1, 2, 3),
    "D;4;1;2": ("short", *[None] * 5),
    '"open;4;1;2;3': ("short", *[None] * 5),
    "name;id;a;b;c": ("bad_id", *[None] * 5),
    "F;\t6;1;2;3": ("bad_id", *[None] * 5),
    "": ("blank", *[None] * 5),
    None: ("blank", *[None] * 5),
}
GROUP_LINES = {
    "Lab, early ;1": ("ok", "Lab, early ", 1),
    "Lab": ("short", None, None),
    "Lab;1;": ("long", None, None),
    "Lab;": ("bad_id", None, None),
}


def create_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def write_files(base_dir: Path, **courses_by_kind: dict[int, list[str]]) -> str:
    for kind, courses in courses_by_kind.items():
        for course, lines in courses.items():
            path = base_dir / kind / f"course_id={course}" / "list.csv"
            path.parent.mkdir(parents=True)
            path.write_text(
                "".join(f"{line}\r\n" for line in lines), encoding="utf-8", newline=""
            )
    return str(base_dir)


def read_part_files(directory: str) -> str:
    return "".join(
        part.read_text(encoding="utf-8")
        for part in sorted(Path(directory).glob("part-*"))
    )


@pytest.mark.parametrize(
    ("parse", "cases"),
    [(parse_person_lines, PERSON_LINES), (parse_group_lines, GROUP_LINES)],
)
def test_parses_lines_into_status_and_typed_values(spark, parse, cases):
    assert_same_rows(
        parse(create_lines_df(spark, cases)), [(line, *cases[line]) for line in cases]
    )


def test_field_parsing_matches_lenient_csv_reader(spark):
    rng = random.Random(0)
    lines = ["".join(rng.choices('""";;;aa ,\\é', k=n % 14 + 1)) for n in range(3000)]
    lines.append('"' + 'x"";' * 30_000 + '";end')
    fields = F.transform(split_fields(F.col("line")), unquote)
    for line, values in collect_rows(
        create_lines_df(spark, lines).select("line", fields)
    ):
        assert values == next(csv.reader([line], delimiter=";"))


def test_strip_removes_leading_and_trailing_unicode_whitespace(spark):
    expected = "a" + " " * 200_000 + "b"
    padded_df = create_lines_df(spark, [f"\t  {expected}　\n"])
    assert collect_rows(padded_df.select(strip(F.col("line")))) == [(expected,)]


@pytest.mark.parametrize("layout", [Layout.FOLDERS, Layout.BUNDLES])
def test_write_and_read_lines_round_trip(spark, awkward, tmp_path, layout):
    path = str(tmp_path / "lines")
    write_lines(Tables(spark, awkward.folder).person_lines, "line_id", path, layout)
    expected = [
        (course, line or "") for _, course, line in awkward.rows("person_lines")
    ]
    assert_same_rows(read_lines(spark.read, path, layout), expected)


@pytest.mark.parametrize("layout", [Layout.FOLDERS, Layout.BUNDLES])
def test_read_lines_raises_on_missing_course_id(spark, tmp_path, layout):
    (tmp_path / "stray.csv").write_text("Ada;1;1;2;3\n")
    with pytest.raises(PySparkException, match="No course for a line"):
        read_lines(spark.read, str(tmp_path), layout).collect()


def test_reports_preserve_line_order_across_part_files(spark, awkward, tmp_path):
    with force_large_data_paths(spark), settings(
        spark, {"spark.sql.shuffle.partitions": 16}
    ):
        lines_df = write_course_reports(
            spark, awkward.folder, str(tmp_path), Layout.FOLDERS
        )
    (reports_dir,) = Store(spark, str(tmp_path)).snapshot().paths("reports")
    expected = defaultdict(str)
    for course, _, line in sorted(collect_rows(lines_df)):
        expected[course] += f"{line}\n"
    assert len(list(Path(reports_dir).glob("course_id=0/part-*"))) > 2
    assert {
        course: read_part_files(f"{reports_dir}/course_id={course}")
        for course in expected
    } == expected


def test_allocate_from_files_builds_reports_and_rejects_invalid_courses(
    spark, awkward, tmp_path
):
    prefs = awkward.lists()
    groups = awkward.groups()
    capacities = awkward.capacities()
    group_names = {
        c: {g: f" Room, no. {g}\t" for g in groups[c]} for c in {*prefs, *groups}
    }
    person_lines = {
        c: [";".join(map(str, ("Ada", p, *choices))) for p, choices in prefs[c].items()]
        for c in group_names
    }
    input_dir = write_files(
        tmp_path / "in",
        persons=person_lines | {500: ["A;1;1;2;3", "B;01;1;2;3"], 501: ["A;1;1;2;3"]},
        groups={c: [f"{n};{g}" for g, n in group_names[c].items()] for c in group_names}
        | {501: ["name;id"]},
    )
    store = Store(spark, str(tmp_path / "out"))
    courses_df = Tables(spark, awkward.folder).courses
    lines_df = allocate_from_files(
        spark, input_dir, store.folder, FileSettings(), courses_df
    )

    show_rank_courses = {row[0] for row in awkward.rows("courses") if row[5]}
    outcomes = models.allocate_all(
        awkward, {course: prefs[course] for course in group_names}
    )
    expected = [
        (c, line_number, line)
        for c, outcome in outcomes.items()
        for line_number, line in enumerate(
            models.build_report(
                group_names[c], outcome, prefs[c], capacities[c], c in show_rank_courses
            ),
            start=1,
        )
    ]
    assert_same_rows(lines_df, expected)
    assert_same_rows(store.read("placements"), models.placement_rows(outcomes))
    expected_rejections = [
        (500, "person", "repeated_id", 2),
        (501, "group", "bad_id", 1),
    ]
    assert_same_rows(store.read("rejected_courses"), expected_rejections)


def test_reload_overwrites_only_successfully_loaded_courses(spark, tmp_path):
    store = Store(spark, str(tmp_path / "out"))
    first_dir = write_files(
        tmp_path / "first",
        persons={
            1: ["A;1;1;2;3", "B;2;;2;3"],
            2: ["C;3;1;2;3"],
            3: ["D;4;9;2;3"],
            4: ["short"],
        },
        groups={1: ["Lab;1"], 2: ["Hall;1"]},
    )
    load_course_files(spark, first_dir, store.folder)
    second_dir = write_files(
        tmp_path / "second", persons={1: ["E;5;;;"], 2: ["x;y;;;"], 4: ["F;6;2;;"]}
    )
    summary_df = load_course_files(spark, second_dir, store.folder)

    assert_same_rows(
        summary_df,
        [(1, 1, 0, 0, 0, True, 1), (2, 0, 0, 1, 0, False, 0), (4, 1, 0, 0, 0, True, 1)],
    )
    expected_placements = [(1, 5, None, 1), (2, 3, 1, 1), (3, 4, 9, 1), (4, 6, 2, 1)]
    assert_same_rows(store.read("placements"), expected_placements)
    assert_same_rows(
        store.read("persons").select("name"), [("E",), ("C",), ("D",), ("F",)]
    )
    assert_same_rows(store.read("course_groups"), [(2, 1, "Hall")])
    assert_same_rows(store.read("quarantine"), [(2, "x;y;;;", "person", "bad_id")])


def test_cli_generates_report_from_person_and_group_files(spark, tmp_path, capsys):
    (tmp_path / "p.csv").write_text(
        "A;30;1;2;3\nB;20;1;3;3\nC;10;1;3;3\nD;5;1;3;3\nE;40;2;1;3\n"
    )
    (tmp_path / "g.csv").write_text("Late;2\nEarly, Hall ;1\nUnwanted;3\n")
    command = ["allocate", "--input", str(tmp_path), "--output", str(tmp_path / "out")]
    command += "--layout single --persons p.csv --groups g.csv --capacity 2 --show-rank".split()

    assert main(command) == 0
    assert read_part_files(capsys.readouterr().out.strip()) == (
        "== (1) Early, Hall ==\n5 (1)\n10 (1)\n20 (1)\n\n"
        "== (2) Late ==\n30 (2)\n40 (1)\n\n"
        "== (3) Unwanted ==\n\n"
        "== Overfull groups ==\n1\n"
        "group member maximum: 2\npreferences sastisfied: 4/1/0\n"
    )

    (tmp_path / "g.csv").write_text("name;id\n")
    assert main(command) == EXIT_COURSES_REJECTED
    assert read_part_files(capsys.readouterr().out.strip()) == ""
    assert main(command[:5]) == EXIT_BAD_INPUT


def test_jobs_read_upstream_output_from_shared_directory(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", courses=[(1, None, None, None, 2, None, None)]
    ).folder
    person_lines = {1: ["A;1;1;2;3", "B;2;1;2;3", "C;3;1;2;3", "D;4;2;1;3"]}
    input_dir = write_files(
        tmp_path / "in", persons=person_lines, groups={1: ["Lab;1", "Hall;2"]}
    )

    assert main(["load", "--input", input_dir, "--output", data_dir]) == 0
    assert_same_rows(
        group_sizes(spark, data_dir).select("group_id", "members"), [(1, 3), (2, 1)]
    )
    assert (
        main(["run", "allocate_courses", "--data", data_dir, "--output", data_dir]) == 0
    )
    assert_same_rows(
        group_sizes(spark, data_dir).select("group_id", "members"), [(1, 2), (2, 2)]
    )
