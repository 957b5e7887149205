"""On-disk test datasets. All names, IDs and malformed lines are synthetic."""

import random
from collections import defaultdict
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rankseat.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
MAX_BIGINT = 2**63 - 1
UNLISTED = [99, 98]
RECORDED_RANKS = [1, 1, 2, 3, 0, None]
GROUP_NAMES = [
    None,
    "",
    ", no slot",
    "Monday 09:30, Hall",
    " MONDAY 09:30\t, Annex　",
    " monday 09:30 ",
    "Ämter 11:15",
    "ämter 11:15, 100% %d",
]
PERSON_NAMES = [None, "", "Ada ", 'O"Nei;l', "李"]
EDGE_CASE_PERSON_LINES = [
    None,
    "",
    " ",
    "name;id;a;b;c",
    "short;1;2;3",
    ";;;;",
    '"open;7;1;2;3',
    '"E;""x""" y"z;+08 ;"1";"2"3;4;extra',
    'in"side; 8;1.0;٣;9223372036854775808',
    f"edge;{-MAX_BIGINT - 1};\t1;;-0",
    "feed;9 ;1;2;3",
]
EDGE_CASE_GROUP_LINES = [
    None,
    "",
    "alone",
    "a;1;",
    "name;id",
    '"Lab; late" ;" 01"',
    ";1",
]


@dataclass(frozen=True)
class DataSet:
    """A directory of Parquet input tables."""

    folder: str

    def rows(self, table: str) -> list[tuple]:
        return to_tuples(pq.read_table(f"{self.folder}/{table}.parquet"))

    def by_course(self, table: str) -> dict[int, list[tuple]]:
        """Group rows by their leading course ID column, dropping it from each row."""
        grouped = defaultdict(list)
        for course, *values in self.rows(table):
            grouped[course].append(tuple(values))
        return grouped

    def groups(self) -> dict[int, set[int]]:
        groups = self.by_course("course_groups")
        return defaultdict(
            set, {course: {row[0] for row in groups[course]} for course in groups}
        )

    def lists(self) -> dict[int, dict[int, tuple]]:
        """Return each person's three preferences, keyed by course and person."""
        persons = self.by_course("persons")
        return defaultdict(
            dict, {c: {row[0]: row[2:] for row in persons[c]} for c in persons}
        )

    def capacities(self) -> dict[int, int]:
        return defaultdict(
            lambda: 20, {row[0]: row[4] or 20 for row in self.rows("courses")}
        )

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as conn:
            for table in SCHEMAS:
                conn.execute(
                    f"CREATE VIEW {table} AS FROM '{self.folder}/{table}.parquet'"
                )
            return pa.table(conn.sql(query))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values()))


def to_arrow(table: str, rows: list[tuple]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    schema = pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in fields)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: list[tuple]) -> DataSet:
    """Write every input table as Parquet, leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            to_arrow(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return DataSet(str(folder))


def make_timestamp(minutes: int) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def generate_edge_case_tables(seed: int, courses: int = 30) -> dict[str, list[tuple]]:
    """Generate small, oversubscribed courses with ties, nulls, duplicates and invalid foreign keys.

    The data is skewed: course 0 holds about a third of all rows.
    """
    rng = random.Random(seed)
    tables = defaultdict(list)
    for course in range(courses):
        size = courses * 10 if course == 0 else rng.choice([0, 1, 10, 25, 30, 40])
        _add_course(tables, rng, course if course % 7 else -course, size)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _add_course(
    tables: dict[str, list], rng: random.Random, course: int, size: int
) -> None:
    capacity = 9 if course == 0 else rng.choice([1, 2, 3, 3, 4, 5, None])
    group_count = size // (capacity or 20) + rng.randint(0, 2)
    groups = rng.sample([-MAX_BIGINT, MAX_BIGINT, *range(-1, group_count)], group_count)
    people = rng.sample([-MAX_BIGINT, MAX_BIGINT, *range(-1, size + 10)], size + 3)
    candidate_groups = [*groups, *UNLISTED, None]
    weights = [*(rng.choice([0.2, 1, 1, 1.5, 3]) for _ in groups), 0.6, 0.2, 0.4]

    def sample_group() -> int | None:
        return rng.choices(candidate_groups, weights)[0]

    def sample_target() -> tuple:
        return rng.choice(candidate_groups[:-1]), rng.choice([1, 2, 3, None])

    def add_row(table: str, *values: object, copies: int = 1) -> None:
        tables[table].extend([(len(tables[table]), course, *values)] * copies)

    if course == 0 or rng.random() < 0.9:
        labels = rng.choice(["Arts", "all", "unknown", None]), rng.choice(
            ["1", "2", "3", None]
        )
        settings = (
            capacity,
            rng.choice([True, False, None]),
            rng.choice([make_timestamp(90), None]),
        )
        tables["courses"].append((course, "Title", *labels, *settings))
    tables["course_groups"] += [(course, g, rng.choice(GROUP_NAMES)) for g in groups]
    preferences = {
        person: (sample_group(), sample_group(), sample_group()) for person in people
    }
    seats = {
        p: rng.choice([*preferences[p], *preferences[p][:1] * 5, sample_group()])
        for p in people[1:]
    }
    tables["persons"] += [
        (course, p, rng.choice(PERSON_NAMES), *preferences[p]) for p in people[:size]
    ]
    tables["placements"] += [
        (course, *seat, rng.choice(RECORDED_RANKS)) for seat in seats.items()
    ]

    for person in people[:size]:
        add_row(
            "person_lines", ";".join(map(str, ["Ada ", person, *preferences[person]]))
        )
    for group_id in groups:
        add_row("group_lines", f"{rng.choice(GROUP_NAMES) or ''};{group_id}")
    for table, lines in (
        ("person_lines", EDGE_CASE_PERSON_LINES),
        ("group_lines", EDGE_CASE_GROUP_LINES),
    ):
        for line in lines if course == 1 else rng.sample(lines, int(course % 3 == 2)):
            add_row(table, line)

    for _ in range(size * 3):
        person, sent_minute = rng.choice(people), rng.randrange(0, 180, 15)
        name = rng.choice(PERSON_NAMES)
        choices = rng.choice(
            [preferences[person], (sample_group(), sample_group(), sample_group())]
        )
        timestamps = make_timestamp(sent_minute), make_timestamp(
            sent_minute + rng.choice([0, 0, 0, 15, 60, 61])
        )
        withdrawn = rng.random() < 0.2
        add_row(
            "signup_events",
            person,
            withdrawn,
            name,
            *choices,
            *timestamps,
            copies=rng.randint(1, 2),
        )
    for _ in range(size // 2):
        mover, displaced = rng.choices(people, k=2)
        issued_at, copies = make_timestamp(rng.randrange(3)), rng.randint(1, 2)
        add_row("move_orders", mover, *sample_target(), issued_at, copies=copies)
        via = seats.get(displaced) if rng.random() < 0.8 else None
        add_row(
            "chain_orders",
            mover,
            via or 0,
            2,
            displaced,
            *sample_target(),
            issued_at,
            copies=copies,
        )
    for _ in range(size // 5):
        removal_keys = rng.choice([rng.choice(people), None]), rng.choice(
            [sample_group(), None, None, None]
        )
        tables["removals"] += [(course, *removal_keys, None, None)] * rng.randint(1, 2)
