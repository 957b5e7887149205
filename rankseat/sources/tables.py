"""The input tables and their fixed schemas."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rankseat.sources.store import Snapshot, Store

_PREFERENCES = "pref_1 bigint, pref_2 bigint, pref_3 bigint"
_LINES = "line_id bigint, course_id bigint, line string"

SCHEMAS = {
    "courses": (
        "course_id bigint, title string, faculty string, term string, capacity int, "
        "show_rank boolean, closes_at timestamp"
    ),
    "course_groups": "course_id bigint, group_id bigint, group_name string",
    "persons": f"course_id bigint, person_id bigint, name string, {_PREFERENCES}",
    "placements": "course_id bigint, person_id bigint, group_id bigint, pref_rank int",
    "person_lines": _LINES,
    "group_lines": _LINES,
    "signup_events": (
        "event_id bigint, course_id bigint, person_id bigint, withdrawn boolean, name string, "
        f"{_PREFERENCES}, event_time timestamp, received_at timestamp"
    ),
    "move_orders": (
        "move_id bigint, course_id bigint, person_id bigint, group_id bigint, pref_rank int, "
        "issued_at timestamp"
    ),
    "chain_orders": (
        "chain_id bigint, course_id bigint, mover_id bigint, via_group bigint, mover_rank int, "
        "displaced_id bigint, dst_group bigint, displaced_rank int, issued_at timestamp"
    ),
    "removals": (
        "course_id bigint, person_id bigint, group_id bigint, reason string, issued_at timestamp"
    ),
}


def _table(name: str) -> property:
    return property(lambda tables: tables.read(name))


@dataclass(frozen=True)
class Tables:
    """A reader for input tables stored in ``folder`` as ``<name>.parquet`` files or directories.

    If ``folder`` is also a ``Store``, its tables take precedence, so jobs can be chained by
    writing to their input directory. Tables in the ``updated_in`` store take precedence over both.
    """

    spark: SparkSession
    folder: str
    updated_in: str | None = None

    @cached_property
    def _stores(self) -> list[Snapshot]:
        store_paths = filter(None, (self.updated_in, self.folder))
        return [Store(self.spark, path).snapshot() for path in store_paths]

    def read(self, name: str) -> DataFrame:
        for snapshot in self._stores:
            if name in snapshot:
                return snapshot.read(name).select(
                    *StructType.fromDDL(SCHEMAS[name]).names
                )
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    courses = _table("courses")
    course_groups = _table("course_groups")
    persons = _table("persons")
    placements = _table("placements")
    person_lines = _table("person_lines")
    group_lines = _table("group_lines")
    signup_events = _table("signup_events")
    move_orders = _table("move_orders")
    chain_orders = _table("chain_orders")
    removals = _table("removals")
