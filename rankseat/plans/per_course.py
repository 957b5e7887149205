"""Dispatch each course to a local or distributed solver based on its row count.

Iterative algorithms need many shuffles when distributed. Most courses are tiny, so one shuffle
followed by a short loop within a task is far cheaper for them. Courses larger than
``task_rows`` are never processed in a single task.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import rankseat
from rankseat.keys import COURSE_KEY
from rankseat.plans.rows import union_all
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import lookup_join, get_shuffle_partitions, task_rows

# Pickle the local solvers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(rankseat)

LocalSolver = Callable[[list[tuple], list[tuple]], Iterable[tuple]]
DistributedSolver = Callable[[DataFrame, DataFrame], DataFrame]

_BATCH_ROWS = 10_000

logger = logging.getLogger(__name__)


class RowCountBounds(NamedTuple):
    """Upper bounds on the largest course's row count and the total row count."""

    largest: int
    total: int


def measure_courses(rows: DataFrame, groups: DataFrame) -> RowCountBounds:
    """Return the maximum and total course size, counting both ``rows`` and ``groups``."""
    return RowCountBounds(
        *_count_rows_per_course(rows, groups)
        .agg(F.max("count"), F.sum("count"))
        .fillna(0)
        .first()
    )


def solve_per_course(
    rows: DataFrame,
    groups: DataFrame,
    columns: str,
    *,
    in_task: LocalSolver,
    across_tasks: DistributedSolver,
    extent: RowCountBounds | None = None,
    needs_groups: bool = False,
) -> DataFrame:
    """Solve every course and return a materialized DataFrame of ``course_id`` plus ``columns``.

    ``in_task`` receives one small course's ``rows`` and ``groups``, each as a sorted list of tuples
    without the course id, and returns tuples that also omit it. ``across_tasks`` receives both
    DataFrames for all large courses at once. The two solvers must produce the same result.

    Pass a precomputed ``extent`` to skip the initial row count. If ``needs_groups`` is set, courses
    without groups are not passed to ``in_task``.
    """
    spark = rows.sparkSession
    max_course_rows, total_rows = extent or measure_courses(rows, groups)
    # Python is far slower per byte than adaptive query execution assumes when coalescing partitions.
    num_partitions = min(total_rows // _BATCH_ROWS + 1, get_shuffle_partitions(spark))
    if max_course_rows <= task_rows(spark):
        return materialize(
            solve_in_tasks(rows, groups, columns, in_task, num_partitions, needs_groups)
        )

    logger.info(
        "The largest course has %d rows; solving large courses across tasks.",
        max_course_rows,
    )
    large_courses = materialize(
        _count_rows_per_course(rows, groups).where(F.col("count") > task_rows(spark))
    )
    small_inputs = (
        lookup_join(df, large_courses, COURSE_KEY, "left_anti") for df in (rows, groups)
    )
    large_inputs = (
        lookup_join(df, large_courses, COURSE_KEY, "left_semi") for df in (rows, groups)
    )
    small_results = solve_in_tasks(
        *small_inputs, columns, in_task, num_partitions, needs_groups
    )
    large_results = across_tasks(*map(materialize, large_inputs))
    return materialize(
        small_results.unionByName(large_results.select(*small_results.columns))
    )


def solve_per_component(
    rows: DataFrame,
    groups: DataFrame,
    columns: str,
    *,
    in_task: LocalSolver,
    across_tasks: DistributedSolver,
) -> DataFrame:
    """Like ``solve_per_course``, but treat each ``component_id`` in a course as a separate course."""
    component_key = F.struct(*COURSE_KEY, "component_id")
    inputs = (
        df.withColumn("course_id", component_key).drop("component_id")
        for df in (rows, groups)
    )
    results = solve_per_course(
        *inputs, columns, in_task=in_task, across_tasks=across_tasks
    )
    return results.withColumn("course_id", F.col("course_id.course_id"))


def build_course_schema(rows: DataFrame, columns: str) -> StructType:
    """Build a nullable schema from the ``course_id`` field of ``rows`` and the ``columns`` DDL string."""
    return StructType(
        [rows.schema["course_id"], *StructType.fromDDL(columns)]
    ).toNullable()


def solve_in_tasks(
    rows: DataFrame,
    groups: DataFrame,
    columns: str,
    in_task: LocalSolver,
    tasks: int | None = None,
    needs_groups: bool = False,
) -> DataFrame:
    """Apply ``in_task`` to courses known to be small, holding one course in memory at a time.

    A cogroup would give the same result, but makes one JVM-to-Python call per course, which takes
    several times as long as solving a typical course.
    """
    schema = build_course_schema(rows, columns)
    arrow_schema = to_arrow_schema(schema)

    def iter_results(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for course_id, records in groupby(
            chain.from_iterable(map(_iter_records, batches)), itemgetter(0)
        ):
            course_rows, course_groups = [], []
            for _, is_row, row, group in records:
                if is_row:
                    course_rows.append(row)
                else:
                    course_groups.append(group)
            yield from (
                (course_id, *row) for row in in_task(course_rows, course_groups)
            )

    def solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter_results(batches)
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    combined = union_all(
        df.select(*COURSE_KEY, F.struct(*df.drop(*COURSE_KEY).columns).alias(name))
        for name, df in (("row", rows), ("group", groups))
    )
    tasks = tasks or get_shuffle_partitions(rows.sparkSession)
    partitioned = combined.repartition(tasks, *COURSE_KEY)
    if needs_groups:
        # A window reuses the partitioning by course, whereas a join would add a shuffle.
        group_count = F.count("group").over(Window.partitionBy(*COURSE_KEY))
        partitioned = (
            partitioned.withColumn("groups", group_count)
            .where("groups > 0")
            .drop("groups")
        )
    return partitioned.sortWithinPartitions(*combined.columns).mapInArrow(
        solve_partition, schema
    )


def _count_rows_per_course(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return (
        union_all([rows.select(*COURSE_KEY), groups.select(*COURSE_KEY)])
        .groupBy(*COURSE_KEY)
        .count()
    )


def _iter_records(batch: pa.RecordBatch) -> Iterator[tuple]:
    def to_list(column: pa.Array) -> list:
        return column.to_pandas(integer_object_nulls=True).tolist()

    course_ids, row_structs, group_structs = batch.columns
    rows, groups = (
        zip(*map(to_list, struct.flatten())) for struct in (row_structs, group_structs)
    )
    return zip(to_list(course_ids), to_list(row_structs.is_valid()), rows, groups)
