"""Jobs that ingest a directory of person and group text files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankseat.allocation.engine import AllocationMode, allocate
from rankseat.filesystem import HadoopPath
from rankseat.keys import COURSE_KEY
from rankseat.operators.courses import (
    DEFAULT_CAPACITY,
    with_capacity,
    with_report_settings,
)
from rankseat.operators.intake import ValidationResult, validate_course_files
from rankseat.operators.occupancy import group_sizes, seed_placements
from rankseat.operators.rosters import build_report_from_sizes
from rankseat.operators.updates import PLACEMENT_COLUMNS
from rankseat.plans.parallel import run_concurrently
from rankseat.plans.rows import create_empty_df
from rankseat.plans.scratch import materialize
from rankseat.sources.store import Store, Transaction
from rankseat.sources.tables import SCHEMAS
from rankseat.sources.text_files import LINE_SCHEMA, Layout, read_lines, save_reports


@dataclass(frozen=True)
class FileSettings:
    """Input file layout and paths, plus allocation and report options."""

    layout: Layout = Layout.FOLDERS
    persons_path: str = "persons"
    groups_path: str = "groups"
    capacity: int = DEFAULT_CAPACITY
    show_rank: bool = False
    mode: AllocationMode = AllocationMode.EXACT

    def __post_init__(self) -> None:
        if self.capacity < 1:
            raise ValueError(f"The capacity must be positive, not {self.capacity}.")


def allocate_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: FileSettings = FileSettings(),
    courses: DataFrame | None = None,
) -> DataFrame:
    """Validate each course's files, allocate it, write its report and return the report lines.

    ``courses`` can override ``capacity`` and ``show_rank`` per course. Writes
    ``rejected_courses``, ``quarantine`` (the offending lines), ``placements``, ``report_lines``
    and the ``reports`` text files, all in one transaction.
    """
    validated = _read_course_files(spark, input_dir, settings)
    courses = with_report_settings(
        validated.summary.filter("loaded").select(*COURSE_KEY),
        create_empty_df(spark, SCHEMAS["courses"]) if courses is None else courses,
        settings.capacity,
        settings.show_rank,
    )
    courses = materialize(courses)
    persons, groups = run_concurrently(
        spark,
        lambda: materialize(validated.persons.drop("name")),
        lambda: materialize(with_capacity(validated.groups, courses)),
    )
    placed = materialize(
        allocate(persons, groups, settings.mode, check_keys=False).placements()
    )

    with Store(spark, output_dir).transaction() as transaction:
        report_lines, *_ = run_concurrently(
            spark,
            lambda: build_report_from_sizes(
                courses, group_sizes(placed, groups), placed
            ),
            lambda: transaction.write("placements", placed.select(*PLACEMENT_COLUMNS)),
            lambda: _save_rejections(transaction, validated.quarantine),
        )
        return save_reports(transaction, report_lines, settings.layout)


def load_course_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: FileSettings = FileSettings(),
) -> DataFrame:
    """Load each course's files atomically and return a load summary.

    Upserts ``persons``, ``course_groups``, first-choice ``placements`` and ``quarantine``. A loaded
    course's existing rows are replaced; those of rejected or absent courses are retained.
    """
    validated = _read_course_files(spark, input_dir, settings)
    loaded = validated.summary.filter("loaded")
    with Store(spark, output_dir).transaction() as transaction:
        persons, *_ = run_concurrently(
            spark,
            lambda: transaction.upsert(
                "persons", validated.persons, COURSE_KEY, clear=loaded
            ),
            lambda: transaction.upsert(
                "course_groups", validated.groups, COURSE_KEY, clear=loaded
            ),
            lambda: transaction.upsert(
                "quarantine", validated.quarantine, COURSE_KEY, clear=validated.summary
            ),
        )
        placements = seed_placements(persons).select(*PLACEMENT_COLUMNS)
        transaction.upsert("placements", placements, COURSE_KEY, clear=loaded)
    placed_rows = F.when(F.col("loaded"), F.col("person_rows")).otherwise(0)
    return validated.summary.withColumn("placed_rows", placed_rows)


def _save_rejections(transaction: Transaction, quarantine: DataFrame) -> None:
    stored = transaction.write("quarantine", quarantine)
    reason_counts = stored.groupBy(*COURSE_KEY, "kind", "reason").agg(
        F.count("*").alias("lines")
    )
    transaction.write("rejected_courses", reason_counts)


def _read_course_files(
    spark: SparkSession, input_dir: str, settings: FileSettings
) -> ValidationResult:
    """Read and validate person and group files. If just one path is missing, treat it as empty."""
    paths = [
        f"{input_dir}/{name}" for name in (settings.persons_path, settings.groups_path)
    ]
    existing_paths = [path for path in paths if HadoopPath(spark, path).exists()]
    if not existing_paths:
        raise FileNotFoundError(f"Found neither {' nor '.join(paths)}.")
    empty_df = create_empty_df(spark, LINE_SCHEMA)
    person_lines, group_lines = (
        (
            read_lines(spark.read, path, settings.layout)
            if path in existing_paths
            else empty_df
        )
        for path in paths
    )
    return validate_course_files(person_lines, group_lines)
