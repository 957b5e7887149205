"""Streaming ingestion of person files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rankseat.keys import COURSE_KEY, PERSON_KEY
from rankseat.operators.signups import PERSON_VALUES
from rankseat.plans.parallel import run_concurrently
from rankseat.plans.rows import sum_by_key
from rankseat.plans.scratch import materialize
from rankseat.sources.lines import (
    is_invalid_line,
    is_blank_line,
    is_valid_line,
    parse_person_lines,
)
from rankseat.sources.store import Snapshot, Store, Transaction
from rankseat.sources.tables import SCHEMAS
from rankseat.streaming.sink import commit_each_batch

_COUNTS = ["good_lines", "bad_lines", "blank_lines", "distinct_persons"]
_TABLES = {
    "staged_persons": SCHEMAS["persons"],
    "quarantine": "course_id bigint, line string, reason string",
    "tally": (
        "course_id bigint, good_lines bigint, bad_lines bigint, blank_lines bigint, "
        "distinct_persons bigint, ready boolean"
    ),
}


def ingest_person_files(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Append valid lines to ``staged_persons`` and invalid lines to ``quarantine``.

    The ``tally`` table holds running counts per course. A course is ``ready`` to load as long as
    it has no invalid lines and no duplicate person ids.
    """
    return commit_each_batch(parse_person_lines(lines), store, _TABLES, _process_batch)


def _process_batch(batch: DataFrame, transaction: Transaction) -> None:
    lines = materialize(batch)
    valid_rows = lines.filter(is_valid_line()).select(*PERSON_KEY, *PERSON_VALUES)
    invalid_rows = lines.filter(is_invalid_line()).select(
        *COURSE_KEY, "line", F.col("status").alias("reason")
    )
    tally = _compute_updated_tally(lines, transaction)
    run_concurrently(
        transaction.spark,
        lambda: transaction.upsert("tally", tally, COURSE_KEY),
        lambda: transaction.append("staged_persons", valid_rows),
        lambda: transaction.append("quarantine", invalid_rows),
    )


def _compute_updated_tally(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return updated ``tally`` rows for the courses that appear in ``lines``."""
    batch_counts = lines.groupBy(*COURSE_KEY).agg(
        F.count_if(is_valid_line()).alias("good_lines"),
        F.count_if(is_invalid_line()).alias("bad_lines"),
        F.count_if(is_blank_line()).alias("blank_lines"),
    )
    batch_keys = lines.filter(is_valid_line()).select(*PERSON_KEY).distinct()
    existing_keys = (
        snapshot.read_matching("staged_persons", batch_keys, PERSON_KEY)
        .select(*PERSON_KEY)
        .distinct()
    )
    new_person_counts = (
        batch_keys.join(existing_keys, PERSON_KEY, "left_anti")
        .groupBy(*COURSE_KEY)
        .agg(F.count("*").alias("distinct_persons"))
    )
    stored_counts = snapshot.read_matching("tally", lines, COURSE_KEY)
    is_ready = (F.col("bad_lines") == 0) & (
        F.col("distinct_persons") == F.col("good_lines")
    )
    return sum_by_key(
        [stored_counts, batch_counts, new_person_counts], COURSE_KEY, _COUNTS
    ).withColumn("ready", is_ready)
