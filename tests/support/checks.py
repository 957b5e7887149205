"""Assertion helpers and temporary Spark configuration overrides."""

from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from rankseat.jobs.catalog import JOBS
from rankseat.plans.skew import TASK_ROWS_SETTING
from tests.support.data import DataSet, to_tuples


def collect_rows(df: DataFrame) -> list[tuple]:
    return to_tuples(df.toArrow())


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a wrapped ``df`` and an accumulator that counts the rows read from it.

    Like a micro-batch, the wrapped DataFrame cannot be pruned.
    """
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def run_jobs(
    spark: SparkSession, job_names: Iterable[str], data: DataSet
) -> dict[str, Future]:
    """Run jobs concurrently to completion. Each future holds a job's Arrow table or exception."""

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, data.folder).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[tuple] | pa.Table
) -> None:
    """Assert that rows match as multisets. Also check column names if ``expected`` is a table."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
        expected = to_tuples(expected)
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(expected)
    surplus = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:5]}, missing: {missing[:5]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def force_large_data_paths(spark: SparkSession, task_rows: int = 2):
    """Force large-data code paths on small inputs: hot keys, many slices and no auto-broadcast."""
    return settings(
        spark,
        {
            TASK_ROWS_SETTING: task_rows,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 4,
        },
    )


def force_distributed_solver(spark: SparkSession, above: int):
    """Use the distributed solver for courses with more than ``above`` rows."""
    return settings(spark, {TASK_ROWS_SETTING: above})
