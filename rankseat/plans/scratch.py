"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates lineage, tolerates executor loss and gives the optimizer accurate size
statistics, so that only tables that really are small get broadcast. Cleanup only deletes
uniquely named directories that this module created in the same run.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rankseat.filesystem import ManagedDirectory

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rankseat-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory that is cleaned up on application exit."""
    return f"{_get_session_scratch_dir(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path with the same lifetime as a table written by ``materialize``."""
    return f"{_get_current_scratch_dir(spark)}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    The table is deleted when the enclosing ``scratch_scope`` exits, or else on application exit.
    """
    return write_and_read(rows, new_scratch_path(rows.sparkSession))


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a path that must not exist yet, and read them back."""
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationCheckpoint:
    """A checkpoint for loop state that retains only the latest iteration on disk.

    It belongs to the ``scratch_scope`` in which it was created.
    """

    def __init__(
        self,
        spark: SparkSession,
        write_fn: Callable[[DataFrame, str], DataFrame] = write_and_read,
    ):
        self._spark = spark
        self._write = write_fn
        self._parent = _get_current_scratch_dir(spark)
        self._newest: ManagedDirectory | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, invalidating the DataFrame returned by the previous call."""
        checkpoint_dir = ManagedDirectory(self._spark, self._parent)
        checkpoint_df = self._write(rows, checkpoint_dir.path)
        if self._newest:
            self._newest.remove()
        self._newest = checkpoint_dir
        return checkpoint_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit."""
    scratch_dir = ManagedDirectory(spark, _get_current_scratch_dir(spark))
    token = _scope.set(scratch_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup on query completion for queries created inside the block.

    Otherwise, shuffle files stay on disk until garbage collection triggers their cleanup.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _get_current_scratch_dir(spark: SparkSession) -> str:
    return _scope.get() or _get_session_scratch_dir(spark, get_checkpoint_dir(spark))


@cache
def _get_session_scratch_dir(spark: SparkSession, parent: str) -> str:
    scratch_dir = ManagedDirectory(spark, parent)
    scratch_dir.remove_on_exit()
    return scratch_dir.path
