"""Helpers for running vectorized code inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankseat.llm.batches import group_batches_by_key, rebatch_by_text_bytes
from rankseat.llm.corpus import text_or_empty
from rankseat.plans.skew import get_shuffle_partitions
from rankseat.session import set_defaults

Batches = Iterable[pa.RecordBatch]
T = TypeVar("T")

# Keep batches small because each task holds several off-heap copies of a batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily calls ``factory`` once per Python worker.

    A worker keeps its copy of a broadcast variable for as long as its tasks use it. The value must
    be a cache or a lookup table, and results must not depend on its previous use.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with batches of a few megabytes."""
    set_defaults(rows.sparkSession, _SMALL_BATCH_CONF)
    return rows.mapInArrow(function, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    function: Callable[[Batches], Batches],
    schema: str,
    *,
    in_turn: bool = False,
) -> DataFrame:
    """Group rows by ``keys`` and stream each group through ``function``, sorted by ``order``.

    Groups are hash partitioned by default. Set ``in_turn`` to assign them round-robin, which
    balances better when there are a few large groups with consecutive integer keys.
    """

    def apply_per_group(batches: Batches) -> Batches:
        for group in group_batches_by_key(batches, keys):
            yield from function(group)

    # Pin the partition count: Python is far slower per byte than AQE assumes when coalescing.
    repartition = rows.repartitionById if in_turn else rows.repartition
    partitioned_df = repartition(get_shuffle_partitions(rows.sparkSession), *keys)
    return map_batches(
        partitioned_df.sortWithinPartitions(*keys, *order), apply_per_group, schema
    )


def apply_text_udf(
    spark: SparkSession,
    factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    batch_bytes: int,
) -> Column:
    """Apply the function created by ``factory`` to ``text`` in batches, as an Arrow UDF."""
    get_function = cache_per_worker(spark, factory)

    def apply(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        for batch in rebatch_by_text_bytes(batches, batch_bytes):
            yield get_function()(batch["text"])

    set_defaults(spark, _SMALL_BATCH_CONF)
    return F.arrow_udf(apply, return_type)(text_or_empty())
