"""Joins and running aggregates that handle data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankseat.plans.rows import union_all
from rankseat.plans.scratch import materialize

TASK_ROWS_SETTING = "spark.rankseat.taskRows"
DEFAULT_TASK_ROWS = 250_000

SortOrder = Sequence[Column | str]


def task_rows(spark: SparkSession) -> int:
    """Return the per-task row limit for a single key. Keys that exceed it are considered hot."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def has_hot_key(rows: DataFrame, *key_sets: Sequence[str]) -> bool:
    """Return whether any key set has a hot key. Runs pre-aggregated counts on the key columns."""
    return has_hot_key_in_counts(
        union_all(rows.groupBy(*keys).count() for keys in key_sets), "count"
    )


def has_hot_key_in_counts(counts_df: DataFrame, count_col: str) -> bool:
    """Return whether any key is hot, given precomputed row counts per key in ``count_col``."""
    return not counts_df.filter(
        F.col(count_col) > task_rows(counts_df.sparkSession)
    ).isEmpty()


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    split: bool = True,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``lookup_df``, which has few rows per key.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small and otherwise splits the
    skewed partitions of ``rows``, but only when both sides come directly from a shuffle. An
    aggregate on the same keys would reuse its partitioning and prevent the split, so a key hash is
    added to the join keys. If no key is hot, disable ``split`` to share a shuffle with the next step.
    """
    if not split:
        return rows.join(lookup_df, list(keys), how)
    # Equal numbers of different types hash differently, so cast both sides to the same type.
    key_field = rows.schema.toNullable()[keys[-1]]
    key_hash = F.hash(F.col(key_field.name).try_cast(key_field.dataType))
    left, right = (df.withColumn("_key_hash", key_hash) for df in (rows, lookup_df))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting high-fan-out keys to spread them across tasks.

    AQE only sees the size of a join's inputs, not its fan-out. The left rows of each key are
    hashed into enough salt buckets (tiles) to bound each bucket's output, and the right rows
    are replicated to every bucket.
    """
    left_count = F.col("_left_rows")
    right_count = F.col("_right_rows")
    required_tiles = F.ceil(left_count / task_rows(left.sparkSession) * right_count)
    hot_keys = materialize(
        left.groupBy(*keys)
        .agg(F.count("*").alias("_left_rows"))
        .join(right.groupBy(*keys).agg(F.count("*").alias("_right_rows")), list(keys))
        .select(*keys, F.least(required_tiles, left_count).alias("_tiles"))
        .filter(F.col("_tiles") > 1)
    )
    if hot_keys.isEmpty():
        return left.join(right, list(keys))

    num_tiles = F.coalesce("_tiles", F.lit(1))
    salted = lookup_join(left, hot_keys, keys).withColumn(
        "_tile", F.pmod(F.xxhash64(*left.columns), num_tiles)
    )
    replicated = lookup_join(right, hot_keys, keys).withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    salted_keys = [*keys, "_tile"]
    # A fixed partition count stops AQE from coalescing small inputs that produce large outputs.
    salted = salted.drop("_tiles").repartition(
        get_shuffle_partitions(left.sparkSession), *salted_keys
    )
    return salted.join(replicated.drop("_tiles").hint("merge"), salted_keys).drop(
        "_tile"
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    name: str,
    *,
    split: bool | None = None,
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order``. See ``sum_before`` for ``split``."""
    counted = sum_before(rows, keys, order, F.lit(1), name, split=split)
    return counted.withColumn(name, F.col(name) + 1)


def sum_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    name: str,
    *,
    split: bool | None = None,
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over the key's preceding rows, or 0 if none.

    With ``split``, rows are range-partitioned and summed in parallel; otherwise each key is one
    window partition. By default, ``rows`` is checked for hot keys to decide. Callers that have a
    cheaper upper bound or run in a loop should pass a precomputed ``has_hot_key`` result.
    """

    def null_safe_add(local_sum: Column, offset: Column) -> Column:
        return F.coalesce(local_sum + offset, local_sum, offset)

    summed = _aggregate_preceding(
        rows, keys, order, value.cast("bigint"), name, F.sum, null_safe_add, split
    )
    return summed.withColumn(name, F.coalesce(name, F.lit(0)))


def max_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    name: str,
    *,
    split: bool | None = None,
) -> DataFrame:
    """Add the maximum ``value`` of the key's preceding rows, or null if none. See ``sum_before``."""
    return _aggregate_preceding(
        rows, keys, order, value, name, F.max, F.greatest, split
    )


def _aggregate_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    name: str,
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
    split: bool | None,
) -> DataFrame:
    def running_agg(
        column: Column, partition_by: Sequence[str], order_by: SortOrder
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return agg_fn(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    if split is None:
        split = has_hot_key(rows, keys)
    if not split:
        return rows.withColumn(name, running_agg(value, keys, order))

    # Range boundaries are sampled, so materialize the partitions to keep both reads consistent.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    # Only the first key of a partition can have rows in earlier partitions, so this has at most
    # one row per partition and is safe to broadcast.
    carryover = (
        partitioned.groupBy(*keys, "_slice")
        .agg(agg_fn(value).alias("_total"))
        .withColumn("_carried", running_agg(F.col("_total"), keys, ["_slice"]))
        .filter(F.col("_carried").isNotNull())
        .select("_slice", F.struct(*keys).alias("_carried_key"), "_carried")
    )
    carryover_value = F.when(
        F.struct(*keys) == F.col("_carried_key"), F.col("_carried")
    )
    return (
        partitioned.withColumn(name, running_agg(value, [*keys, "_slice"], order))
        .join(F.broadcast(carryover), "_slice", "left")
        .withColumn(name, combine_fn(F.col(name), carryover_value))
        .drop("_slice", "_carried_key", "_carried")
    )
