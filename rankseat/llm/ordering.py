"""Compute global prefix sums without moving the table into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rankseat.plans.scratch import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum column for each of ``amounts``, ordered by ``order_by``."""
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "part", F.spark_partition_id()
    )
    partition_window = Window.partitionBy("part").orderBy(*order_by)
    local_sums = {
        name: _exclusive_prefix_sum(amount, partition_window)
        for name, amount in amounts.items()
    }
    return add_partition_offsets(
        materialize(partitioned_df.withColumns(local_sums)), amounts
    ).drop("part")


def add_partition_offsets(df: DataFrame, amounts: Mapping[str, Column]) -> DataFrame:
    """Convert per-partition prefix sums of ``amounts`` into global prefix sums.

    Each ``part`` is the output of one task, so the broadcast totals have one row per task.
    """
    totals_df = df.groupBy("part").agg(
        *(F.sum(amounts[name]).alias(name) for name in amounts)
    )
    offset_cols = (
        _exclusive_prefix_sum(F.col(name), Window.orderBy("part")).alias(name)
        for name in amounts
    )
    offsets_df = totals_df.select("part", F.struct(*offset_cols).alias("carried"))
    global_sums = {name: F.col(name) + F.col("carried")[name] for name in amounts}
    return (
        df.join(F.broadcast(offsets_df), "part")
        .withColumns(global_sums)
        .drop("carried")
    )


def _exclusive_prefix_sum(amount: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(preceding_rows), F.lit(0))
