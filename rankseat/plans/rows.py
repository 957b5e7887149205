"""DataFrame helpers for unions, per-key aggregation and deduplication."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_RANGE_BLOCK = 10_000


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def sum_by_key(
    dfs: Iterable[DataFrame], keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Sum ``columns`` per key across DataFrames in one shuffle. Missing columns count as zero."""
    sums = (F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in columns)
    return union_all(dfs).groupBy(*keys).agg(*sums)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key.

    Unlike a window function, this aggregates partially before the shuffle.
    """
    return _select_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Also supports streaming DataFrames."""
    return _select_per_key(df, keys, order_by, F.max)


def explode_range(
    df: DataFrame, start: Column, stop: Column, output_column: str
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` (inclusive) to ``stop`` (exclusive).

    Rows with an empty range are kept, with a null ``output_column``. Long ranges are generated in
    blocks to limit array size.
    """
    block_starts = F.when(
        start < stop, F.sequence(start, stop - 1, F.lit(_RANGE_BLOCK))
    )
    block_start = F.col("_block")
    numbers = F.sequence(block_start, F.least(block_start + _RANGE_BLOCK, stop) - 1)
    return (
        df.withColumn("_block", F.explode_outer(block_starts))
        .withColumn(output_column, F.explode_outer(numbers))
        .drop("_block")
    )


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *value_columns)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)
