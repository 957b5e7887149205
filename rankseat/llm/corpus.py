"""Shared helpers for reading, identifying and sampling documents.

A corpus is any DataFrame with ``doc_id`` and ``text`` columns. Null text is treated as empty. Ids
may be null or duplicated, so per-document decisions are always keyed on both the id and the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankseat.plans.scratch import materialize
from rankseat.plans.skew import lookup_join


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256 in hex, for use as a join or grouping key."""
    return F.substring(F.sha2(text_or_empty(), 256), 1, 32)


def document_key() -> Column:
    """Return a struct of the id and text digest. Unlike the id alone, it is a null-safe key."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_digest().alias("digest")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return a deterministic uniform sample: the ``size`` rows with the lowest ``key`` hashes."""
    prefilter = _sample_prefilter(key, size, F.lit(max(df.count(), 1)))
    return df.filter(prefilter).orderBy(_sampling_hash(key), key).limit(size)


def sample_per_group(df: DataFrame, group_col: str, key: str, size: int) -> DataFrame:
    """Return a ``bounded_sample`` per group, with each row's rank in its sample as ``turn``."""
    with_counts = lookup_join(
        df, materialize(df.groupBy(group_col).count()), [group_col]
    )
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(_sampling_hash(key), key)
    )
    candidates = with_counts.filter(_sample_prefilter(key, size, F.col("count"))).drop(
        "count"
    )
    return candidates.withColumn("turn", rank).filter(F.col("turn") <= size)


def _sampling_hash(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 1)


def _sample_prefilter(key: str, size: int, row_count: Column) -> Column:
    """Match about ``2 * size`` rows in total, to avoid shuffling ``size`` rows from every task."""
    return _sampling_hash(key) <= (2 * size + 100) / row_count * 2.0**63
