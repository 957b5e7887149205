"""Streaming file sources with fixed schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankseat.filesystem import HadoopPath
from rankseat.sources.tables import SCHEMAS
from rankseat.sources.text_files import Layout, read_lines

MAX_BATCH_BYTES = 2**30


def read_feed(
    spark: SparkSession,
    table: str,
    input_dir: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files with the schema of ``table`` (e.g. ``signup_events``), oldest first.

    A delivery is a single file, or a subdirectory that is moved in once complete. The ``delivery``
    column holds the subdirectory's URI, so that order-sensitive jobs can process it as a unit.
    """
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, recursiveFileLookup=True
    )
    parent_dir = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    in_subdir = ~parent_dir.endswith(HadoopPath(spark, input_dir).uri_path())
    stream_df = reader.schema(SCHEMAS[table]).parquet(input_dir)
    return stream_df.withColumn("delivery", F.when(in_subdir, parent_dir))


def read_line_feed(
    spark: SparkSession,
    input_dir: str,
    layout: Layout,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream text files as ``course_id`` and ``line`` columns."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
    return read_lines(reader, input_dir, layout)
