"""Read and write UTF-8 text files keyed by course: person files, group files and reports."""

from enum import StrEnum

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rankseat.sources.store import Transaction

LINE_SCHEMA = "course_id bigint, line string"
SINGLE_COURSE_ID = 0


class Layout(StrEnum):
    """The file layout, which determines how each line maps to a course."""

    SINGLE = "single"
    """Plain files that all belong to one course."""

    FOLDERS = "folders"
    """Plain files in one folder ``course_id=<id>`` per course."""

    BUNDLES = "bundles"
    """Many courses per file, each line led by its course id and a tab. Avoids tiny files."""


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, layout: Layout
) -> DataFrame:
    """Read ``course_id`` and ``line`` with ``spark.read`` or ``spark.readStream``.

    The job fails if a line's course cannot be determined, since any course could then be
    incomplete.
    """
    raw_line = F.col("value")
    if layout == Layout.FOLDERS:
        # Partition discovery would fail on an empty directory and silently skip unpartitioned files.
        raw_df = reader.option("recursiveFileLookup", True).text(path)
        path_suffix = F.substring_index("_metadata.file_path", "/course_id=", -1)
        course_id = F.substring_index(path_suffix, "/", 1).try_cast("bigint")
        line = raw_line
    elif layout == Layout.BUNDLES:
        raw_df = reader.text(path).filter(raw_line != "")
        parts = F.split(raw_line, "\t", 2)
        course_id = F.get(parts, 0).try_cast("bigint")
        line = F.get(parts, 1)
    else:
        raw_df = reader.text(path)
        course_id = F.lit(SINGLE_COURSE_ID).cast("bigint")
        line = raw_line
    missing_id_error = F.raise_error(
        F.concat(F.lit(f"No course for a line in {path}: "), raw_line)
    )
    return raw_df.select(
        F.coalesce(course_id, missing_id_error).alias("course_id"), line.alias("line")
    )


def write_lines(lines: DataFrame, order_col: str, path: str, layout: Layout) -> None:
    """Write the ``line`` column to a new directory, sorted by course and then ``order_col``.

    A large course may span several part files, whose names sort in the same order.
    """
    sorted_df = lines.orderBy("course_id", order_col)
    line = F.coalesce("line", F.lit(""))
    if layout == Layout.FOLDERS:
        sorted_df.select("course_id", line).write.partitionBy("course_id").text(path)
    elif layout == Layout.BUNDLES:
        prefix = F.concat(F.col("course_id").cast("string"), F.lit("\t"))
        body = F.regexp_replace(line, F.lit(r"\r\n?|\n"), F.concat(F.lit("\n"), prefix))
        sorted_df.select(F.concat(prefix, body)).write.text(path)
    else:
        sorted_df.select(line).write.text(path)


def save_reports(
    transaction: Transaction, lines: DataFrame, layout: Layout
) -> DataFrame:
    """Write and return the ``report_lines`` table, and export it as the ``reports`` text files."""
    report_lines = transaction.write("report_lines", lines)
    write_lines(report_lines, "line_no", transaction.reserve("reports"), layout)
    return report_lines
