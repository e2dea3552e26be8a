"""Text sources: files read one row per line, and literal rows.

``text_files`` reads plain files as (file, line_no, value) with Spark's text
reader; ``text_lines`` reads the same shape when lines are already stored as
a table.  ``inline_rows`` turns a handful of literal values into a table, for
trying a job on sample input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.session import read_table

TEXT_LINES_TABLE = "text_lines"


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    """The stored lines table (file, line_no, value)."""
    return read_table(spark, root, TEXT_LINES_TABLE)


def text_files(spark: SparkSession, path: str, whole_lines: bool = True) -> DataFrame:
    """Plain text files as (file, line_no, value), one row per line.

    Line numbers count from 1 within a file, in the order of the file's
    splits; they are assigned by a window per file, so a file's lines are
    numbered in one task.
    """
    df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    if not whole_lines:
        return df.drop("_pos")
    n = F.row_number().over(Window.partitionBy("file").orderBy("_pos"))
    return df.select("file", n.cast("bigint").alias("line_no"), "value")


def stream_text_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files in ``path`` as a stream of (file, value) lines."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path).select(F.col("_metadata.file_path").alias("file"), "value")


def inline_rows(spark: SparkSession, values: Iterable[str], column: str = "value") -> DataFrame:
    """Literal text values as a one-column table."""
    return spark.createDataFrame([(v,) for v in values], f"{column} STRING")
