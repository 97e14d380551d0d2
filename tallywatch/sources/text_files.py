"""Read transaction files as a table of numbered lines: ``file_name, line_no, line_text``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.operators.joins import lookup_join, materialise_if_large


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from ``path``, which may be a file, a folder or a glob pattern."""
    return number_lines(_with_split_metadata(spark.read.text(path)))


def stream_text(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the text files arriving in ``folder``. Pass each batch to :func:`number_lines`."""
    return _with_split_metadata(spark.readStream.options(**options).text(folder))


def number_lines(text_df: DataFrame) -> DataFrame:
    """Number each file's lines from 1 without shuffling the file into a single partition.

    Spark reads a large file as multiple splits, each in order. A first pass counts the lines per
    split; a line's number is its position in its split plus the line count of preceding splits.
    """
    indexed_df = text_df.withColumn("place", F.monotonically_increasing_id())
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    lines_before = F.sum("lines").over(cumulative_window) - F.col("lines")
    offsets_df = (
        indexed_df.groupBy("file_name", "split_start")
        .agg(F.count("*").alias("lines"), F.min("place").alias("first_place"))
        .select(
            "file_name",
            "split_start",
            (lines_before - F.col("first_place")).alias("shift"),
        )
    )
    return lookup_join(
        indexed_df, materialise_if_large(offsets_df), ["file_name", "split_start"]
    ).select(
        "file_name", (F.col("place") + F.col("shift") + 1).alias("line_no"), "line_text"
    )


def _with_split_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )
