"""Helpers for reading text files as numbered lines or whole files, keyed by relative path."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.operators.skew import get_shuffle_partitions
from tapehouse.sources import filesystem
from tapehouse.sources.scratch import materialize


def relative_path(spark: SparkSession, folder: str) -> Column:
    """Return the path of each row's source file, relative to ``folder``."""
    prefix = re.escape(filesystem.qualified_uri(spark, folder))
    encoded_path = F.regexp_replace(
        "_metadata.file_path", rf"^[^/]*(//[^/]*)?{prefix}/", ""
    )
    # Escape plus signs: url_decode would turn them into spaces, but they are literal in paths.
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def with_file_offsets(text_df: DataFrame, folder: str) -> DataFrame:
    """Return each line of a text scan with its file path and the start offset of its input split."""
    return text_df.select(
        relative_path(text_df.sparkSession, folder).alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def compact_lines(lines_df: DataFrame) -> DataFrame:
    """Materialize the output of ``with_file_offsets``, with a ``position`` that increases within each split.

    Opening a small file costs more than reading it, and Spark assigns only a few to each task.
    Coalescing reduces the task count, and materializing ensures each file is opened only once.
    """
    num_partitions = max(
        lines_df.sparkSession.sparkContext.defaultParallelism,
        get_shuffle_partitions(lines_df),
    )
    return materialize(with_position(lines_df).coalesce(num_partitions))


def with_position(lines_df: DataFrame) -> DataFrame:
    """Add a ``position`` column that increases in scan order, unless it already exists."""
    if "position" in lines_df.columns:
        return lines_df
    return lines_df.withColumn("position", F.monotonically_increasing_id())


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file to the output of ``with_file_offsets``.

    A large file is read by many tasks. Each numbers the lines of its own input split, and only
    one row per split is shuffled to compute that split's line number offset.
    """
    split_key = ["file_path", "split_start"]
    positioned_df = materialize(
        lines_df.withColumn("position", F.monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    offsets_df = (
        positioned_df.groupBy(split_key)
        .agg(F.count("*").alias("size"), F.max("position").alias("last"))
        .select(
            *split_key,
            (F.sum("size").over(cumulative_window) - F.col("last")).alias("shift"),
        )
    )
    return positioned_df.join(materialize(offsets_df), split_key).select(
        "file_path", (F.col("position") + F.col("shift")).alias("line_no"), "line"
    )
