"""Read and write text files, and add file metadata and line numbers."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_replace,
    zeroifnull,
)

from tallyloom.sources.tables import read_table, overwrite_writer
from tallyloom.workspace import materialize, scratch_folder

# LF is the only line separator in restored files; a carriage return is part of the archived text.
ARCHIVE_LINE_END = "\n"


def read_text_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read a file or directory into a ``line`` column. By default, lines are split on LF, CR or CRLF."""
    return spark.read.text(path, lineSep=line_sep).select(col("value").alias("line"))


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column unchanged, overwriting previous output."""
    overwrite_writer(lines.select("line"), path).format("text").save()


def restore_csv_folder(spark: SparkSession, data_dir: str) -> str:
    """Export the lines table in ``data_dir`` as CSV files to a scratch directory and return its path."""
    path = scratch_folder(spark, "csv")
    write_text_lines(read_table(spark, data_dir, "survey_lines"), path)
    return path


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Select each ``line`` of a text scan or stream with its ``file`` URI, ``modified_at`` and ``split`` offset."""
    return df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("value").alias("line"),
    )


def number_lines(
    df: DataFrame, per: Literal["file", "folder"], fixed_splits: bool = False
) -> DataFrame:
    """Add ``folder`` and a 1-based ``line_no``, numbered per file or per folder in file name order.

    Large files are still read in parallel: lines are numbered within each input split, then offset by the
    line count of preceding splits. This needs two scans with identical splits, so the lines are materialized
    first. Set ``fixed_splits`` to skip that when the splits are already stable, as in a micro-batch.
    """
    lines = df.withColumn("id", monotonically_increasing_id())
    lines = lines if fixed_splits else materialize(lines)
    preceding_splits = (
        Window.partitionBy(per)
        .orderBy("file", "split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets = (
        lines.groupBy("file", "split")
        .agg(F.min("id").alias("first_id"), count("*").alias("size"))
        .withColumn("folder", regexp_replace("file", "/[^/]*$", ""))
        .withColumn(
            "shift",
            zeroifnull(F.sum("size").over(preceding_splits)) + 1 - col("first_id"),
        )
    )
    joined_df = lines.join(
        split_offsets if fixed_splits else materialize(split_offsets), ["file", "split"]
    )
    return joined_df.select(
        *df.columns, "folder", (col("id") + col("shift")).alias("line_no")
    )
