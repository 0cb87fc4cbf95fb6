"""Read and write result files: sorted ``key<TAB>value`` lines with unescaped keys and no header."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    left,
    length,
    lit,
    regexp_extract,
    substring_index,
)
from pyspark.sql.types import DoubleType

from tallyloom.functions.numbers import format_double
from tallyloom.functions.text import ColumnOrName
from tallyloom.sources import filesystem
from tallyloom.sources.tables import overwrite_writer
from tallyloom.sources.text_files import with_file_metadata, number_lines


class IncompleteResultError(RuntimeError):
    """Raised when the job writing a result directory has not finished or was interrupted."""


def write_results(
    df: DataFrame, path: str, order_by: Sequence[ColumnOrName], files: int = 1
) -> None:
    """Write the last two columns of ``df`` as key and value, overwriting previous output.

    A single file suits aggregated results. Multiple files are range-partitioned so file name order matches sort order.
    """
    partitioned_df = (
        df.repartition(1) if files == 1 else df.repartitionByRange(files, *order_by)
    )
    overwrite_writer(
        partitioned_df.sortWithinPartitions(*order_by).select(_format_line(df)), path
    ).format("text").save()


def write_result_set(results: Mapping[str, DataFrame], path: str) -> None:
    """Write each result, ordered by its ``place``, to one file in ``<path>/analysis=<name>``.

    All results are written in a single Spark job. Empty results get an empty file before the success marker is written.
    """
    line_dfs = [
        df.select(lit(name).alias("analysis"), "place", _format_line(df))
        for name, df in results.items()
    ]
    lines = (
        reduce(DataFrame.unionByName, line_dfs)
        .repartition("analysis")
        .sortWithinPartitions("analysis", "place")
    )
    writer = overwrite_writer(lines.drop("place"), path).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.partitionBy("analysis").format("text").save()
    spark = lines.sparkSession
    for folder in {f"analysis={name}" for name in results}.difference(
        filesystem.list_names(spark, path)
    ):
        filesystem.publish_text(spark, f"{path}/{folder}", "part-00000.txt", "")
    filesystem.publish_text(spark, path, filesystem.SUCCESS_MARKER, "")


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read a result or result set as ``analysis`` (empty for a single result), ``place``, ``key`` and ``value``.

    Each line is split at its last tab. Raises :class:`IncompleteResultError` if the success marker is missing.
    """
    if not filesystem.is_complete(spark, path):
        raise IncompleteResultError(f"{path} holds no complete result")
    value = substring_index("line", "\t", -1)
    lines = with_file_metadata(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    )
    return number_lines(lines, per="folder").select(
        regexp_extract("folder", "/analysis=([^/]*)$", 1).alias("analysis"),
        col("line_no").alias("place"),
        left("line", length("line") - length(value) - 1).alias("key"),
        value.alias("value"),
    )


def _format_line(df: DataFrame) -> Column:
    key, value = df.schema.fields[-2:]
    text = (
        format_double(value.name)
        if isinstance(value.dataType, DoubleType)
        else col(value.name).cast("string")
    )
    return array_join(array(col(key.name).cast("string"), text), "\t", "").alias("line")
