"""Streaming ingestion of CSV lines into a table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallyloom.jobs.intake import LoadedSurvey, route_lines, split_outcomes
from tallyloom.layout import FIELD_NAMES
from tallyloom.sources.csv_files import as_lines_table
from tallyloom.sources.filesystem import require_disjoint_paths
from tallyloom.sources.snapshots import SnapshotTable
from tallyloom.sources.text_files import with_file_metadata, number_lines
from tallyloom.streaming.inbox import inbox_reader
from tallyloom.streaming.runner import start


def load_survey(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    names: Mapping[int, str] = FIELD_NAMES,
    every: str | None = None,
) -> StreamingQuery:
    """Append the records, and the wrongly quoted lines beside them, exactly once.

    Table and quarantine are two partitions of one file sink, whose log commits a batch to both at once.
    """
    writer = (
        route_lines(lines, names)
        .writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", output)
    )
    return start(writer, checkpoint, every)


def read_loaded_survey(
    spark: SparkSession, output: str, names: Mapping[int, str] = FIELD_NAMES
) -> LoadedSurvey:
    """Read the data committed so far. The sink's metadata log only applies when reading the ``output`` root."""
    columns_ddl = ", ".join(
        f"`{name}` string" for name in (*names.values(), "bad_line", "outcome")
    )
    return split_outcomes(
        spark.read.schema(f"file_name string, line_no bigint, {columns_ddl}").parquet(
            output
        )
    )


def load_csv_files(
    spark: SparkSession,
    inbox: str,
    output: str,
    checkpoint: str,
    names: Mapping[int, str] = FIELD_NAMES,
    files_per_batch: int = 1_000,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest incoming raw CSV files exactly once into a snapshot table partitioned by batch ID.

    Line numbering is a batch operation, so a file sink cannot be used. A retried batch overwrites its own
    partition. Use :func:`~tallyloom.jobs.intake.split_outcomes` to separate records from quarantined lines.
    """
    require_disjoint_paths(spark, inbox, output)
    table = SnapshotTable(spark, output, partition_by="batch")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = as_lines_table(number_lines(batch_df, per="file", fixed_splits=True))
        table.replace(
            route_lines(lines, names).withColumn("batch", lit(batch_id)), [batch_id]
        )

    stream_df = with_file_metadata(inbox_reader(spark, files_per_batch).text(inbox))
    return start(stream_df.writeStream.foreachBatch(write_batch), checkpoint, every)
