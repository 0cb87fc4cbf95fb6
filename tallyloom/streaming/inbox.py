"""Stream files from an inbox (landing directory). Files must appear atomically, for example through a rename."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyloom.sources.tables import SCHEMAS, read_table, table_path
from tallyloom.workspace import scratch_folder


def inbox_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that accepts late files. By default, Spark ignores files a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_inbox(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``path`` using the declared schema of ``table``."""
    return inbox_reader(spark, files_per_batch).schema(SCHEMAS[table]).parquet(path)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of at least ``batches`` micro-batches, for backfills and test runs.

    Files are streamed in place. A table with too few files is first repartitioned into a scratch directory.
    """
    df = read_table(spark, data_dir, table)
    inbox = table_path(data_dir, table)
    num_files = len(df.inputFiles())
    if num_files < max(batches, 2):
        inbox = scratch_folder(spark, "inbox")
        num_files = batches * max(1, df.rdd.getNumPartitions())
        df.repartition(num_files).write.parquet(inbox)
    return read_inbox(spark, inbox, table, num_files // batches)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``response_id``, regardless of how late duplicates arrive.

    Streaming ``dropDuplicates`` has no map-side aggregation, so a heavily duplicated key would skew a
    single task. To limit this, identical rows are first dropped within each Arrow batch.
    """
    return responses.mapInArrow(
        _deduplicate_per_batch, responses.schema
    ).dropDuplicates(["response_id"])


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
