"""Shared helpers for starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyloom.session import session_settings
from tallyloom.workspace import scratch_folder

# State grows with the number of responses, so keep it on disk in RocksDB and upload only the
# changelog after each batch. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"1 minute"``; if unset, process available data and stop.

    When restarted from the same checkpoint, the query resumes at the first uncommitted batch.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def publish_batches(
    df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame], object],
    checkpoint: str,
    trigger_interval: str | None,
    stage: bool = False,
) -> StreamingQuery:
    """Start a stateful streaming query that passes each micro-batch of ``df`` to ``write_batch``.

    Every action on a batch recomputes its state update. If ``write_batch`` runs multiple actions, set
    ``stage`` to first materialize the batch in a scratch directory that is reused throughout the run.
    """
    spark = df.sparkSession
    staging_path = scratch_folder(spark, "batch") if stage else None

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if staging_path:
            batch_df.write.mode("overwrite").parquet(staging_path)
            # Read with the caller's session, since adaptive query execution is disabled in the stream's session.
            batch_df = spark.read.schema(batch_df.schema).parquet(staging_path)
        write_batch(batch_df)

    defaults = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, defaults):
        return start(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            checkpoint,
            trigger_interval,
        )
