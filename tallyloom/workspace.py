"""Storage for intermediate results that must survive executor loss.

All results are written to the shared directory configured by ``spark.checkpoint.dir``.
"""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, Row, SparkSession

from tallyloom.session import session_settings
from tallyloom.sources.filesystem import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parent directory reserved for all of this process's scratch directories.
_RUN_FOLDER = f"tallyloom-{uuid.uuid4().hex}"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/{_RUN_FOLDER}/{prefix}-{uuid.uuid4().hex}"


def remove_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories. DataFrames that read from them become unusable."""
    fs, hadoop_path = resolve_hadoop_path(
        spark, f"{shared_folder(spark)}/{_RUN_FOLDER}"
    )
    fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving its partitions and their order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    Unlike a checkpoint, the table supports column pruning and has size statistics for planning
    broadcast joins. Upstream shuffle files are cleaned up immediately, so a multi-step job only
    needs enough local disk for its largest step.
    """
    path = scratch_folder(df.sparkSession, "stage")
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table, such as a codebook, to the driver. Raises ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows
