"""SparkSession setup for CLI jobs, and temporary configuration overrides for any session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

SETTINGS = {
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables have few partitions (waves, sections), so writers can skip sorting by the partition columns.
    _MAX_WRITERS_SETTING: "16",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Fraction of rows that operators sample to decide how to partition a table across tasks.
PLANNING_SHARE = 0.01


def build_session(
    app_name: str = "tallyloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and ``spark.checkpoint.dir`` come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started in this context keep their own copy."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task keep one file open per table partition, unless the session sets its own writer limit.

    By default, Spark sorts each task's rows by partition instead, which spills many times the size of the table.
    """
    return session_settings(
        spark,
        {
            _MAX_WRITERS_SETTING: spark.conf.get(
                _MAX_WRITERS_SETTING, SETTINGS[_MAX_WRITERS_SETTING]
            )
        },
    )
