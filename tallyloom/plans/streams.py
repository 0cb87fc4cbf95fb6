"""Queries that replay the stored tables through the streaming jobs until all input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyloom.session import session_settings, shuffle_partitions
from tallyloom.sources.snapshots import read_snapshot
from tallyloom.sources.tables import read_table
from tallyloom.streaming import dashboards, loading
from tallyloom.streaming.inbox import replay_table
from tallyloom.workspace import scratch_folder


def stream_load_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming CSV records to a table with exactly-once semantics."""
    return loading.read_loaded_survey(
        spark, _run_backfill(spark, data_dir, "survey_lines", loading.load_survey)
    ).table


def stream_cs_background_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wave's live share of professional developers with a computing major."""
    return _run_dashboard(spark, data_dir, dashboards.cs_background_ratio)


def stream_top_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running top ten IDEs and top twenty languages per wave."""
    return _run_dashboard(spark, data_dir, dashboards.top_answers)


def stream_salary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by running mean salary."""
    return _run_dashboard(spark, data_dir, dashboards.salary_by_country)


def stream_revised_salary_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live United States salary means per education, revised when respondents resubmit."""
    return _run_dashboard(spark, data_dir, dashboards.revised_salary_by_education)


def stream_daily_fieldwork(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running response counts per day and country."""
    return _run_dashboard(spark, data_dir, dashboards.daily_fieldwork)


def _run_dashboard(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery]
) -> DataFrame:
    return read_snapshot(spark, _run_backfill(spark, data_dir, "survey_responses", job))


def _run_backfill(
    spark: SparkSession, data_dir: str, table: str, job: Callable[..., StreamingQuery]
) -> str:
    job_dir = scratch_folder(spark, job.__name__)
    input_stream = replay_table(spark, data_dir, table)
    # Spark does not coalesce streaming state partitions, so cap them at the table's number of input splits.
    num_splits = max(1, read_table(spark, data_dir, table).rdd.getNumPartitions())
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                min(num_splits, shuffle_partitions(spark))
            )
        },
    ):
        query = job(input_stream, f"{job_dir}/output", f"{job_dir}/checkpoint")
    query.awaitTermination()
    return f"{job_dir}/output"
