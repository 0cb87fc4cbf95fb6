"""Queries that ingest, validate, maintain and export the survey data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.analyses import quality
from tallyloom.jobs import channels, disclosure, exports, incremental, intake, refresh
from tallyloom.operators import records
from tallyloom.sources.results import read_results
from tallyloom.sources.tables import read_fields, read_lines, read_responses, read_table
from tallyloom.workspace import scratch_folder


def load_survey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV records into a table with named columns."""
    return intake.load_survey_table(
        read_lines(spark, data_dir), scratch_folder(spark, "survey")
    ).table


def validate_survey_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input file's line counts by status and whether it passes validation."""
    return intake.validate_survey_files(
        read_lines(spark, data_dir), scratch_folder(spark, "validation")
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that fail strict parsing and return them with the rejection reason."""
    output_dir = scratch_folder(spark, "strict-scan")
    return intake.quarantine_bad_lines(
        read_lines(spark, data_dir),
        f"{output_dir}/accepted",
        f"{output_dir}/quarantine",
    )


def scan_escaped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all fields of each line, accepting both doubled and backslash-escaped quotes."""
    return records.scan_escaped_csv(read_lines(spark, data_dir).drop("landed_at"))


def drop_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records, returning the first delivery of each with its delivery and file counts."""
    return intake.drop_resent_lines(
        read_lines(spark, data_dir), scratch_folder(spark, "originals")
    )


def answers_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the CSV records and write a table with one row per answer."""
    lines = read_lines(spark, data_dir)
    fields = read_fields(spark, data_dir)
    return intake.answers_long_table(
        lines, fields, scratch_folder(spark, "answers")
    ).drop("section_name")


def incremental_salary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load salary totals per country in yearly batches, then retry the last batch to exercise idempotency."""
    lines = read_table(spark, data_dir, "survey_lines")
    output_dir = scratch_folder(spark, "salary-totals")
    for batch in incremental.update_salary_totals(lines, output_dir)[-1:]:
        incremental.merge_salary_totals(lines, batch, output_dir)
    return incremental.read_salary_totals(spark, output_dir)


def upsert_latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all responses into a table in three batches and return the current records."""
    output_dir = scratch_folder(spark, "current-responses")
    for batch in incremental.split_by_arrival_time(read_responses(spark, data_dir), 3):
        incremental.upsert_responses(batch, output_dir)
    current = incremental.read_current_responses(spark, output_dir)
    return current.select(
        "response_id", "respondent_id", "wave", "received_at", "country", "salary"
    )


def clean_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned, typed copy of the responses."""
    return exports.clean_responses(
        read_responses(spark, data_dir), scratch_folder(spark, "clean-responses")
    )


def cohort_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The professional developers with a country and a salary, exported as CSV."""
    return exports.cohort_extract(
        read_responses(spark, data_dir), scratch_folder(spark, "cohort")
    )


def export_salary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all salaries in descending order across multiple text files and read them back."""
    output_dir = scratch_folder(spark, "salary-ranking")
    exports.export_salary_ranking(read_responses(spark, data_dir), output_dir)
    return read_results(spark, output_dir).select(
        "place",
        col("key").cast("bigint").alias("response_id"),
        col("value").alias("salary_text"),
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are near-duplicates of an earlier file with a different name."""
    return quality.resent_files(read_lines(spark, data_dir))


def public_use_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a public-use file with ids removed and rare answer combinations suppressed."""
    return disclosure.public_use_file(
        read_responses(spark, data_dir), scratch_folder(spark, "public-use")
    )


def merge_survey_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge respondents from the CSV files and the online form and write them as one table."""
    lines = read_lines(spark, data_dir)
    responses = read_responses(spark, data_dir)
    return channels.merge_survey_channels(
        lines, responses, scratch_folder(spark, "all-channels")
    )


def survey_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh after an incomplete run in the same directory and return its control totals."""
    refresh_args = (
        read_lines(spark, data_dir),
        read_responses(spark, data_dir),
        scratch_folder(spark, "refresh"),
    )
    refresh.write_outputs(*refresh_args)
    return refresh.survey_refresh(*refresh_args)
