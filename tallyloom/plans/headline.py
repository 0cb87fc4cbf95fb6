"""Queries that run the headline analyses end to end, from CSV input to result files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.jobs.report import ReportOptions, run_analysis, run_report
from tallyloom.sources.results import read_results
from tallyloom.sources.text_files import ARCHIVE_LINE_END, restore_csv_folder
from tallyloom.workspace import scratch_folder

_OPTIONS = ReportOptions(line_end=ARCHIVE_LINE_END)


def cs_background_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of professional developers who studied a computing major."""
    return _run_headline_analysis(spark, data_dir, "cs_background_ratio")


def top_ides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned IDEs."""
    return _run_headline_analysis(spark, data_dir, "top_ides")


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most mentioned programming languages."""
    return _run_headline_analysis(spark, data_dir, "top_languages")


def salary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries with at least ten salaries by mean salary, highest first."""
    return _run_headline_analysis(spark, data_dir, "salary_by_country")


def salary_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education levels in the United States, highest mean salary first."""
    return _run_headline_analysis(spark, data_dir, "salary_by_education")


def salary_by_country_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean salary for each distinct country spelling, sorted by name."""
    return _run_headline_analysis(spark, data_dir, "salary_by_country_all")


def salary_by_parents_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean salary per parental education level, sorted by name."""
    return _run_headline_analysis(spark, data_dir, "salary_by_parents_education")


def survey_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all seven headline results together and read them back as one row per line."""
    output_dir = scratch_folder(spark, "report")
    run_report(spark, restore_csv_folder(spark, data_dir), output_dir, options=_OPTIONS)
    return read_results(spark, output_dir).select(
        "analysis",
        col("place").cast("int"),
        col("key").alias("result_key"),
        col("value").cast("double").alias("result_value"),
    )


def _run_headline_analysis(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return run_analysis(
        name,
        spark,
        restore_csv_folder(spark, data_dir),
        scratch_folder(spark, name),
        _OPTIONS,
    )
