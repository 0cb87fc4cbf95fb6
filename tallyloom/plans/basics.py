"""Standalone queries that apply each basic operator to the survey tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom import layout
from tallyloom.functions import text
from tallyloom.operators import aggregates, cleaning, ordering
from tallyloom.operators.responses import distinct_responses, filter_valid_salaries
from tallyloom.sources import csv_files, results
from tallyloom.sources.tables import read_responses
from tallyloom.sources.text_files import ARCHIVE_LINE_END, restore_csv_folder
from tallyloom.workspace import scratch_folder

_CSV_OPTIONS = csv_files.CsvOptions(line_end=ARCHIVE_LINE_END)


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every parseable CSV line, including headers, into 154 positional string columns."""
    return csv_files.scan_csv(spark, restore_csv_folder(spark, data_dir), _CSV_OPTIONS)


def select_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight named fields from every parseable CSV line, including headers."""
    scanned = csv_files.scan_csv(
        spark,
        restore_csv_folder(spark, data_dir),
        _CSV_OPTIONS,
        list(layout.FIELD_NAMES),
    )
    return cleaning.select_positions(
        scanned, dict(enumerate(layout.FIELD_NAMES.values()))
    )


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight named fields from every parseable CSV line, excluding headers."""
    header_texts = {
        layout.FIELD_NAMES[position]: header
        for position, header in layout.HEADER_TEXTS.items()
    }
    return cleaning.drop_header_rows(select_positions(spark, data_dir), header_texts)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The background of the professional developers."""
    cohort = cleaning.filter_equals(
        read_responses(spark, data_dir), "professional", layout.PROFESSIONAL_DEVELOPER
    )
    return cohort.select("response_id", "country", "education", "major")


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a missing country or salary."""
    answers = read_responses(spark, data_dir).select("response_id", "country", "salary")
    return cleaning.drop_missing(answers, ["country", "salary"])


def in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's major with a flag for computing majors."""
    is_computing_major = text.in_set("major", layout.COMPUTING_MAJORS)
    return read_responses(spark, data_dir).select(
        "response_id", "major", is_computing_major.alias("computing_major")
    )


def trim_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from each row's country and education."""
    answers = read_responses(spark, data_dir).select(
        "response_id", "country", "education"
    )
    return cleaning.trim_fields(answers, ["country", "education"])


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse salaries as numbers, dropping rows that fail to parse."""
    return cleaning.parse_number(
        read_responses(spark, data_dir).select("response_id", "salary"),
        "salary",
        "drop",
    )


def explode_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each distinct response into one row per language or IDE mention."""
    questions = ["languages", "ides"]
    responses = distinct_responses(read_responses(spark, data_dir), *questions)
    return cleaning.explode_questions(responses, ["response_id"], questions)


def conditional_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all rows with a computing major."""
    return aggregates.conditional_share(
        read_responses(spark, data_dir), text.in_set("major", layout.COMPUTING_MAJORS)
    )


def count_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions of each language."""
    mentions = cleaning.explode_answers(
        read_responses(spark, data_dir), "languages", name="language"
    )
    return aggregates.count_values(mentions, "language")


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the salary count and mean per country, excluding missing countries."""
    return aggregates.group_mean(
        filter_valid_salaries(read_responses(spark, data_dir), ["country"]),
        ["country"],
        "salary",
    )


def min_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary of each country with at least ten salaries."""
    return aggregates.filter_by_min_group_size(group_mean(spark, data_dir))


def sort_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort languages by mention count in descending order."""
    return ordering.sort_by_value(count_values(spark, data_dir), "mentions", "language")


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most mentioned languages."""
    return ordering.top_k(count_values(spark, data_dir), "mentions", "language", 3)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mention counts sorted by language name."""
    return ordering.sort_by_key(count_values(spark, data_dir), "language")


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write countries ranked by mean salary to a result file and read it back."""
    output_dir = scratch_folder(spark, "ranking")
    means = min_group_size(spark, data_dir).select("country", "avg_salary")
    results.write_results(
        means, output_dir, ordering.descending_order("avg_salary", "country")
    )
    return results.read_results(spark, output_dir).select(
        "place",
        col("key").alias("country"),
        col("value").cast("double").alias("avg_salary"),
    )
