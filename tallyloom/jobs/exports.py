"""Export responses and extracts for downstream teams. A rerun overwrites the previous output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyloom.analyses import salary_means
from tallyloom.functions.lists import items
from tallyloom.functions.text import in_set, null_if_missing
from tallyloom.layout import (
    COMPUTING_MAJORS,
    MIN_GROUP_SIZE,
    MISSING,
    PROFESSIONAL_DEVELOPER,
    SINGLE_QUESTIONS,
)
from tallyloom.operators.cleaning import drop_missing, filter_equals, parse_number
from tallyloom.operators.ordering import descending_order
from tallyloom.operators.responses import (
    ResponseSplit,
    distinct_wide_responses,
    filter_valid_salaries,
)
from tallyloom.session import shuffle_partitions
from tallyloom.sources.csv_files import write_csv
from tallyloom.sources.results import write_results
from tallyloom.sources.tables import write_table

_LIST_COLUMNS = ("languages", "ides")


def clean_responses(
    responses: DataFrame,
    output: str,
    strict: bool = False,
    *,
    deliveries: ResponseSplit | None = None
) -> DataFrame:
    """Write a typed table partitioned by wave, with trimmed answers, nulls for ``NA``, arrays and a numeric salary.

    ``salary_status`` distinguishes missing salaries from unparseable ones; ``strict`` fails on the latter.
    """
    df = distinct_wide_responses(
        responses,
        "wave",
        *SINGLE_QUESTIONS,
        *_LIST_COLUMNS,
        "salary",
        deliveries=deliveries,
    )
    typed = df.select(
        "response_id",
        "wave",
        *[null_if_missing(column).alias(column) for column in SINGLE_QUESTIONS],
        *[items(null_if_missing(column)).alias(column) for column in _LIST_COLUMNS],
        "salary",
        null_if_missing("salary").isNull().alias("unanswered"),
    )
    status = (
        when(col("salary").isNotNull(), "valid")
        .when(col("unanswered"), "missing")
        .otherwise("invalid")
    )
    parsed = parse_number(typed, "salary", on_error="fail" if strict else "null")
    return write_table(
        parsed.withColumn("salary_status", status).drop("unanswered"),
        output,
        ["wave"],
        replace=True,
    )


def cohort_extract(
    responses: DataFrame,
    output: str,
    cohort: str = PROFESSIONAL_DEVELOPER,
    marker: str = MISSING,
    majors: Sequence[str] = COMPUTING_MAJORS,
) -> DataFrame:
    """Export the cohort's rows that have a country and salary to CSV, keeping raw values and flagging ``majors``."""
    cohort_df = drop_missing(
        filter_equals(responses, "professional", cohort), ["country", "salary"], marker
    )
    extract = cohort_df.select(
        "response_id",
        "country",
        coalesce("major", lit(marker)).alias("major"),
        "salary",
        in_set("major", majors).alias("computing_major"),
    )
    return write_csv(extract, output)


def export_salary_ranking(
    responses: DataFrame, output: str, files: int | None = None
) -> None:
    """Write ``response_id<TAB>salary`` lines, globally sorted by descending salary across files in name order.

    Defaults to one file per shuffle partition, with a minimum of two.
    """
    files = files or max(2, shuffle_partitions(responses.sparkSession))
    salaries = filter_valid_salaries(responses).select("response_id", "salary")
    write_results(
        salaries.dropDuplicates(["response_id"]),
        output,
        descending_order("salary", "response_id"),
        files,
    )


def salary_cube(
    responses: DataFrame, output: str, min_count: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Write a cube of mean salary over wave, country and education as a table."""
    return write_table(
        salary_means.salary_cube(responses, min_count), output, replace=True
    )
