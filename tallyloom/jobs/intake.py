"""Ingest raw CSV lines: validate them, quarantine malformed lines and load the rest.

Each job takes lines with the columns ``file_name``, ``line_no``, ``landed_at`` and ``line``. A rerun
overwrites derived outputs, but never a complete archive.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from tallyloom.layout import FIELD_COUNT, FIELD_NAMES
from tallyloom.operators.codebook import explode_line_answers
from tallyloom.operators.records import (
    ERROR_STATUSES,
    VALID_STATUSES,
    classify_lines,
    with_digest,
    with_fields,
)
from tallyloom.sources.filesystem import require_disjoint_paths, require_replaceable
from tallyloom.sources.tables import write_table
from tallyloom.sources.text_files import write_text_lines
from tallyloom.workspace import materialize

LINE_KEY = ["file_name", "line_no"]


class ValidationError(RuntimeError):
    """Raised when input files do not match the expected layout."""


class LoadedSurvey(NamedTuple):
    table: DataFrame
    quarantine: DataFrame


def archive_lines(lines: DataFrame, output: str) -> DataFrame:
    """Archive raw lines as a lines table, so that line numbers are computed once for all downstream jobs."""
    return write_table(lines.select(*LINE_KEY, "landed_at", "line"), output)


def load_survey_table(
    lines: DataFrame, output: str, names: Mapping[int, str] = FIELD_NAMES
) -> LoadedSurvey:
    """Store the records with named columns, and the wrongly quoted lines beside them.

    The two are the partitions ``outcome=loaded`` and ``outcome=quarantined`` of one write, so the
    input is parsed once and table and quarantine always come from the same run.
    """
    return split_outcomes(
        write_table(route_lines(lines, names), output, ["outcome"], replace=True)
    )


def route_lines(lines: DataFrame, names: Mapping[int, str] = FIELD_NAMES) -> DataFrame:
    """Tag each line with an ``outcome``: loaded (with parsed fields) or quarantined (with raw text).

    Blank lines and headers are dropped. Also supports streaming DataFrames.
    """
    parsed = with_fields(lines, names).filter(
        col("line_kind").isin("record", "bad_quoting")
    )
    is_record = col("line_kind") == "record"
    outcome = when(is_record, "loaded").otherwise("quarantined")
    bad_line = when(~is_record, col("line"))
    return parsed.select(
        *LINE_KEY, *names.values(), bad_line.alias("bad_line"), outcome.alias("outcome")
    )


def split_outcomes(df: DataFrame) -> LoadedSurvey:
    """Split the saved output of :func:`route_lines` into loaded records and quarantined lines."""
    return LoadedSurvey(
        df.filter(col("outcome") == "loaded").drop("outcome", "bad_line"),
        df.filter(col("outcome") == "quarantined").select(
            *LINE_KEY, col("bad_line").alias("line")
        ),
    )


def validate_survey_files(
    lines: DataFrame, output: str, width: int = FIELD_COUNT, strict: bool = False
) -> DataFrame:
    """Write a report of line counts by file and status. If ``strict``, raise afterwards if any file is invalid."""
    status = col("status")
    file_stats = (
        classify_lines(lines, width)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            *[
                count_if(status == name).alias(f"n_{name}")
                for name in VALID_STATUSES + ERROR_STATUSES
            ],
            F.min(when(status.isin(*ERROR_STATUSES), col("line_no"))).alias(
                "first_bad_line"
            ),
        )
    )
    report = write_table(
        file_stats.withColumn("passed", col("first_bad_line").isNull()),
        output,
        replace=True,
    )
    if strict and (num_failed := report.filter(~col("passed")).count()):
        raise ValidationError(
            f"{num_failed} file(s) did not pass; see the report in {output}"
        )
    return report


def quarantine_bad_lines(
    lines: DataFrame, accepted: str, quarantine: str, width: int = FIELD_COUNT
) -> DataFrame:
    """Write valid records to the CSV directory ``accepted``, then quarantine and return the invalid lines.

    The input is parsed once and materialized as a compressed table, so the two outputs are always consistent.
    """
    require_disjoint_paths(lines.sparkSession, accepted, quarantine)
    for output in (accepted, quarantine):
        require_replaceable(lines, output)
    classified = materialize(classify_lines(lines.select(*LINE_KEY, "line"), width))
    write_text_lines(classified.filter(col("status") == "ok"), accepted)
    invalid_lines = classified.filter(col("status").isin(*ERROR_STATUSES))
    quarantined = invalid_lines.select(
        *LINE_KEY, col("status").alias("reason"), "n_fields", "line"
    )
    return write_table(quarantined, quarantine, replace=True)


def drop_resent_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write the earliest delivery of each record to the CSV directory ``output``, and return occurrence counts.

    Records are deduplicated by digest. The raw text is joined only on the unique keys of the first
    occurrences, so heavily duplicated lines do not create a hot key.
    """
    records = with_digest(lines)
    digest_stats = records.groupBy("digest").agg(
        F.min(struct("landed_at", *LINE_KEY)).alias("first"),
        count("*").alias("n_copies"),
        count_distinct("file_name").alias("n_files"),
    )
    first_occurrences = materialize(
        digest_stats.select("first.file_name", "first.line_no", "n_copies", "n_files")
    )
    write_text_lines(lines.join(first_occurrences, LINE_KEY, "left_semi"), output)
    return first_occurrences


def answers_long_table(lines: DataFrame, fields: DataFrame, output: str) -> DataFrame:
    """Write one row per answer, with field names from the codebook, partitioned by ``section_name``."""
    answers = explode_line_answers(lines, fields, keep=LINE_KEY)
    columns = [*LINE_KEY, "field_name", "item_no", "answer", "section_name"]
    return write_table(answers.select(*columns), output, ["section_name"], replace=True)
