"""Merge respondents from the CSV and online form channels into one table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, sha2, struct, unhex, year

from tallyloom.functions.dates import utc_date
from tallyloom.functions.text import null_if_missing
from tallyloom.layout import FIELD_NAMES
from tallyloom.operators.cleaning import parse_number
from tallyloom.operators.records import parse_records
from tallyloom.operators.responses import SUBMISSION_COLUMNS, latest_responses
from tallyloom.sources.tables import write_table

_ANSWER_COLUMNS = list(FIELD_NAMES.values())


def merge_survey_channels(
    lines: DataFrame, responses: DataFrame, output: str
) -> DataFrame:
    """Write both channels to one table partitioned by wave, dropping duplicate and superseded submissions.

    A ``csv`` row is the earliest delivery of a record; its ``source_id`` is file:line and its wave is the UTC year
    of ``landed_at``. An ``online`` row is a respondent's latest response in a wave; its ``source_id`` is the response
    id. Answers are trimmed, ``NA`` becomes null, and salary is numeric or null. A rerun overwrites the table.
    """
    # Parse before the shuffle, so that only a digest and eight fields are shuffled instead of all 154.
    records = parse_records(lines.withColumn("digest", unhex(sha2("line", 256))))
    first_delivery = F.min(
        struct("landed_at", "file_name", "line_no", *_ANSWER_COLUMNS)
    ).alias("first")
    csv_df = records.groupBy("digest").agg(first_delivery).select("first.*")
    online_df = latest_responses(
        responses.select(*SUBMISSION_COLUMNS, *_ANSWER_COLUMNS)
    )
    merged = (
        csv_df.select(
            lit("csv"),
            concat_ws(":", "file_name", "line_no"),
            year(utc_date("landed_at")),
            *_ANSWER_COLUMNS
        )
        .union(
            online_df.select(
                lit("online"),
                col("response_id").cast("string"),
                "wave",
                *_ANSWER_COLUMNS
            )
        )
        .toDF("channel", "source_id", "wave", *_ANSWER_COLUMNS)
        .withColumns({column: null_if_missing(column) for column in _ANSWER_COLUMNS})
    )
    return write_table(
        parse_number(merged, "salary", on_error="null"), output, ["wave"], replace=True
    )
