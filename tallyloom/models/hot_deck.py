"""Sequential hot-deck imputation: fill missing salaries from comparable responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from tallyloom.functions.numbers import parse_double
from tallyloom.functions.text import null_if_missing
from tallyloom.operators.responses import distinct_responses
from tallyloom.operators.scans import with_filled_value


def hot_deck_salaries(responses: DataFrame) -> DataFrame:
    """Impute each missing salary from a donor with the same wave, country and education.

    The donor is the nearest earlier response with an observed salary, falling back to the nearest later one.
    ``origin`` indicates whether the salary is observed (``own``), imputed (``donor``) or still missing (``none``).
    """
    deduplicated = distinct_responses(
        responses,
        "wave",
        "received_at",
        null_if_missing("country").alias("country"),
        null_if_missing("education").alias("education"),
        parse_double("salary").alias("salary"),
    )
    has_salary = col("salary").isNotNull()
    is_eligible_donor = (
        has_salary & col("country").isNotNull() & col("education").isNotNull()
    )
    donor_value = when(is_eligible_donor, struct("response_id", "salary"))
    matched = with_filled_value(
        deduplicated,
        ["wave", "country", "education"],
        ["received_at", "response_id"],
        donor_value,
        "donor",
    )
    return matched.select(
        "response_id",
        coalesce("salary", "donor.salary").alias("salary"),
        when(has_salary, "own")
        .when(col("donor").isNotNull(), "donor")
        .otherwise("none")
        .alias("origin"),
        when(~has_salary, col("donor.response_id")).alias("donor_id"),
    )
