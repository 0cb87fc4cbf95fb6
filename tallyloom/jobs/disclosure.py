"""Anonymize responses for public release."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, least, lit, sequence, when

from tallyloom.functions.numbers import parse_double
from tallyloom.functions.text import to_category
from tallyloom.layout import MIN_GROUP_SIZE
from tallyloom.operators.responses import ResponseSplit, distinct_wide_responses
from tallyloom.session import shuffle_partitions
from tallyloom.sources.tables import write_table
from tallyloom.workspace import materialize

# Attributes that could be used to re-identify a respondent, in priority order. The last is suppressed first.
QUASI_IDENTIFIERS = ("wave", "country", "professional", "education")


def public_use_file(
    responses: DataFrame,
    output: str,
    min_count: int = MIN_GROUP_SIZE,
    band: int = 10_000,
    top_band: int = 300_000,
    *,
    deliveries: ResponseSplit | None = None,
) -> DataFrame:
    """Write one row per response, without ids, enforcing k-anonymity by local suppression.

    When fewer than ``min_count`` responses share a combination of quasi-identifiers, the last one is set to
    null and the suppressed rows are regrouped. This repeats until the group is large enough or no
    quasi-identifiers remain. If the final group is still too small, its salaries are also suppressed so that
    its rows disclose nothing. Salaries are bucketed into bands, and the top band is open-ended.
    """
    salary = parse_double("salary")
    salary_band = when(
        salary >= 0, floor(least(salary, lit(top_band)) / band) * band
    ).cast("int")
    answers = [
        to_category(question).alias(question) for question in QUASI_IDENTIFIERS[1:]
    ]
    deduplicated = distinct_wide_responses(
        responses,
        "wave",
        *answers,
        salary_band.alias("salary_band"),
        deliveries=deliveries,
    )
    # Work only with counts from here and regenerate the rows from them, so the input row order cannot leak.
    pending = materialize(
        deduplicated.groupBy(*QUASI_IDENTIFIERS, "salary_band").count()
    )
    released = []
    for num_keys in range(len(QUASI_IDENTIFIERS), 0, -1):
        keys = list(QUASI_IDENTIFIERS[:num_keys])
        safe_groups = materialize(
            pending.groupBy(*keys)
            .agg(F.sum("count").alias("n"))
            .filter(col("n") >= min_count)
        )
        released.append(pending.join(safe_groups, keys, "left_semi"))
        pending = materialize(
            pending.join(safe_groups, keys, "left_anti").drop(keys[-1])
        )
    meets_min_count = pending.select(F.sum("count")).scalar() >= min_count
    released.append(
        pending.withColumn("salary_band", when(meets_min_count, col("salary_band")))
    )
    counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), released
    )
    return write_table(
        _replicate_rows(counts).select(*QUASI_IDENTIFIERS, "salary_band"),
        output,
        replace=True,
    )


def _replicate_rows(df: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    """Repeat each row ``count`` times. Large counts are split into chunks and repartitioned to avoid skew."""
    num_partitions = shuffle_partitions(df.sparkSession)
    chunks = df.withColumn(
        "first", explode(sequence(lit(1), "count", lit(chunk_size)))
    ).repartition(num_partitions)
    return chunks.withColumn(
        "copy",
        explode(sequence("first", least(col("first") + chunk_size - 1, "count"))),
    )
