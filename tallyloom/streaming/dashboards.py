"""Streaming aggregations that update dashboard tables as responses arrive.

Aggregates live in Spark's state store, and each micro-batch is committed to a
:class:`~tallyloom.sources.snapshots.SnapshotTable` at ``output``. Batches emit current values
rather than increments, so replaying one after a restart is idempotent. No watermark is set
because uploads can arrive weeks late and must still be counted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    element_at,
    lit,
    map_from_arrays,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyloom.analyses.headline import TOP_IDES, TOP_LANGUAGES
from tallyloom.functions.dates import utc_date
from tallyloom.functions.numbers import parse_double
from tallyloom.functions.text import to_category, in_set, trim
from tallyloom.layout import (
    COMPUTING_MAJORS,
    MIN_GROUP_SIZE,
    PROFESSIONAL_DEVELOPER,
    UNITED_STATES,
)
from tallyloom.operators.aggregates import (
    conditional_share,
    count_values,
    group_mean,
    filter_by_min_group_size,
)
from tallyloom.operators.cleaning import explode_questions, filter_equals
from tallyloom.operators.ordering import (
    descending_order,
    sort_by_value,
    top_k_per_group,
    cast_place_to_int,
)
from tallyloom.operators.responses import (
    SUBMISSION_COLUMNS,
    latest_responses,
    filter_valid_salaries,
)
from tallyloom.sources.snapshots import SnapshotTable
from tallyloom.streaming.inbox import deduplicate_responses
from tallyloom.streaming.revisions import IncrementalSalaryMeans
from tallyloom.streaming.runner import publish_batches

TOP_K_LIMITS = {"ides": TOP_IDES, "languages": TOP_LANGUAGES}
_MICROS_PER_HOUR = 60 * 60 * 1_000_000


def cs_background_ratio(
    responses: DataFrame,
    output: str,
    checkpoint: str,
    cohort: str = PROFESSIONAL_DEVELOPER,
    majors: Sequence[str] = COMPUTING_MAJORS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the share of the cohort with a computing major, per wave."""
    shares = conditional_share(
        filter_equals(responses, "professional", cohort),
        in_set("major", majors),
        by=["wave"],
    )
    table = SnapshotTable(responses.sparkSession, output)
    return publish_batches(shares, "complete", table.replace, checkpoint, every)


def top_answers(
    responses: DataFrame,
    output: str,
    checkpoint: str,
    lengths: Mapping[str, int] = TOP_K_LIMITS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the top-k answers per wave and multi-select question, with exact counts.

    Counts never decrease, so only the current top k and the answers updated in this batch can qualify.
    Only those candidates are ranked, regardless of how many write-in answers the state holds.
    """
    counts = count_values(
        explode_questions(responses, ["wave"], list(lengths)),
        "wave",
        "question",
        "item",
    )
    max_rank = element_at(
        map_from_arrays(lit(list(lengths)), lit(list(lengths.values()))),
        col("question"),
    )
    table = SnapshotTable(responses.sparkSession, output)

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        latest_counts = candidates.groupBy("wave", "question", "item").agg(
            F.max("mentions").alias("mentions")
        )
        order_by = descending_order("mentions", "item")
        ranked_df = top_k_per_group(
            latest_counts, ["wave", "question"], order_by, max(lengths.values())
        )
        return ranked_df.filter(col("place") <= max_rank).select(
            "wave", "question", "place", "item", "mentions"
        )

    def write_batch(batch_df: DataFrame) -> None:
        table.merge(
            batch_df.withColumn("place", lit(None).cast("int")), rank_candidates
        )

    return publish_batches(counts, "update", write_batch, checkpoint, every)


def salary_by_country(
    responses: DataFrame,
    output: str,
    checkpoint: str,
    min_count: int = MIN_GROUP_SIZE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a ranking of countries by mean salary, deduplicating redelivered responses."""
    salaries = filter_valid_salaries(responses, ["country"]).select(
        "response_id", "country", "salary"
    )
    means = group_mean(deduplicate_responses(salaries), ["country"], "salary")
    table = SnapshotTable(responses.sparkSession, output)

    def write_batch(batch_df: DataFrame) -> None:
        table.replace(
            cast_place_to_int(sort_by_value(batch_df, "avg_salary", "country"))
        )

    return publish_batches(
        filter_by_min_group_size(means, "n", min_count),
        "complete",
        write_batch,
        checkpoint,
        every,
        stage=True,
    )


def revised_salary_by_education(
    responses: DataFrame,
    output: str,
    checkpoint: str,
    country: str = UNITED_STATES,
    min_count: int = MIN_GROUP_SIZE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one country's mean salary per wave and education, retracting earlier answers on resubmission.

    The state store holds each respondent's latest response. Responses that contribute to a mean are logged under
    ``<output>/counted`` with exact totals, which are updated incrementally for the respondents in each batch.
    """
    salary = when(trim("country") == country, parse_double("salary"))
    answers = responses.select(
        *SUBMISSION_COLUMNS,
        to_category("education").alias("education"),
        salary.alias("salary"),
    )
    salary_means = IncrementalSalaryMeans(
        responses.sparkSession, f"{output}/counted", by=["wave", "education"]
    )
    table = SnapshotTable(responses.sparkSession, output)

    def write_batch(batch_df: DataFrame) -> None:
        salary_means.revise(batch_df)
        table.replace(filter_by_min_group_size(salary_means.means(), "n", min_count))

    return publish_batches(
        latest_responses(answers), "update", write_batch, checkpoint, every, stage=True
    )


def daily_fieldwork(
    responses: DataFrame,
    output: str,
    checkpoint: str,
    late_hours: int = 48,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts of responses, late arrivals and reported salaries per country and UTC submission date.

    The table is partitioned by month, and each batch rewrites only the affected partitions.
    """
    delay_micros = unix_micros("received_at") - unix_micros("submitted_at")
    flagged_df = responses.select(
        "response_id",
        utc_date(coalesce("submitted_at", "received_at")).alias("day"),
        to_category("country").alias("country"),
        (delay_micros > late_hours * _MICROS_PER_HOUR).alias("late"),
        parse_double("salary").isNotNull().alias("paid"),
    )
    metrics = {
        "n_responses": count("*"),
        "n_late": count_if("late"),
        "n_salaries": count_if("paid"),
    }
    daily_counts = (
        deduplicate_responses(flagged_df)
        .groupBy("day", "country")
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
    )
    table = SnapshotTable(
        responses.sparkSession, output, partition_by="year(day) * 100 + month(day)"
    )

    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "country").agg(
            *[F.max(name).alias(name) for name in metrics]
        )

    return publish_batches(
        daily_counts,
        "update",
        lambda df: table.merge(df, merge_counts),
        checkpoint,
        every,
        stage=True,
    )
