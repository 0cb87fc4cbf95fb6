"""Survey data quality checks: drop-off, straightlining, duplicate file deliveries and channel effects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    get,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tallyloom.analyses.ratings import SCALE, get_rating_fields, with_ratings
from tallyloom.functions import csv
from tallyloom.functions.text import trim
from tallyloom.layout import MIN_GROUP_SIZE, MISSING, SINGLE_QUESTIONS, positions_of
from tallyloom.operators.aggregates import with_group_totals
from tallyloom.operators.cleaning import with_columns_no_pushdown, trim_and_drop_missing
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.records import parse_records, with_digest
from tallyloom.workspace import checkpoint, materialize


def questionnaire_dropoff(lines: DataFrame, fields: DataFrame) -> DataFrame:
    """Count the records that reached, answered and stopped at each section, in questionnaire order.

    A record reached a section if it has an answer in that section or a later one. Records are reduced to
    per-section answered flags, so only the few distinct patterns are shuffled.
    """
    sections = fields.groupBy("section_name").agg(
        sort_array(collect_set("field_no")).alias("positions")
    )
    form_layout = sections.select(
        sort_array(collect_list(struct("positions", "section_name")))
    ).scalar()

    def is_answered(position: Column) -> Column:
        cell = get("cells", position)
        return (cell != MISSING) & ~trim(csv.unquote(cell)).isin("", MISSING)

    records = with_columns_no_pushdown(
        lines, cells=when(csv.is_record("line"), csv.split_raw_fields("line"))
    ).dropna(subset="cells")
    pattern = transform(
        "form",
        lambda section: exists(section["positions"], is_answered).eqNullSafe(True),
    )
    patterns = (
        records.withColumn("form", form_layout)
        .select(pattern.alias("answered"))
        .groupBy("answered")
        .count()
    )
    exploded = patterns.withColumn("form", form_layout).select(
        "answered",
        "count",
        posexplode("form.section_name").alias("index", "section_name"),
    )
    answered = get("answered", "index")
    answered_later = array_contains(
        F.slice("answered", col("index") + 2, size("answered")), True
    )
    flags = {
        "n_reached": answered | answered_later,
        "n_answered": answered,
        "n_stopped": answered & ~answered_later,
    }
    return exploded.groupBy((col("index") + 1).alias("place"), "section_name").agg(
        *[
            F.sum(when(flag, col("count")).otherwise(0)).alias(name)
            for name, flag in flags.items()
        ]
    )


def straightlining_scores(
    lines: DataFrame, fields: DataFrame, min_rated: int = 5, min_percent: int = 75
) -> DataFrame:
    """Find each record's most frequent ``rating`` and flag near-constant ratings, which suggest inattention."""
    rated = with_columns_no_pushdown(
        with_ratings(lines, get_rating_fields(fields)), given=array_remove("ratings", 0)
    )
    counts = {
        rating: size("given") - size(array_remove("given", rating))
        for rating in map(int, SCALE)
    }
    count_structs = [
        struct(count.alias("n_same"), lit(rating).alias("rating"))
        for rating, count in counts.items()
    ]
    scored = with_columns_no_pushdown(
        rated, n_rated=size("given"), favourite=greatest(*count_structs)
    )
    scored = scored.select(
        "file_name", "line_no", "n_rated", "favourite.rating", "favourite.n_same"
    )
    is_flagged = 100 * col("n_same") >= min_percent * col("n_rated")
    return scored.filter(col("n_rated") >= min_rated).withColumn("flagged", is_flagged)


def resent_files(lines: DataFrame, min_percent: int = 50) -> DataFrame:
    """Find files that fully or partially duplicate an earlier file under a new name.

    ``n_shared`` of a file's ``n_records`` distinct records were first delivered in ``source_file``.
    Each record is matched only to its first delivery, which avoids pairwise file comparisons.
    """
    records = with_digest(lines)
    deliveries = materialize(
        records.groupBy("digest", "file_name").agg(
            F.min("landed_at").alias("landed_at")
        )
    )
    first_deliveries = (
        deliveries.groupBy("digest")
        .agg(
            F.min(struct("landed_at", "file_name"))["file_name"].alias("source_file"),
            F.count("*").alias("files"),
        )
        .filter(col("files") > 1)
    )
    with_source = join_lookup(
        deliveries, materialize(first_deliveries), ["digest"], weight="files"
    )
    duplicates = with_source.filter(col("file_name") != col("source_file"))
    overlaps = duplicates.groupBy("file_name", "source_file").agg(
        F.count("*").alias("n_shared")
    )
    record_counts = deliveries.groupBy("file_name").agg(F.count("*").alias("n_records"))
    return overlaps.join(record_counts, "file_name").filter(
        100 * col("n_shared") >= min_percent * col("n_records")
    )


def channel_comparison(
    lines: DataFrame,
    responses: DataFrame,
    questions: Sequence[str] = SINGLE_QUESTIONS,
    min_count: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compare each answer's share between the CSV files and the online form with a two-proportion z-test.

    Use this to check that both channels reach similar respondents before pooling them.
    """
    csv_responses = parse_records(lines, positions_of(*questions)).select(
        lit(False).alias("online"), *questions
    )
    combined = csv_responses.union(responses.select(lit(True), *questions))
    answers = trim_and_drop_missing(
        combined.unpivot("online", list(questions), "question", "answer"), ["answer"]
    )
    counts = checkpoint(
        answers.groupBy("question", "answer").agg(
            count_if(~col("online")).alias("n_csv"),
            count_if("online").alias("n_online"),
        )
    )
    base_aggs = F.sum("n_csv").alias("base_csv"), F.sum("n_online").alias("base_online")
    counts = with_group_totals(counts, ["question"], *base_aggs)
    n = col("n_csv") + col("n_online")
    base = col("base_csv") + col("base_online")
    csv_share = try_divide("n_csv", "base_csv")
    online_share = try_divide("n_online", "base_online")
    std_error = sqrt(
        try_divide(
            n * (1 - n / base), col("base_csv").cast("double") * col("base_online")
        )
    )
    z_value = try_divide(online_share - csv_share, std_error)
    metrics = {"csv_share": csv_share, "online_share": online_share, "z_value": z_value}
    return (
        counts.filter(n >= min_count)
        .withColumns(metrics)
        .drop("base_csv", "base_online")
    )
