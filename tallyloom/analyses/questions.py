"""Tabulations of the whole questionnaire, built from CSV lines and the codebook.

Each counts the raw cell values of all questions in a single pass, then derives its result from those counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    least,
    length,
    size,
    sqrt,
    when,
)

from tallyloom.functions.csv import field_at
from tallyloom.functions.text import trim
from tallyloom.layout import FIELD_POSITIONS, MISSING
from tallyloom.operators.aggregates import aggregate_by_set_member
from tallyloom.operators.cleaning import with_columns_no_pushdown
from tallyloom.operators.codebook import (
    CLOSED_KINDS,
    cell_answers,
    cell_text,
    explode_line_answers,
    filter_by_kind,
    get_offered_choices,
)
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.operators.records import count_cells


def question_profile(lines: DataFrame, fields: DataFrame) -> DataFrame:
    """Profile each field: answered, ``NA`` and empty counts, distinct answer count and maximum answer length."""
    value_counts = (
        count_cells(lines, fields)
        .groupBy("field_name", cell_text().alias("text"))
        .agg(F.sum("n").alias("n"))
    )
    text, n = col("text"), col("n")
    is_answered = ~text.isin("", MISSING)
    count_aggs = {
        "n_answered": F.sum(when(is_answered, n)),
        "n_missing": F.sum(when(text == MISSING, n)),
        "n_empty": F.sum(when(text == "", n)),
        "n_distinct": count_if(is_answered),
    }
    profiles = value_counts.groupBy("field_name").agg(
        *[expr.alias(name) for name, expr in count_aggs.items()],
        F.max(when(is_answered, length(text))).alias("max_length"),
    )
    return (
        fields.select("field_name")
        .join(profiles, "field_name", "left")
        .fillna(0, list(count_aggs))
    )


def topline_frequencies(lines: DataFrame, fields: DataFrame) -> DataFrame:
    """Count the records giving each closed-question answer, with their share of those that answered the question."""
    cell_counts = count_cells(lines, filter_by_kind(fields, *CLOSED_KINDS))
    answered = cell_counts.select(
        "field_name", array_distinct(cell_answers()).alias("answers"), "n"
    )
    counts = aggregate_by_set_member(
        answered.filter(size("answers") > 0),
        "answers",
        "answer",
        ["field_name"],
        n=F.sum("n"),
    )
    return counts.withColumnRenamed("base_n", "base").withColumn(
        "share", col("n") / col("base")
    )


def off_codebook_answers(
    lines: DataFrame, fields: DataFrame, choices: DataFrame
) -> DataFrame:
    """Find closed-question answers that are not in the codebook, with their mention and file counts."""
    answers = explode_line_answers(
        lines, filter_by_kind(fields, *CLOSED_KINDS), keep=["file_name"]
    )
    valid_choices = broadcast_if_small(choices.withColumnRenamed("choice", "answer"))
    unmatched = answers.join(valid_choices, ["field_name", "answer"], "left_anti")
    return unmatched.groupBy("field_name", "answer").agg(
        count("*").alias("mentions"), count_distinct("file_name").alias("n_files")
    )


def banner_crosstabs(
    lines: DataFrame, fields: DataFrame, choices: DataFrame
) -> DataFrame:
    """Cross-tabulate every single-choice and rating question by respondent cohort.

    ``share`` is the answer's share within the cohort, and ``lift`` is that share divided by its overall share.
    """
    share = col("n") / col("cohort_total")
    lift = share / (col("answer_total") / col("total"))
    return _contingency_tables(lines, fields, choices).select(
        "field_name", "cohort", "answer", "n", share.alias("share"), lift.alias("lift")
    )


def question_associations(
    lines: DataFrame, fields: DataFrame, choices: DataFrame
) -> DataFrame:
    """Compute Pearson's chi-square statistic and Cramer's V between each question and the respondent cohort."""
    margin_product = col("cohort_total").cast("decimal(19,0)") * col("answer_total")
    expected = margin_product.cast("double") / col("total")
    table_stats = (
        _contingency_tables(lines, fields, choices)
        .groupBy("field_name")
        .agg(
            F.sum("n").alias("n"),
            F.sum((col("n") - expected) ** 2 / expected).alias("filled_cells"),
            F.sum(margin_product).alias("filled_margins"),
            count_distinct("cohort").alias("cohorts"),
            count_distinct("answer").alias("answers"),
        )
        .filter(least("cohorts", "answers") >= 2)
    )
    # Each empty cell contributes its expected count to chi-square, and the expected counts of all cells sum to n.
    empty_term = (
        col("n").cast("decimal(19,0)") * col("n") - col("filled_margins")
    ).cast("double") / col("n")
    chi_square = col("filled_cells") + empty_term
    return table_stats.select(
        "field_name",
        "n",
        chi_square.alias("chi_square"),
        ((col("cohorts") - 1) * (col("answers") - 1)).alias("dof"),
        sqrt(chi_square / (col("n") * (least("cohorts", "answers") - 1))).alias(
            "cramers_v"
        ),
    )


def _contingency_tables(
    lines: DataFrame, fields: DataFrame, choices: DataFrame
) -> DataFrame:
    """Return each question's non-empty cohort-by-answer cells with marginal totals, for codebook choices only."""
    banner_pos = FIELD_POSITIONS["professional"]
    questions = filter_by_kind(fields, "single", "rating").filter(
        col("field_no") != banner_pos
    )
    cohorts = get_offered_choices(choices, "professional").select(
        col("choice").alias("cohort")
    )
    counts = (
        count_cells(
            with_columns_no_pushdown(lines, cohort=trim(field_at("line", banner_pos))),
            questions,
            by=["cohort"],
        )
        .groupBy("field_name", "cohort", cell_text().alias("answer"))
        .agg(F.sum("n").alias("n"))
        .join(cohorts, "cohort")
        .join(
            choices.select("field_name", col("choice").alias("answer")),
            ["field_name", "answer"],
        )
    )
    # These window partitions are bounded by the size of the codebook.
    return counts.withColumns(
        {
            "total": F.sum("n").over(Window.partitionBy("field_name")),
            "cohort_total": F.sum("n").over(Window.partitionBy("field_name", "cohort")),
            "answer_total": F.sum("n").over(Window.partitionBy("field_name", "answer")),
        }
    )
