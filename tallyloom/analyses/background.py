"""Analyses of respondents' majors and education levels, and how they relate to salary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, sqrt, try_divide, when

from tallyloom.functions.statistics import (
    mean_with_min_count,
    sample_variance,
    wilson_interval,
)
from tallyloom.functions.text import in_set, null_if_missing
from tallyloom.layout import COMPUTING_MAJORS, MIN_GROUP_SIZE, PROFESSIONAL_DEVELOPER
from tallyloom.operators.aggregates import (
    conditional_share,
    filter_by_min_group_size,
    with_group_totals,
)
from tallyloom.operators.cleaning import (
    filter_equals,
    trim_and_drop_missing,
    parse_number,
)
from tallyloom.operators.responses import filter_valid_salaries
from tallyloom.workspace import checkpoint


def cs_background_by_country(
    responses: DataFrame,
    cohort: str = PROFESSIONAL_DEVELOPER,
    majors: Sequence[str] = COMPUTING_MAJORS,
    min_count: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute the share of the cohort with a computing major per wave and country, with a 95% Wilson interval."""
    cohort_responses = trim_and_drop_missing(
        filter_equals(responses, "professional", cohort), ["country"]
    )
    shares = conditional_share(
        cohort_responses, in_set("major", majors), by=["wave", "country"]
    )
    low, high = wilson_interval(col("matched"), col("total"))
    return filter_by_min_group_size(shares, "total", min_count).withColumns(
        {"low": low, "high": high}
    )


def cs_salary_gap(
    responses: DataFrame,
    cohort: str = PROFESSIONAL_DEVELOPER,
    majors: Sequence[str] = COMPUTING_MAJORS,
    min_count: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute Welch's t-statistic per country for the salaries of computing majors versus other majors."""
    cohort_responses = filter_equals(responses, "professional", cohort).filter(
        null_if_missing("major").isNotNull()
    )
    valid_salaries = filter_valid_salaries(cohort_responses, ["country"])
    is_cs_major = in_set("major", majors)
    groups = {
        "cs": when(is_cs_major, col("salary")),
        "other": when(~is_cs_major, col("salary")),
    }
    agg_funcs = {"n": count, "avg": avg, "var": sample_variance}
    country_stats = valid_salaries.groupBy("country").agg(
        *[
            func(salary).alias(f"{name}_{group}")
            for name, func in agg_funcs.items()
            for group, salary in groups.items()
        ]
    )
    std_error = sqrt(col("var_cs") / col("n_cs") + col("var_other") / col("n_other"))
    return (
        country_stats.filter(least("n_cs", "n_other") >= min_count)
        .withColumn("t_value", try_divide(col("avg_cs") - col("avg_other"), std_error))
        .drop("var_cs", "var_other")
    )


def education_mobility(
    responses: DataFrame, min_count: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Cross-tabulate parental and respondent education, with shares within each parental level and mean salaries."""
    group_cols = ["parents_education", "education"]
    cleaned = parse_number(
        trim_and_drop_missing(responses, group_cols), "salary", on_error="null"
    )
    crosstab = checkpoint(
        cleaned.groupBy(*group_cols).agg(
            count("*").alias("n"),
            count("salary").alias("n_salaries"),
            mean_with_min_count("salary", min_count).alias("avg_salary"),
        )
    )
    with_totals = with_group_totals(
        crosstab, ["parents_education"], F.sum("n").alias("base")
    )
    return with_totals.select(
        *group_cols,
        "n",
        (col("n") / col("base")).alias("share"),
        "n_salaries",
        "avg_salary",
    )
