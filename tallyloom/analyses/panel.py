"""Year-over-year panel analyses of returning respondents, using each respondent's latest submission per wave."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tallyloom.functions.numbers import parse_double
from tallyloom.functions.text import null_if_missing
from tallyloom.layout import MIN_GROUP_SIZE
from tallyloom.operators.aggregates import filter_by_min_group_size
from tallyloom.operators.cleaning import with_item_sets
from tallyloom.operators.quantiles import quantile, rank_values
from tallyloom.operators.responses import pair_consecutive_waves


def panel_language_changes(responses: DataFrame) -> DataFrame:
    """Count the returning respondents who kept, dropped or adopted each language, per wave."""
    pairs = with_item_sets(
        pair_consecutive_waves(responses, ["languages"]),
        ["languages", "previous_languages"],
    )
    exploded = pairs.withColumn(
        "language", explode(array_union("languages", "previous_languages"))
    )
    is_used, was_used = (
        array_contains(column, col("language"))
        for column in ("languages", "previous_languages")
    )
    return exploded.groupBy("wave", "language").agg(
        count_if(is_used & was_used).alias("kept"),
        count_if(~is_used).alias("dropped"),
        count_if(~was_used).alias("adopted"),
    )


def panel_salary_growth(
    responses: DataFrame, min_count: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute the exact median year-over-year salary ratio per wave and country, for those who didn't change country."""
    parsed = responses.withColumns(
        {"country": null_if_missing("country"), "salary": parse_double("salary")}
    )
    pairs = pair_consecutive_waves(parsed, ["country", "salary"]).filter(
        (col("country") == col("previous_country"))
        & (col("salary") > 0)
        & (col("previous_salary") > 0)
    )
    ratios = pairs.withColumn("ratio", col("salary") / col("previous_salary"))
    ranked = filter_by_min_group_size(
        rank_values(ratios, ["wave", "country"], "ratio"), "n", min_count
    )
    return ranked.groupBy("wave", "country", "n").agg(
        F.sum(when(col("ratio") > 1, col("ties")).otherwise(0)).alias("n_raised"),
        quantile("ratio", 0.5).alias("median_ratio"),
    )


def panel_retention(responses: DataFrame) -> DataFrame:
    """Compute account retention by first-wave cohort for that wave and every later one, including zero counts."""
    account_waves = responses.select("respondent_id", "wave").dropna().distinct()
    with_first_wave = account_waves.withColumn(
        "first_wave", F.min("wave").over(Window.partitionBy("respondent_id"))
    )
    counts = with_first_wave.groupBy("first_wave", "wave").count()
    cohorts = counts.groupBy("first_wave").agg(
        map_from_entries(collect_list(struct("wave", "count"))).alias("n")
    )
    n_retained = zeroifnull(try_element_at("n", "wave"))
    return (
        cohorts.withColumn("waves", responses.select(collect_set("wave")).scalar())
        .withColumn("wave", explode("waves"))
        .filter(col("wave") >= col("first_wave"))
        .withColumns(
            {
                "accounts": n_retained,
                "retention": n_retained / try_element_at("n", "first_wave"),
            }
        )
        .select("first_wave", "wave", "accounts", "retention")
    )
