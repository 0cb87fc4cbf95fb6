"""Mean salaries by language, by stack, by region and by combinations of background answers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    lag,
    lit,
    log,
    size,
    sqrt,
    try_add,
    when,
)

from tallyloom.functions.lists import item_set, set_label
from tallyloom.functions.numbers import is_finite
from tallyloom.functions.statistics import mean_with_min_count, sample_variance
from tallyloom.functions.text import to_category, null_if_missing
from tallyloom.layout import MIN_GROUP_SIZE
from tallyloom.operators.aggregates import (
    group_mean,
    filter_by_min_group_size,
    aggregate_by_set_member,
    with_group_totals,
)
from tallyloom.operators.cleaning import parse_number, with_item_sets
from tallyloom.operators.least_squares import fit_additive
from tallyloom.operators.ordering import sort_by_value, cast_place_to_int
from tallyloom.operators.responses import filter_valid_salaries
from tallyloom.workspace import checkpoint

UNKNOWN_REGION = "unknown"


def salary_by_language(
    responses: DataFrame, min_count: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Rank languages by the mean salary of their users. A salary counts in full for each language listed."""
    exploded = filter_valid_salaries(responses).select(
        explode(item_set("languages")).alias("language"), "salary"
    )
    language_stats = exploded.groupBy("language").agg(
        count("*").alias("n"),
        avg("salary").alias("avg_salary"),
        sqrt(sample_variance("salary")).alias("sd_salary"),
    )
    return cast_place_to_int(
        sort_by_value(
            filter_by_min_group_size(language_stats, "n", min_count),
            "avg_salary",
            "language",
        )
    )


def salary_by_language_stack(
    responses: DataFrame, min_count: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute the response count and mean salary for each distinct set of languages."""
    parsed = parse_number(
        with_item_sets(responses, ["languages"]), "salary", on_error="null"
    )
    stack_stats = parsed.groupBy(
        set_label("languages").alias("stack"), size("languages").alias("n_languages")
    ).agg(
        count("*").alias("n"),
        count("salary").alias("n_salaries"),
        mean_with_min_count("salary", min_count).alias("avg_salary"),
    )
    return filter_by_min_group_size(stack_stats, "n", min_count)


def salary_cube(responses: DataFrame, min_count: int = MIN_GROUP_SIZE) -> DataFrame:
    """Compute a cube of mean salary over wave, country and education; null marks a subtotal.

    Rows are pre-aggregated at the finest grain, so the cube does not expand each input row eight times.
    """
    cell_totals = (
        filter_valid_salaries(responses)
        .groupBy(
            "wave",
            to_category("country").alias("country"),
            to_category("education").alias("education"),
        )
        .agg(count("*").alias("salaries"), F.sum("salary").alias("total"))
    )
    cube = cell_totals.cube("wave", "country", "education").agg(
        F.sum("salaries").alias("n"),
        (F.sum("total") / F.sum("salaries")).alias("avg_salary"),
    )
    return filter_by_min_group_size(cube, "n", min_count)


def real_salary_by_region(
    responses: DataFrame, profiles: DataFrame, min_count: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Mean salary per wave and world region, as paid and in United States prices.

    Prices are per country, so the profiles are joined to each country's totals and not to its rows.
    """
    country_totals = (
        filter_valid_salaries(responses)
        .groupBy("wave", null_if_missing("country").alias("country"))
        .agg(count("*").alias("salaries"), F.sum("salary").alias("total"))
        .join(profiles, "country", "left")
    )
    price_level = col("price_level")
    has_valid_price = (price_level > 0) & is_finite(price_level)
    n_priced = F.sum(when(has_valid_price, col("salaries")).otherwise(0))
    real_total = F.sum(when(has_valid_price, col("total") / price_level))
    region_stats = country_totals.groupBy(
        "wave", coalesce("world_region", lit(UNKNOWN_REGION)).alias("world_region")
    ).agg(
        F.sum("salaries").alias("n"),
        (F.sum("total") / F.sum("salaries")).alias("avg_salary"),
        n_priced.alias("n_priced"),
        when(n_priced >= min_count, real_total / n_priced).alias("avg_real_salary"),
    )
    return filter_by_min_group_size(region_stats, "n", min_count)


def language_salary_premium(
    responses: DataFrame, min_count: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute each language's geometric mean salary relative to peers in the same wave and country.

    In log space this is a difference of sums, so a single pass aggregates both the users and their peers.
    """
    salaries = filter_valid_salaries(responses, ["country"], positive=True).withColumn(
        "languages", item_set("languages")
    )
    measures = {"users": count("*"), "logs": F.sum(log("salary"))}
    group_totals = aggregate_by_set_member(
        salaries, "languages", "language", ["wave", "country"], **measures
    )
    log_excess = col("logs") - col("users") * col("base_logs") / col("base_users")
    premiums = (
        filter_by_min_group_size(group_totals, "base_users", min_count)
        .groupBy("language")
        .agg(
            F.sum("users").alias("n"),
            exp(F.sum(log_excess) / F.sum("users")).alias("pay_ratio"),
        )
    )
    return filter_by_min_group_size(premiums, "n", min_count)


def salary_additive_fit(responses: DataFrame) -> DataFrame:
    """Return observed and fitted salary for each combination of country, education and parents' education.

    Log salary is modelled with one additive effect per factor level, so the estimate for a small
    group pools information from all groups that share a level with it.
    """
    factors = ["country", "education", "parents_education"]
    salaries = filter_valid_salaries(responses, factors, positive=True)
    cells = checkpoint(
        salaries.groupBy(*factors).agg(
            count("*").alias("n"), avg(log("salary")).alias("mean")
        )
    )
    fitted = fit_additive(cells, factors).predict(cells)
    return fitted.select(
        *factors,
        "n",
        exp("mean").alias("observed_salary"),
        exp("fitted").alias("fitted_salary")
    )


def salary_change_decomposition(responses: DataFrame) -> DataFrame:
    """Decompose the wave-over-wave change in global mean salary into a ``pay_effect`` and a ``mix_effect``.

    The pay effect is the within-country change, weighted by each country's average share of the two waves
    (Kitagawa, 1955). The remainder is due to sample composition, including countries present in only one wave.
    """
    country_means = checkpoint(
        group_mean(
            filter_valid_salaries(responses, ["country"]), ["wave", "country"], "salary"
        )
    )
    shares = with_group_totals(country_means, ["wave"], F.sum("n").alias("total"))
    shares = shares.withColumn("share", col("n") / col("total"))
    country_window = Window.partitionBy("country").orderBy("wave")
    is_consecutive_wave = lag("wave").over(country_window) + 1 == col("wave")
    average_share = (col("share") + lag("share").over(country_window)) / 2
    within_effect = average_share * (
        col("avg_salary") - lag("avg_salary").over(country_window)
    )
    wave_means = checkpoint(
        shares.withColumn(
            "within", when(is_consecutive_wave, within_effect).otherwise(0)
        )
        .groupBy("wave")
        .agg(
            F.sum(col("share") * col("avg_salary")).alias("avg_salary"),
            F.sum("within").alias("pay_effect"),
        )
    )
    previous_means = wave_means.select(
        try_add("wave", lit(1)).alias("wave"), col("avg_salary").alias("before")
    )
    change = col("avg_salary") - col("before")
    return wave_means.join(previous_means, "wave").select(
        "wave",
        "avg_salary",
        change.alias("change"),
        "pay_effect",
        (change - col("pay_effect")).alias("mix_effect"),
    )
