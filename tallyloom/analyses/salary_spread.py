"""Salary distributions by country: quantiles, histograms, percentile ranks and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tallyloom.functions.text import to_category
from tallyloom.layout import MIN_GROUP_SIZE, MISSING
from tallyloom.operators.aggregates import filter_by_min_group_size
from tallyloom.operators.clipping import sigma_clip
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.quantiles import (
    percentile_rank,
    quantile,
    rank_values,
    trimmed_mean,
)
from tallyloom.operators.responses import distinct_responses, filter_valid_salaries
from tallyloom.workspace import materialize

_PERCENTILES = (10, 25, 50, 75, 90)


def salary_quantiles_by_country(
    responses: DataFrame, min_count: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute exact salary quantiles per country, and the mean with 5% trimmed from each tail."""
    ranked = rank_values(
        filter_valid_salaries(responses, ["country"]), ["country"], "salary"
    )
    return (
        filter_by_min_group_size(ranked, "n", min_count)
        .groupBy("country", "n")
        .agg(
            *[
                quantile("salary", percent / 100).alias(f"p{percent}")
                for percent in _PERCENTILES
            ],
            trimmed_mean("salary", expr("n div 20")).alias("trimmed_mean"),
        )
    )


def salary_inequality(
    responses: DataFrame, min_count: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute the exact Gini coefficient and top-decile share of positive salaries per country."""
    ranked = rank_values(
        filter_valid_salaries(responses, ["country"], positive=True),
        ["country"],
        "salary",
    )
    salary, ties = col("salary"), col("ties")
    top_decile_count = greatest(
        least(col("below") + ties - 0.9 * col("n"), ties), lit(0)
    )
    return (
        filter_by_min_group_size(ranked, "n", min_count)
        .groupBy("country", "n")
        .agg(
            (
                F.sum(ties * salary * (2 * percentile_rank() - 1))
                / F.sum(ties * salary)
            ).alias("gini"),
            (F.sum(top_decile_count * salary) / F.sum(ties * salary)).alias(
                "top_tenth_share"
            ),
        )
    )


def salary_histogram(
    responses: DataFrame,
    width: int = 10_000,
    bands: int = 31,
    min_count: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Count salaries per country in ``bands`` bins from zero, including empty bins. The last bin is open-ended."""
    salaries = filter_valid_salaries(responses, ["country"]).filter(col("salary") >= 0)
    band_index = floor(least(col("salary") / width, lit(bands - 1))).cast("int")
    band_counts = salaries.groupBy("country", band_index.alias("band")).count()
    country_counts = band_counts.groupBy("country").agg(
        F.sum("count").alias("total"),
        map_from_entries(collect_list(struct("band", "count"))).alias("counts"),
    )
    histogram = (
        filter_by_min_group_size(country_counts, "total", min_count)
        .withColumn("band", explode(sequence(lit(0), lit(bands - 1))))
        .withColumns(
            {
                "band_start": col("band") * width,
                "n": zeroifnull(try_element_at("counts", "band")),
            }
        )
    )
    cumulative_share = F.sum("n").over(
        Window.partitionBy("country").orderBy("band")
    ) / col("total")
    return histogram.select(
        "country", "band_start", "n", cumulative_share.alias("cumulative_share")
    )


def salary_outliers(
    responses: DataFrame, reach: float = 1.5, min_count: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return responses outside Tukey's fences, ``reach`` interquartile ranges beyond their group's quartiles."""
    group_keys = ["wave", "country"]
    salaries = materialize(
        distinct_responses(
            filter_valid_salaries(responses, ["country"]), *group_keys, "salary"
        )
    )
    ranked = filter_by_min_group_size(
        rank_values(salaries, group_keys, "salary"), "n", min_count
    )
    quartile_exprs = [
        quantile("salary", 0.25).alias("q1"),
        quantile("salary", 0.75).alias("q3"),
    ]
    quartiles = materialize(ranked.groupBy(*group_keys, "n").agg(*quartile_exprs))
    salary = col("salary")
    margin = reach * (col("q3") - col("q1"))
    side = when(salary < col("q1") - margin, "low").when(
        salary > col("q3") + margin, "high"
    )
    flagged = join_lookup(salaries, quartiles, group_keys, weight="n").withColumn(
        "side", side
    )
    return flagged.filter(col("side").isNotNull()).select(
        "response_id", *group_keys, "salary", "q1", "q3", "side"
    )


def salary_percentile_ranks(
    responses: DataFrame, min_count: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute each salary's percentile rank per wave, globally and within its country if the group is large enough."""
    salaries = materialize(
        distinct_responses(
            filter_valid_salaries(responses),
            "wave",
            to_category("country").alias("country"),
            "salary",
        )
    )
    scopes = {
        "world_percentile": (salaries, ["wave"], 1),
        "country_percentile": (
            salaries.filter(col("country") != MISSING),
            ["wave", "country"],
            min_count,
        ),
    }
    result = salaries
    for output_col, (scope_salaries, group_keys, min_group_size) in scopes.items():
        ranked = filter_by_min_group_size(
            rank_values(scope_salaries, group_keys, "salary"), "n", min_group_size
        )
        percentiles = materialize(
            ranked.select(
                *group_keys, "salary", "ties", percentile_rank().alias(output_col)
            )
        )
        result = join_lookup(
            result, percentiles, [*group_keys, "salary"], weight="ties", how="left"
        ).drop("ties")
    return result.select("response_id", "salary", *scopes)


def clipped_salary_means(
    responses: DataFrame,
    deviations: float = 3,
    max_passes: int = 20,
    min_count: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute mean salary per country after removing outliers by iterative sigma clipping."""
    clipped = sigma_clip(
        filter_valid_salaries(responses, ["country"]),
        "country",
        "salary",
        deviations,
        max_passes,
        min_count,
    )
    return clipped.withColumnsRenamed({"passes": "rounds", "mean": "avg_salary"})
