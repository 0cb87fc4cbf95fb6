"""Queries on salary means, distributions and group differences."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.analyses import (
    background,
    panel,
    salary_means,
    salary_spread,
    sampling,
    sketches,
    weighting,
)
from tallyloom.jobs import exports
from tallyloom.sources.tables import read_responses, read_table
from tallyloom.workspace import scratch_folder


def salary_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank languages by the mean salary of their users."""
    return salary_means.salary_by_language(read_responses(spark, data_dir))


def salary_by_language_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the popularity and mean salary of each exact combination of languages."""
    return salary_means.salary_by_language_stack(read_responses(spark, data_dir))


def salary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of mean salary by wave, country and education, including all subtotals."""
    return exports.salary_cube(
        read_responses(spark, data_dir), scratch_folder(spark, "salary-cube")
    )


def salary_quantiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quantiles and a trimmed mean per country."""
    return salary_spread.salary_quantiles_by_country(read_responses(spark, data_dir))


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a salary histogram per country with a bin width of 10,000."""
    return salary_spread.salary_histogram(read_responses(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salary outliers within each wave and country."""
    return salary_spread.salary_outliers(read_responses(spark, data_dir))


def salary_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each salary's global and per-country percentile rank within its wave."""
    return salary_spread.salary_percentile_ranks(read_responses(spark, data_dir))


def language_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the salary premium of each language's users relative to their peers."""
    return salary_means.language_salary_premium(read_responses(spark, data_dir))


def cs_salary_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether computing majors earn more than other majors in each country."""
    return background.cs_salary_gap(read_responses(spark, data_dir))


def real_salary_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nominal and cost-of-living-adjusted mean salary per world region and wave."""
    profiles = read_table(spark, data_dir, "country_profiles")
    return salary_means.real_salary_by_region(read_responses(spark, data_dir), profiles)


def panel_salary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median annual salary growth of returning respondents per country."""
    return panel.panel_salary_growth(read_responses(spark, data_dir))


def clipped_salary_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean salary per country after iteratively removing outliers."""
    return salary_spread.clipped_salary_means(read_responses(spark, data_dir))


def salary_additive_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate expected salary with an additive model of country, education and parental education."""
    return salary_means.salary_additive_fit(read_responses(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary quantiles per country and globally, without a sort."""
    return sketches.approx_salary_quantiles(read_responses(spark, data_dir))


def bootstrap_salary_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for each country's mean salary."""
    return sampling.bootstrap_salary_intervals(read_responses(spark, data_dir))


def salary_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's Gini coefficient and top-decile share of total pay."""
    return salary_spread.salary_inequality(read_responses(spark, data_dir))


def salary_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-over-year change in mean salary into pay and sample composition effects."""
    return salary_means.salary_change_decomposition(read_responses(spark, data_dir))


def weighted_salary_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population-weighted mean salary and effective sample size per wave."""
    margins = read_table(spark, data_dir, "population_margins")
    return weighting.weighted_salary_by_wave(read_responses(spark, data_dir), margins)
