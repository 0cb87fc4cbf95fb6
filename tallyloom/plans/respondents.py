"""Queries on respondent demographics, weighting and sampling."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.analyses import background, panel, quality, sampling, weighting
from tallyloom.sources.tables import read_lines, read_responses, read_table, write_table
from tallyloom.workspace import scratch_folder


def cs_background_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of professional developers with a computing major per wave and country."""
    return background.cs_background_by_country(read_responses(spark, data_dir))


def education_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate parental and respondent education, with shares and mean salaries."""
    return background.education_mobility(read_responses(spark, data_dir))


def raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raking weights that match each wave to population margins for country, education and category."""
    margins = read_table(spark, data_dir, "population_margins")
    weights = weighting.raking_weights(read_responses(spark, data_dir), margins)
    return write_table(weights, scratch_folder(spark, "weights"))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of up to 100 responses per country, with design weights."""
    return sampling.stratified_sample(read_responses(spark, data_dir))


def panel_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention in later waves for each wave's cohort of new accounts."""
    return panel.panel_retention(read_responses(spark, data_dir))


def channel_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demographic answers between the CSV files and the online form."""
    return quality.channel_comparison(
        read_lines(spark, data_dir), read_responses(spark, data_dir)
    )
