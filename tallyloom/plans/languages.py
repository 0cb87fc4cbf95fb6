"""Queries on programming language and IDE usage."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.analyses import (
    combinations,
    panel,
    popularity,
    sketches,
    weighting,
    write_ins,
)
from tallyloom.sources.tables import (
    read_choices,
    read_repartitioned_responses,
    read_responses,
    read_table,
    write_table,
)
from tallyloom.workspace import scratch_folder


def mention_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all answers to each multi-select question, including every write-in."""
    return popularity.mention_ranking(read_repartitioned_responses(spark, data_dir))


def write_in_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelled or differently cased languages to the closest offered choice."""
    return write_ins.write_in_matches(
        read_repartitioned_responses(spark, data_dir), read_choices(spark, data_dir)
    )


def weighted_language_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute language shares per wave, weighting each country by its developer population."""
    margins = read_table(spark, data_dir, "population_margins")
    return weighting.weighted_language_shares(
        read_repartitioned_responses(spark, data_dir), margins
    )


def top_languages_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most mentioned languages per country."""
    return popularity.top_languages_by_country(
        read_repartitioned_responses(spark, data_dir)
    )


def top_ides_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used IDEs among each language's users."""
    return popularity.top_ides_by_language(
        read_repartitioned_responses(spark, data_dir)
    )


def language_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence and lift for language pairs."""
    return combinations.language_pairs(read_responses(spark, data_dir))


def language_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each language's share and rank across waves."""
    return popularity.language_trend(read_repartitioned_responses(spark, data_dir))


def language_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who want to keep using each language and non-users who want to adopt it."""
    return popularity.language_loyalty(read_repartitioned_responses(spark, data_dir))


def panel_language_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning respondents who kept, dropped or adopted each language."""
    return panel.panel_language_changes(read_responses(spark, data_dir))


def frequent_tool_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of languages and IDEs with at least 1% support."""
    return combinations.frequent_tool_sets(
        read_repartitioned_responses(spark, data_dir)
    )


def language_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten languages to maximize respondent coverage."""
    return combinations.language_reach(read_responses(spark, data_dir))


def language_pull_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank languages by developers' interest in migrating to them."""
    return popularity.language_pull_rank(read_repartitioned_responses(spark, data_dir))


def approx_language_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-wave and cumulative user counts for each language from stored sketches."""
    user_sketches = sketches.language_user_sketches(
        read_repartitioned_responses(spark, data_dir)
    )
    return sketches.approx_language_users(
        write_table(user_sketches, scratch_folder(spark, "language-sketches"))
    )


def approx_frequent_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent complete tool stacks using bounded memory."""
    return sketches.approx_frequent_stacks(
        read_repartitioned_responses(spark, data_dir)
    )
