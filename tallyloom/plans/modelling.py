"""Queries that fit models to the survey responses."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.models import hot_deck, importance, imputation, segments
from tallyloom.models.major import train_major_model
from tallyloom.models.recommendations import train_recommender
from tallyloom.models.salary import train_salary_model
from tallyloom.sources.tables import (
    read_choices,
    read_fields,
    read_lines,
    read_responses,
)
from tallyloom.workspace import scratch_folder


def salary_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a salary for every response, including those with no reported salary."""
    return train_salary_model(
        read_responses(spark, data_dir), scratch_folder(spark, "salary-model")
    ).scores


def cs_background_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every professional developer's chance of having a computing major."""
    return train_major_model(
        read_responses(spark, data_dir), scratch_folder(spark, "major-model")
    ).scores


def developer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster respondents into eight segments by language and IDE usage."""
    return segments.developer_segments(
        read_responses(spark, data_dir), scratch_folder(spark, "segments")
    )


def language_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three languages for each respondent to learn next."""
    output_dir = scratch_folder(spark, "recommender")
    return train_recommender(
        read_responses(spark, data_dir), read_choices(spark, data_dir), output_dir
    ).scores


def hot_deck_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing salaries from the most recent comparable response."""
    return hot_deck.hot_deck_salaries(read_responses(spark, data_dir))


def salary_multiple_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary means and confidence intervals per country, adjusted for non-response."""
    return imputation.salary_multiple_imputation(read_responses(spark, data_dir))


def salary_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all questions by the salary variation they explain, controlling for country and education."""
    return importance.salary_drivers(
        read_lines(spark, data_dir), read_fields(spark, data_dir)
    )
