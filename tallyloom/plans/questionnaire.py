"""Queries that tabulate all questions in the CSV records."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.analyses import quality, questions, ratings
from tallyloom.sources.tables import read_choices, read_fields, read_lines


def question_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each question's answered, missing and empty counts and its answer cardinality."""
    return questions.question_profile(
        read_lines(spark, data_dir), read_fields(spark, data_dir)
    )


def topline_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each answer to every closed-ended question."""
    return questions.topline_frequencies(
        read_lines(spark, data_dir), read_fields(spark, data_dir)
    )


def off_codebook_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find answers to closed-ended questions that are not in the codebook."""
    fields = read_fields(spark, data_dir)
    choices = read_choices(spark, data_dir)
    return questions.off_codebook_answers(read_lines(spark, data_dir), fields, choices)


def banner_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate every single-choice and rating question by respondent category."""
    fields = read_fields(spark, data_dir)
    choices = read_choices(spark, data_dir)
    return questions.banner_crosstabs(read_lines(spark, data_dir), fields, choices)


def question_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength of association between each question and the respondent category."""
    fields = read_fields(spark, data_dir)
    choices = read_choices(spark, data_dir)
    return questions.question_associations(read_lines(spark, data_dir), fields, choices)


def rating_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between rating questions."""
    return ratings.rating_correlations(
        read_lines(spark, data_dir), read_fields(spark, data_dir)
    )


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three principal components of the rating questions."""
    return ratings.rating_components(
        read_lines(spark, data_dir), read_fields(spark, data_dir)
    )


def questionnaire_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents who reach, answer and drop off at each questionnaire section."""
    return quality.questionnaire_dropoff(
        read_lines(spark, data_dir), read_fields(spark, data_dir)
    )


def straightlining_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how often each record repeats the same rating and flag those that nearly always do."""
    return quality.straightlining_scores(
        read_lines(spark, data_dir), read_fields(spark, data_dir)
    )
