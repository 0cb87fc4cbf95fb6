"""Shared utilities for supervised models: the train/test split, feature encoding and training outputs."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, sqrt, when

from tallyloom.functions.text import to_category
from tallyloom.layout import LIST_QUESTIONS, MISSING, SINGLE_QUESTIONS
from tallyloom.models.features import hash_answers
from tallyloom.sources.filesystem import require_only_matching_names
from tallyloom.sources.tables import create_local_df, write_table

LOGGER = logging.getLogger(__name__)

ANSWER_COLUMNS = ("wave", "years_coding", *SINGLE_QUESTIONS, *LIST_QUESTIONS, "salary")
MAX_YEARS_CODING = 70

# Number of feature hashing buckets. Hashing covers every answer without having to build a vocabulary.
HASH_WIDTH = 2**16


class TrainingRun(NamedTuple):
    """Scores for all rows, and the saved single-row report of the model's test set metrics."""

    scores: DataFrame
    quality: DataFrame


def is_held_out() -> Column:
    """Flag every fifth response as test data. Splitting by ID keeps the split stable across runs."""
    return col("response_id") % 5 == 0


def dataset_split() -> Column:
    return (
        when(col("label").isNull(), "unlabeled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )


def experience_band() -> Column:
    """Bucket years of coding into bands that widen with experience, as strings; null if missing or out of range."""
    years = col("years_coding")
    return when(
        years.between(0, MAX_YEARS_CODING), floor(2 * sqrt(years)).cast("string")
    )


def feature_columns(without: str | None = None) -> list[Column]:
    """Return the background and tool columns used as model inputs. Missing answers form their own category."""
    categorical_cols = {
        question: to_category(question)
        for question in SINGLE_QUESTIONS
        if question != without
    }
    categorical_cols |= {
        "wave": col("wave").cast("string"),
        "experience": coalesce(experience_band(), lit(MISSING)),
    }
    return [
        *[column.alias(name) for name, column in categorical_cols.items()],
        *map(col, LIST_QUESTIONS),
    ]


def with_features(examples: DataFrame, width: int) -> DataFrame:
    """Replace the columns from :func:`feature_columns` with a hashed ``features`` vector."""
    categorical_cols = [
        name
        for name in (*SINGLE_QUESTIONS, "wave", "experience")
        if name in examples.columns
    ]
    return hash_answers(examples, categorical_cols, LIST_QUESTIONS, width)


def apply_model(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Replace the columns from :func:`feature_columns` with the model's outputs."""
    encoder, predictor = model.stages
    return predictor.transform(with_features(examples, encoder.getNumFeatures())).drop(
        "features"
    )


@contextmanager
def training_vectors(
    examples: DataFrame, neutral_labels: Sequence[float], width: int
) -> Iterator[tuple[HashingTF, DataFrame, int]]:
    """Yield the token encoder, the cached ``features`` and ``label`` of the training set, and its row count.

    If the training set is empty, fall back to ``neutral_labels``, which gives every response the same score.
    """
    encoder = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=width, binary=True
    )
    vectors = (
        with_features(examples.filter(col("split") == "train"), width)
        .select("features", "label")
        .persist()
    )
    try:
        if row_count := vectors.count():
            yield encoder, vectors, row_count
        else:
            LOGGER.warning(
                "there are no labelled responses to learn from; the model's scores mean nothing"
            )
            rows = [([], label) for label in neutral_labels]
            fallback_df = create_local_df(
                examples.sparkSession, rows, "tokens array<string>, label double"
            )
            yield encoder, encoder.transform(fallback_df).select(
                "features", "label"
            ), len(rows)
    finally:
        vectors.unpersist()


def save_model(spark: SparkSession, model: PipelineModel, output: str) -> None:
    """Save the model to ``<output>/model``, overwriting any existing model."""
    require_only_matching_names(spark, f"{output}/model", "{metadata,stages}")
    model.write().overwrite().save(f"{output}/model")


def report_quality(metrics: DataFrame, output: str) -> DataFrame:
    """Write the single-row metrics report to ``<output>/quality`` and log it."""
    saved_metrics = write_table(metrics, f"{output}/quality", replace=True)
    LOGGER.info(
        "quality of %s on the test rows: %s", output, saved_metrics.first().asDict()
    )
    return saved_metrics
