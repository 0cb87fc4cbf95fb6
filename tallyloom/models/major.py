"""The chance that a professional developer has a computing major: a logistic regression."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, get, lit, when

from tallyloom.functions.text import in_set
from tallyloom.layout import COMPUTING_MAJORS, MISSING, PROFESSIONAL_DEVELOPER
from tallyloom.models.training import (
    ANSWER_COLUMNS,
    HASH_WIDTH,
    TrainingRun,
    apply_model,
    feature_columns,
    report_quality,
    dataset_split,
    save_model,
    training_vectors,
)
from tallyloom.operators.cleaning import filter_equals
from tallyloom.operators.responses import distinct_responses
from tallyloom.workspace import materialize

# Precision of the normal prior on each coefficient. Its influence decreases as the training set grows.
_PRIOR_PRECISION = 20.0


def train_major_model(
    responses: DataFrame,
    output: str,
    cohort: str = PROFESSIONAL_DEVELOPER,
    majors: Sequence[str] = COMPUTING_MAJORS,
    width: int = HASH_WIDTH,
) -> TrainingRun:
    """Train a model, save it to ``<output>/model`` and predict a ``probability`` for every response in the cohort."""
    cohort_responses = distinct_responses(
        filter_equals(responses, "professional", cohort), *ANSWER_COLUMNS
    )
    labelled = cohort_responses.withColumn(
        "label", when(col("major") != MISSING, in_set("major", majors).cast("double"))
    )
    examples = materialize(
        labelled.select(
            "response_id",
            "label",
            dataset_split().alias("split"),
            *feature_columns(without="major"),
        )
    )
    with training_vectors(examples, neutral_labels=[0.0, 1.0], width=width) as (
        encoder,
        vectors,
        train_size,
    ):
        classifier = LogisticRegression(
            regParam=_PRIOR_PRECISION / train_size,
            standardization=False,
            maxIter=100,
            tol=1e-3,
        )
        model = PipelineModel([encoder, classifier.fit(vectors)])
    save_model(responses.sparkSession, model, output)
    scored = materialize(_predict(model, examples))
    metrics = _evaluate(scored.filter(col("split") == "test"))
    return TrainingRun(
        scored.select("response_id", "split", "probability"),
        report_quality(metrics, output),
    )


def predict_majors(
    responses: DataFrame, model_dir: str, cohort: str = PROFESSIONAL_DEVELOPER
) -> DataFrame:
    """Score the cohort's new responses with a saved model."""
    cohort_responses = filter_equals(responses, "professional", cohort)
    examples = cohort_responses.select("response_id", *feature_columns(without="major"))
    return _predict(PipelineModel.load(f"{model_dir}/model"), examples).distinct()


def _predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    positive_probability = get(vector_to_array(col("probability")), 1)
    return (
        apply_model(model, examples)
        .withColumn("probability", positive_probability)
        .drop("rawPrediction", "prediction")
    )


def _evaluate(test_df: DataFrame) -> DataFrame:
    """Compute ROC AUC, plus the mean predicted probability and observed positive rate as a calibration check."""
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        test_df
    )
    return test_df.agg(
        count("*").alias("n_test"),
        lit(roc_auc).alias("roc_area"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("positive_share"),
    )
