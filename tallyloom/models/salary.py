"""Salary prediction from background and tools, using robust ridge regression on log salary."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
)

from tallyloom.functions.numbers import parse_double
from tallyloom.functions.text import trim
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
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.responses import ResponseSplit, distinct_wide_responses
from tallyloom.sources.tables import write_table
from tallyloom.workspace import materialize, scratch_folder

# Clip log predictions to this magnitude to keep exp() within the range of a double.
_MAX_LOG = 700.0

# Sentinel join key for a null country. It cannot collide with a trimmed answer.
_NO_COUNTRY = " "


def train_salary_model(
    responses: DataFrame,
    output: str,
    width: int = HASH_WIDTH,
    *,
    deliveries: ResponseSplit | None = None,
) -> TrainingRun:
    """Train a model, save it to ``<output>/model`` and compute a ``predicted_salary`` for every response."""
    deduplicated = distinct_wide_responses(
        responses, *ANSWER_COLUMNS, deliveries=deliveries
    )
    labelled = deduplicated.withColumn("label", log(parse_double("salary")))
    examples = materialize(
        labelled.select(
            "response_id",
            coalesce(trim("country"), lit(_NO_COUNTRY)).alias("home"),
            "label",
            dataset_split().alias("split"),
            *feature_columns(),
        )
    )
    model = _fit(examples, width)
    save_model(responses.sparkSession, model, output)
    # Partition by split so that the evaluation queries can use partition pruning.
    scored = write_table(
        _predict(model, examples),
        scratch_folder(responses.sparkSession, "scores"),
        ["split"],
    )
    metrics = report_quality(_evaluate(scored), output)
    return TrainingRun(
        scored.select("response_id", "split", "predicted_salary"), metrics
    )


def predict_salaries(responses: DataFrame, model_dir: str) -> DataFrame:
    """Score new responses with a saved model."""
    examples = responses.select("response_id", *feature_columns())
    return _predict(PipelineModel.load(f"{model_dir}/model"), examples).distinct()


def _fit(examples: DataFrame, width: int) -> PipelineModel:
    """Fit once, then refit with Huber weights to downweight outliers such as salaries reported per month or in cents."""
    with training_vectors(examples, neutral_labels=[0.0], width=width) as (
        encoder,
        vectors,
        train_size,
    ):
        ridge = LinearRegression(
            solver="l-bfgs", regParam=0.25 / train_size, standardization=False, tol=1e-3
        )
        initial_model = ridge.fit(vectors)
        huber_delta = max(initial_model.summary.meanAbsoluteError, 1e-9)
        weight = huber_delta / greatest(
            F.abs(col("label") - col("prediction")), lit(huber_delta)
        )
        weighted = initial_model.transform(vectors).select(
            "features", "label", weight.alias("weight")
        )
        return PipelineModel([encoder, ridge.setWeightCol("weight").fit(weighted)])


def _predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    salary = exp(greatest(least("prediction", lit(_MAX_LOG)), lit(-_MAX_LOG)))
    return (
        apply_model(model, examples)
        .withColumn("predicted_salary", salary)
        .drop("prediction")
    )


def _evaluate(scored: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the model and of a baseline that predicts the country's geometric mean."""
    train_df, test_df = (
        scored.filter(col("split") == split) for split in ("train", "test")
    )
    country_stats = materialize(
        train_df.groupBy("home").agg(
            F.sum("label").alias("logs"), count("*").alias("n")
        )
    )
    baseline = coalesce(
        col("logs") / col("n"),
        country_stats.select(F.sum("logs") / F.sum("n")).scalar(),
    )
    with_baseline = join_lookup(
        test_df, country_stats, ["home"], weight="n", how="left"
    ).withColumn("guess", baseline)
    return with_baseline.agg(
        count("*").alias("n_test"),
        avg(F.abs(log("predicted_salary") - col("label"))).alias("log_error"),
        avg(F.abs(col("guess") - col("label"))).alias("baseline_log_error"),
    )
