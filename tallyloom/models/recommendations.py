"""Language recommendations from a ridge regression that predicts new languages wanted from the languages used.

The model has one weight per pair of offered languages, so its size depends only on the survey form.
Spark aggregates the responses into the regression's normal equations, and scores them in batches.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    arrow_udf,
    col,
    count,
    lit,
    posexplode_outer,
    size,
)

from tallyloom.functions.lists import item_set
from tallyloom.models.training import TrainingRun, is_held_out, report_quality
from tallyloom.models.vectors import multi_hot_encode
from tallyloom.operators.cleaning import with_item_sets
from tallyloom.operators.codebook import get_offered_choices
from tallyloom.operators.responses import distinct_responses
from tallyloom.sources.tables import create_local_df, write_table
from tallyloom.workspace import collect_bounded, materialize

MAX_LANGUAGES = 1_000

# A null ``used`` marks the intercept: a language's baseline score, independent of the languages used.
_MODEL_SCHEMA = "used string, language string, weight double"


def train_recommender(
    responses: DataFrame,
    choices: DataFrame,
    output: str,
    k: int = 3,
    penalty: float = 20.0,
) -> TrainingRun:
    """Train a model, save it to ``<output>/model`` and recommend ``k`` unused languages for every response."""
    languages = sorted(
        row.choice
        for row in collect_bounded(
            get_offered_choices(choices, "languages"), MAX_LANGUAGES, "languages"
        )
    )
    users = with_item_sets(
        distinct_responses(responses, "languages", "wanted_languages"), ["languages"]
    )
    users = materialize(
        users.withColumn(
            "wanted_languages", array_except(item_set("wanted_languages"), "languages")
        )
    )

    xtx, xty = _normal_equations(users.filter(~is_held_out()), languages)
    weights = np.linalg.solve(xtx + penalty * np.eye(len(xtx)), xty)
    weight_rows = [
        (used, *pair)
        for used, row in zip([*languages, None], weights.tolist())
        for pair in zip(languages, row)
    ]
    write_table(
        create_local_df(responses.sparkSession, weight_rows, _MODEL_SCHEMA).coalesce(1),
        f"{output}/model",
        replace=True,
    )

    popular_languages = [
        languages[index] for index in np.argsort(-xty[-1], kind="stable")
    ]
    test_df = _with_recommendations(users.filter(is_held_out()), languages, weights, k)
    return TrainingRun(
        _top_k_recommendations(users, languages, weights, k),
        report_quality(_evaluate(test_df, popular_languages, k), output),
    )


def recommend_languages(responses: DataFrame, model_dir: str, k: int = 3) -> DataFrame:
    """Recommend languages for new responses with a saved model."""
    weights_df = responses.sparkSession.read.schema(_MODEL_SCHEMA).parquet(
        f"{model_dir}/model"
    )
    weight_rows = collect_bounded(
        weights_df, (MAX_LANGUAGES + 1) * MAX_LANGUAGES, "weights"
    )
    weight_by_pair = {
        (used, language): weight for used, language, weight in weight_rows
    }
    languages = sorted({language for _, language in weight_by_pair})
    weights = np.array(
        [
            [weight_by_pair[used, language] for language in languages]
            for used in [*languages, None]
        ]
    )
    return _top_k_recommendations(
        with_item_sets(distinct_responses(responses, "languages"), ["languages"]),
        languages,
        weights,
        k,
    )


def _normal_equations(
    train_df: DataFrame, languages: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute X^T X and X^T Y for multi-hot matrices X (languages used, then an intercept column) and Y (wanted)."""
    partial_sums = train_df.mapInArrow(
        partial(_sum_products, languages), "cell bigint, n bigint"
    )
    products = np.zeros((len(languages) + 1, 2 * len(languages) + 1))
    for flat_index, n in collect_bounded(
        partial_sums.groupBy("cell").sum("n"), products.size, "matrix cells"
    ):
        products.flat[flat_index] = n
    return products[:, : len(products)], products[:, len(products) :]


def _sum_products(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    products = np.zeros((len(languages) + 1, 2 * len(languages) + 1))
    for batch in batches:
        design_matrix = np.c_[
            multi_hot_encode(batch["languages"], languages), np.ones(batch.num_rows)
        ]
        products += (
            design_matrix.T
            @ np.c_[
                design_matrix, multi_hot_encode(batch["wanted_languages"], languages)
            ]
        )
    yield pa.record_batch(
        {"cell": np.arange(products.size), "n": products.ravel().astype(np.int64)}
    )


def _top_k_recommendations(
    users: DataFrame, languages: list[str], weights: np.ndarray, k: int
) -> DataFrame:
    recommendations = _with_recommendations(users, languages, weights, k)
    # Use an outer explode, because a plain one makes Spark add a filter that evaluates the scoring UDF a second time.
    ranked = recommendations.select(
        "response_id", posexplode_outer("suggestions").alias("index", "language")
    )
    return ranked.dropna(subset="language").select(
        "response_id", (col("index") + 1).alias("place"), "language"
    )


def _with_recommendations(
    users: DataFrame, languages: list[str], weights: np.ndarray, k: int
) -> DataFrame:
    @arrow_udf("array<string>")
    def suggest(language_lists: pa.Array) -> pa.Array:
        used = multi_hot_encode(language_lists, languages)
        scores = np.where(used > 0, -np.inf, used @ weights[:-1] + weights[-1])
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        is_unused = np.take_along_axis(used, top_indices, axis=1) == 0
        offsets = np.r_[0, is_unused.sum(axis=1).cumsum()].astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.array(languages, pa.string()).take(top_indices[is_unused])
        )

    return users.withColumn("suggestions", suggest("languages"))


def _evaluate(test_df: DataFrame, popular_languages: list[str], k: int) -> DataFrame:
    """Count recommendations that match a wanted language, for both the model and a popularity baseline."""
    baseline = F.slice(
        array_except(lit(popular_languages).cast("array<string>"), "languages"), 1, k
    )
    return test_df.agg(
        count("*").alias("n_test"),
        F.sum(size(array_intersect("suggestions", "wanted_languages"))).alias("hits"),
        F.sum(size(array_intersect(baseline, "wanted_languages"))).alias(
            "baseline_hits"
        ),
    )
