"""Document quality classification using gradient-boosted trees trained on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, xxhash64

from tallyloom.llm.batches import add_columns, temp_column_name, whole_text
from tallyloom.llm.boosting import BoostingParams, Forest, fit_forest
from tallyloom.llm.text_statistics import text_statistics

STATISTICS = tuple(text_statistics(pa.array([""])))

# Below 0.5 because dropping a good document costs more than keeping a poor one.
THRESHOLD = 0.3


def add_statistics(docs: DataFrame) -> DataFrame:
    """Add one double feature column per name in ``STATISTICS``. All features are 0 for null or empty text."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return add_columns(docs, lambda texts: _features(texts).T, schema, whole_text())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a classifier on the binary column ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by id hash, and their features, not their texts, are
    collected to the driver. Null ids and labels other than 0 and 1 are ignored. Examples are deduplicated by id:
    labels are averaged, and the lexicographically smallest feature vector is kept.
    """
    targets = (
        labels.select("doc_id", col(label_col).cast("double").alias("target"))
        .filter(col("target").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("target").alias("target"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        add_statistics(docs.select("doc_id", "text").join(broadcast(targets), "doc_id"))
        .groupBy("doc_id", "target")
        .agg(F.min(array(*STATISTICS)).alias("values"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_forest(features, examples["target"].to_numpy(), params)


def score_quality(
    docs: DataFrame, model: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    The score depends only on the text; null text is treated as empty. A model trained without any labels scores
    every document 0.5.
    """
    return _with_score(docs, model, "score").withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, model: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the rows that :func:`score_quality` classifies as good, leaving their columns unchanged."""
    score_col = temp_column_name()
    return (
        _with_score(docs, model, score_col)
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )


def _with_score(docs: DataFrame, model: Forest, score_col: str) -> DataFrame:
    return add_columns(
        docs,
        lambda texts: [model.predict(_features(texts))],
        f"{score_col} double",
        whole_text(),
    )


def _features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))
