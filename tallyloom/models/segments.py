"""K-means segmentation of developers by the tools they use."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    count,
    explode,
    lit,
    size,
    zeroifnull,
)

from tallyloom.functions.lists import tool_set
from tallyloom.models.vectors import multi_hot_encode
from tallyloom.operators.cleaning import with_columns_no_pushdown
from tallyloom.operators.responses import distinct_responses
from tallyloom.sources.tables import write_table
from tallyloom.workspace import checkpoint, collect_bounded, materialize

MAX_FEATURES = 20_000


def developer_segments(
    responses: DataFrame,
    output: str,
    segments: int = 8,
    min_percent: float = 1,
    restarts: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each response's ``segment`` and its squared ``distance`` from the segment mean.

    The features are the tools listed in at least ``min_percent`` percent of responses. Clustering runs on
    the distinct feature sets, weighted by response count, and keeps the best of ``restarts`` runs.
    Assignments are written to ``<output>/members``. Each segment's size and share of users per feature
    are written to ``<output>/profiles``.
    """
    tools_df = with_columns_no_pushdown(
        distinct_responses(responses, "languages", "ides"),
        tools=tool_set("languages", "ides"),
    )
    tools_df = materialize(
        tools_df.filter(size("tools") > 0).select("response_id", "tools")
    )
    features = _common_tools(tools_df, min_percent)
    all_features = lit(features).cast("array<string>")
    tool_set_counts = materialize(
        tools_df.groupBy(array_intersect(all_features, "tools").alias("tools")).count()
    )
    centroids = (
        _fit_centroids(tool_set_counts, features, segments, restarts, seed)
        if features
        else np.zeros((1, 0))
    )

    assigned = checkpoint(
        _assign_segments(tool_set_counts, features, centroids, centroids)
    )
    segment_sizes = assigned.groupBy("segment").agg(F.sum("count").alias("size"))
    exploded = assigned.withColumn("feature", explode("tools"))
    user_counts = exploded.groupBy("segment", "feature").agg(
        F.sum("count").alias("users")
    )
    segment_features = segment_sizes.withColumn("feature", explode(all_features)).join(
        user_counts, ["segment", "feature"], "left"
    )
    shares = segment_features.select(
        "segment", "size", "feature", (zeroifnull("users") / col("size")).alias("share")
    )

    # K-means stops just before full convergence, so measure distances from the exact segment means.
    means = np.zeros_like(centroids)
    feature_index = {feature: index for index, feature in enumerate(features)}
    for row in collect_bounded(
        write_table(shares, f"{output}/profiles", replace=True),
        means.size,
        "segment shares",
    ):
        means[row.segment, feature_index[row.feature]] = row.share
    return write_table(
        _assign_segments(tools_df, features, centroids, means).drop("tools"),
        f"{output}/members",
        replace=True,
    )


def _common_tools(df: DataFrame, min_percent: float) -> list[str]:
    counts = df.select(explode("tools").alias("tool")).groupBy("tool").count()
    common = counts.filter(
        col("count") * 100 >= df.select(count("*")).scalar() * min_percent
    )
    return sorted(
        row.tool for row in collect_bounded(common, MAX_FEATURES, "common tools")
    )


def _fit_centroids(
    tool_set_counts: DataFrame,
    features: list[str],
    segments: int,
    restarts: int,
    seed: int,
) -> np.ndarray:
    vectors = CountVectorizerModel.from_vocabulary(
        features, inputCol="tools", outputCol="features"
    ).transform(tool_set_counts)
    # The block solver fails if there are fewer distinct vectors than segments.
    k_means = KMeans(k=segments, weightCol="count", tol=0.01, solver="row")
    models = [
        k_means.setSeed(seed + restart).fit(vectors) for restart in range(restarts)
    ]
    return np.array(
        min(models, key=lambda model: model.summary.trainingCost).clusterCenters()
    )


def _assign_segments(
    df: DataFrame, features: list[str], centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Add the nearest centroid's ``segment`` and the squared ``distance`` from that segment's row of ``means``."""

    @arrow_udf("segment int, distance double")
    def predict_segment(tools: pa.Array) -> pa.Array:
        vectors = multi_hot_encode(tools, features)
        # Round to nine decimals so that ties break consistently across batches.
        nearest = (
            ((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T)
            .round(9)
            .argmin(axis=1)
        )
        distances = ((vectors - means[nearest]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays(
            [nearest.astype(np.int32), distances], ["segment", "distance"]
        )

    return df.withColumn("placed", predict_segment("tools")).select(
        *df.columns, "placed.*"
    )
