"""Correlation and principal component analysis (PCA) of the rating questions."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    get,
    lit,
    sequence,
    sqrt,
    transform,
    try_divide,
    zeroifnull,
)

from tallyloom.functions import csv
from tallyloom.functions.text import trim
from tallyloom.operators.codebook import filter_by_kind
from tallyloom.operators.records import with_cells
from tallyloom.sources.tables import create_local_df
from tallyloom.workspace import collect_bounded

SCALE = ["1", "2", "3", "4", "5"]
MAX_RATING_FIELDS = 1_000

# Count and sums of a, b, a^2, b^2 and a*b, over the records that rate both fields a and b.
_MOMENTS = ("n", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")


def get_rating_fields(fields: DataFrame) -> list[Row]:
    """Collect the ``field_no`` and ``field_name`` of each rating question, in questionnaire order."""
    rating_fields = filter_by_kind(fields, "rating").select("field_no", "field_name")
    return sorted(collect_bounded(rating_fields, MAX_RATING_FIELDS, "rating fields"))


def with_ratings(lines: DataFrame, rating_fields: list[Row]) -> DataFrame:
    """Parse each record into a ``ratings`` array with one element per rating field, 0 if missing or invalid."""
    positions = sorted({field.field_no for field in rating_fields})
    indexes = lit([positions.index(field.field_no) for field in rating_fields]).cast(
        "array<int>"
    )
    records = with_cells(lines, positions).filter(col("line_kind") == "record")

    def parse_rating(index: Column) -> Column:
        return array_position(lit(SCALE), trim(csv.unquote(get("cells", index)))).cast(
            "tinyint"
        )

    return records.withColumn("ratings", transform(indexes, parse_rating)).drop(
        "cells", "line", "line_kind"
    )


def rating_correlations(lines: DataFrame, fields: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of rating questions, over the records that rate both."""
    rating_fields = get_rating_fields(fields)
    names = lit([field.field_name for field in rating_fields]).cast("array<string>")
    # Enumerate all question pairs so that pairs with no ratings still appear in the output.
    left_indexes = lines.sparkSession.range(0, len(rating_fields) - 1, 1, 1).select(
        col("id").cast("int").alias("a")
    )
    pairs = left_indexes.withColumn(
        "b", explode(sequence(col("a") + 1, lit(len(rating_fields) - 1)))
    )
    denominator = sqrt(
        _scaled_covariance("sum_aa", "sum_a", "sum_a")
        * _scaled_covariance("sum_bb", "sum_b", "sum_b")
    )
    return pairs.join(
        _pairwise_moments(lines, rating_fields), ["a", "b"], "left"
    ).select(
        get(names, "a").alias("field_a"),
        get(names, "b").alias("field_b"),
        zeroifnull("n").alias("n"),
        try_divide(_scaled_covariance("sum_ab", "sum_a", "sum_b"), denominator).alias(
            "correlation"
        ),
    )


def rating_components(
    lines: DataFrame, fields: DataFrame, components: int = 3
) -> DataFrame:
    """Compute the leading principal components of the ratings, imputing missing values with the field mean.

    Spark aggregates the records into a single moment matrix, whose size depends only on the codebook.
    """
    rating_fields = get_rating_fields(fields)
    moments = {
        (row.a, row.b): row for row in _pairwise_moments(lines, rating_fields).collect()
    }
    non_constant = [
        a
        for (a, b), row in sorted(moments.items())
        if a == b and row.n * row.sum_aa > row.sum_a**2
    ]
    scatter = np.zeros((len(non_constant), len(non_constant)))
    for i, j in zip(*np.triu_indices(len(non_constant))):
        a, b = non_constant[i], non_constant[j]
        scatter[i, j] = scatter[j, i] = _centered_cross_product(
            moments[a, b], moments[a, a], moments[b, b]
        )
    norms = np.sqrt(np.diag(scatter))
    eigenvalues, eigenvectors = np.linalg.eigh(scatter / np.outer(norms, norms))

    rows = []
    for component, index in enumerate(np.argsort(-eigenvalues)[:components], start=1):
        vector = eigenvectors[:, index]
        loadings = vector * np.sign(vector[np.abs(vector).argmax()])
        rows += [
            (
                component,
                rating_fields[field_index].field_name,
                float(eigenvalues[index]),
                float(loading),
            )
            for field_index, loading in zip(non_constant, loadings)
        ]
    return create_local_df(
        lines.sparkSession,
        rows,
        "component int, field_name string, eigenvalue double, loading double",
    )


def _pairwise_moments(lines: DataFrame, rating_fields: list[Row]) -> DataFrame:
    """Compute exact moments for field pairs ``a <= b``, pre-aggregating each partition with matrix products."""
    schema = "a int, b int, " + ", ".join(f"{moment} bigint" for moment in _MOMENTS)
    partials = (
        with_ratings(lines, rating_fields)
        .select("ratings")
        .mapInArrow(partial(_sum_moments, len(rating_fields)), schema)
    )
    return partials.groupBy("a", "b").agg(
        *[F.sum(moment).alias(moment) for moment in _MOMENTS]
    )


def _sum_moments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts, sums, squares, products = np.zeros((4, width, width))
    for batch in batches:
        ratings = (
            batch.column(0)
            .flatten()
            .to_numpy()
            .reshape(batch.num_rows, width)
            .astype(np.float64)
        )
        rated_mask = np.sign(ratings)
        counts += rated_mask.T @ rated_mask
        sums += ratings.T @ rated_mask
        squares += (ratings**2).T @ rated_mask
        products += ratings.T @ ratings
    a, b = np.triu_indices(width)
    moments = [
        matrix[a, b].astype(np.int64)
        for matrix in (counts, sums, sums.T, squares, squares.T, products)
    ]
    yield pa.record_batch(
        [a.astype(np.int32), b.astype(np.int32), *moments], names=["a", "b", *_MOMENTS]
    )


def _scaled_covariance(sum_xy_col: str, sum_x_col: str, sum_y_col: str) -> Column:
    """Compute ``n * sum(xy) - sum(x) * sum(y)`` in exact arithmetic, so a constant field gives exactly zero."""
    decimal_type = "decimal(18,0)"
    scaled = col("n").cast(decimal_type) * col(sum_xy_col).cast(decimal_type)
    return (
        scaled - col(sum_x_col).cast(decimal_type) * col(sum_y_col).cast(decimal_type)
    ).cast("double")


def _centered_cross_product(pair: Row, a: Row, b: Row) -> float:
    """Compute ``sum((x - mean(x)) * (y - mean(y)))`` with an integer numerator. Mean-imputed values contribute zero."""
    numerator = (
        pair.sum_ab * a.n * b.n
        - pair.sum_a * b.sum_a * a.n
        - pair.sum_b * a.sum_a * b.n
        + pair.n * a.sum_a * b.sum_a
    )
    return numerator / (a.n * b.n)
