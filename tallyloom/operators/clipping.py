"""Sigma clipping: compute a mean after iteratively removing outliers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    greatest,
    least,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from tallyloom.functions.numbers import is_finite
from tallyloom.operators.aggregates import filter_by_min_group_size
from tallyloom.operators.joins import join_lookup
from tallyloom.workspace import checkpoint, materialize

# Bounds are inclusive. This margin stops floating-point error from clipping a value exactly on the boundary.
_TOLERANCE_FACTOR = 1 + 1e-12


def sigma_clip(
    df: DataFrame,
    key_col: str,
    value_col: str,
    num_stddevs: float,
    max_passes: int,
    min_count: int = 1,
) -> DataFrame:
    """Return ``n``, ``n_kept``, ``passes`` and ``mean`` per non-null string key with at least ``min_count`` values.

    Each pass permanently removes values more than ``num_stddevs`` (at least 1) population standard
    deviations from the mean of the remaining values; ``passes`` counts the passes that removed any.
    Groups are never collected: each pass is an aggregation, and only a group's bounds carry over to the next.
    """
    key_values = df.select(col(key_col).alias("key"), col(value_col).alias("value"))
    value_counts = checkpoint(
        key_values.groupBy("key", "value").agg(count("*").alias("ties"))
    )
    results = _clip_iteratively(value_counts, num_stddevs, max_passes, min_count)
    return reduce(DataFrame.unionByName, results).withColumnRenamed("key", key_col)


def _clip_iteratively(
    value_counts: DataFrame, num_stddevs: float, max_passes: int, min_count: int
) -> list[DataFrame]:
    # Centre sums on an approximate median. Using zero or the previous mean risks catastrophic cancellation.
    summary_aggs = [
        F.sum("ties").alias("n_kept"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        percentile_approx("value", 0.5, 100).alias("pivot"),
    ]
    frequency = col("ties")
    offset = col("value") - col("pivot")
    mean_offset = F.sum(frequency * offset) / F.sum(frequency)

    def compute_stddev(scale: float) -> Column:
        variance = (
            F.sum(frequency * (offset / scale) ** 2) / F.sum(frequency)
            - (mean_offset / scale) ** 2
        )
        return scale * sqrt(greatest(variance, lit(0.0)))

    # Squaring an extreme value overflows unless it is scaled down first.
    stddev = when(is_finite(compute_stddev(1.0)), compute_stddev(1.0)).otherwise(
        compute_stddev(1e200)
    )
    moment_aggs = [
        (first("pivot") + mean_offset).alias("mean"),
        (num_stddevs * _TOLERANCE_FACTOR * stddev).alias("reach"),
    ]

    groups = (
        value_counts.groupBy("key").agg(*summary_aggs).withColumn("n", col("n_kept"))
    )
    active_groups = materialize(filter_by_min_group_size(groups, "n", min_count))
    results = []
    in_bounds = col("value").between(col("low"), col("high"))
    for iteration in range(max_passes + 1):
        remaining = join_lookup(
            value_counts, active_groups, ["key"], weight="n"
        ).filter(in_bounds)
        state = materialize(
            remaining.groupBy("key", "n").agg(
                first("n_kept").alias("before"), *summary_aggs, *moment_aggs
            )
        )
        is_unchanged = (col("n_kept") == col("before")) & lit(iteration > 0)
        is_finished = (
            is_unchanged | (col("low") == col("high")) | lit(iteration == max_passes)
        )
        passes = iteration - is_unchanged.cast("int")
        results.append(
            state.filter(is_finished).select(
                "key", "n", "n_kept", passes.alias("passes"), "mean"
            )
        )
        bounds = {
            "low": greatest("low", col("mean") - col("reach")),
            "high": least("high", col("mean") + col("reach")),
        }
        active_groups = state.filter(~is_finished).withColumns(bounds)
        if active_groups.isEmpty():
            break
    return results
