"""Exact order statistics for groups of any size.

Spark's ``percentile`` buffers all of a group's values in one task. :func:`rank_values` instead computes
the rank range of each distinct value; the other functions derive statistics from its output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, greatest, least, when

from tallyloom.operators.scans import with_running_totals


def rank_values(
    df: DataFrame, by: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return one row of rank counts per group and distinct non-null value.

    ``ties`` counts the rows with that value, ``below`` counts those with a lower value and ``n`` is the
    group size. For pre-aggregated input, ``weight`` names the count column.
    """
    frequency = F.sum(weight) if weight else count("*")
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(frequency.alias("ties"))
    )
    ranked = with_running_totals(value_counts, by, [value_col], upto=col("ties"))
    return ranked.select(
        *by,
        value_col,
        "ties",
        (col("upto") - col("ties")).alias("below"),
        col("total_upto").alias("n")
    )


def quantile(value_col: str, p: float) -> Column:
    """Return an aggregate expression for the linearly interpolated value at 0-based position ``p * (n - 1)``."""
    position = (col("n") - 1) * p
    lower = F.max(when(col("below") <= floor(position), col(value_col)))
    upper = F.max(when(col("below") <= ceil(position), col(value_col)))
    return lower + (upper - lower) * F.max(position - floor(position))


def trimmed_mean(value_col: str, trim_count: Column) -> Column:
    """Return an aggregate expression for the mean, excluding ``trim_count`` rows from each tail."""
    retained_count = least(
        col("below") + col("ties"), col("n") - trim_count
    ) - greatest("below", trim_count)
    retained_count = when(retained_count > 0, retained_count)
    return F.sum(retained_count * col(value_col)) / F.sum(retained_count)


def percentile_rank() -> Column:
    """Return the fraction of the group below the row's value, giving ties half weight."""
    return (col("below") + col("ties") / 2) / col("n")
