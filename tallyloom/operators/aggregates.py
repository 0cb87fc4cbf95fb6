"""Counts, shares and means. All use map-side partial aggregation, so a hot key shuffles one row per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from tallyloom.layout import MIN_GROUP_SIZE
from tallyloom.operators.joins import join_lookup
from tallyloom.workspace import checkpoint, materialize


def conditional_share(
    df: DataFrame, predicate: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``matched``, ``total`` and their ``ratio``, overall or per group. Empty input returns no rows."""
    counts = df.groupBy(*by).agg(
        count_if(predicate).alias("matched"), count("*").alias("total")
    )
    return counts.filter(col("total") > 0).withColumn(
        "ratio", try_divide("matched", "total")
    )


def count_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the exact count of each value or combination of values as ``mentions``."""
    return df.groupBy(*columns).agg(count("*").alias("mentions"))


def group_mean(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute the non-null count ``n`` and the mean ``avg_<value_col>`` per group."""
    return df.groupBy(*by).agg(
        count(value_col).alias("n"), avg(value_col).alias(f"avg_{value_col}")
    )


def filter_by_min_group_size(
    df: DataFrame, count_col: str = "n", minimum: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Keep the groups whose ``count_col`` is at least ``minimum``."""
    return df.filter(col(count_col) >= minimum)


def aggregate_by_set_member(
    df: DataFrame, set_col: str, name: str, by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Aggregate by each member of a set column, and over all rows, in a single pass.

    Returns ``by``, the member as ``name``, each measure over the rows containing that member, and the same
    measure over the whole group as ``base_<measure>``. Grouping keys and members must not be null.
    """
    exploded = df.withColumn(
        name, explode(array_append(set_col, lit(None).cast("string")))
    )
    aggregated = checkpoint(
        exploded.groupBy(*by, name).agg(
            *[expr.alias(measure) for measure, expr in measures.items()]
        )
    )
    member_stats = aggregated.filter(col(name).isNotNull())
    base_stats = aggregated.filter(col(name).isNull())
    if not by:
        return member_stats.withColumns(
            {
                f"base_{measure}": base_stats.select(measure).scalar()
                for measure in measures
            }
        )
    totals = [
        F.max(when(col(name).isNull(), col(measure))).alias(f"base_{measure}")
        for measure in measures
    ]
    return with_group_totals(member_stats, by, *totals, over=aggregated)


def with_group_totals(
    df: DataFrame, by: Sequence[str], *totals: Column, over: DataFrame | None = None
) -> DataFrame:
    """Add group aggregates to each row, computed from ``df`` or the materialized table ``over``.

    Grouping keys must not be null. Unlike a window function, this avoids shuffling a whole group to one task.
    """
    group_totals = materialize(
        (df if over is None else over)
        .groupBy(*by)
        .agg(count("*").alias("_rows"), *totals)
    )
    return join_lookup(df, group_totals, by, weight="_rows").drop("_rows")
