"""Sorting, ranking and top-k. Strings are compared by their UTF-8 bytes."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from tallyloom.functions.text import ColumnOrName
from tallyloom.operators.scans import with_running_totals
from tallyloom.workspace import checkpoint

# monotonically_increasing_id() stores the row index in this many low bits, and the partition ID in the rest.
_INDEX_BITS = 33


def descending_order(value_col: str, key_col: str) -> list[Column]:
    """Return sort expressions for descending value, with the key as a deterministic tiebreaker."""
    return [desc(value_col), asc(key_col)]


def sort_by_value(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Sort by descending value and add the row number as ``place``."""
    return number_rows(df, descending_order(value_col, key_col))


def sort_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Sort by key and add the row number as ``place``."""
    return number_rows(df, [key_col])


def top_k(df: DataFrame, value_col: str, key_col: str, k: int) -> DataFrame:
    """Return the first ``k`` rows of :func:`sort_by_value` without a full sort."""
    order = descending_order(value_col, key_col)
    return (
        df.orderBy(*order)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with the row number within the group as ``place``.

    Spark limits each group to ``k`` rows on the map side, so a skewed group is never fully shuffled to one task.
    That optimization only applies up to a threshold; for larger ``k``, rows are ranked block by block.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "place", row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked = with_running_totals(df, by, order, place=lit(1)).drop("total_place")
    return cast_place_to_int(ranked.filter(col("place") <= k))


def number_rows(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort with range partitioning and prepend a 1-based global row number, ``place``.

    The row number is the index within the partition plus the sizes of all preceding partitions, so only
    one count per partition is collected and the data is never shuffled to a single task.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _INDEX_BITS).cast("int")
    row_index = col("_id").bitwiseAND((1 << _INDEX_BITS) - 1)
    partition_sizes = (
        dict(sorted_df.groupBy(partition_id).count().collect())
        if sorted_df.rdd.getNumPartitions() > 1
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    return sorted_df.select(
        (get(lit(list(offsets)), partition_id) + row_index).alias("place"), *df.columns
    )


def cast_place_to_int(ranking: DataFrame) -> DataFrame:
    """Cast ``place`` to a 32-bit integer to match the output schema of group rankings."""
    return ranking.withColumn("place", col("place").cast("int"))
