"""Skew-resistant window functions for groups of any size.

A standard window sends each group to one task, which fails when one country holds a third of the
rows. These operators range-partition the rows into evenly sized *blocks* and evaluate the window
within each block. Groups that span multiple blocks get carryover values from per-block aggregates.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    first,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tallyloom.functions.text import ColumnOrName
from tallyloom.operators.joins import join_lookup
from tallyloom.session import PLANNING_SHARE, session_settings, shuffle_partitions
from tallyloom.workspace import checkpoint, materialize

_BLOCK = "_block"


class NumberedGroups(NamedTuple):
    """Rows with a global row number (``place``), and a materialized table of group ``size`` and offset (``before``)."""

    rows: DataFrame
    groups: DataFrame


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    **measures: Column,
) -> DataFrame:
    """Add each measure's inclusive running total as ``<name>`` and its group total as ``total_<name>``.

    ``order_cols`` must uniquely identify the rows within a group.
    """
    blocks = _partition_into_blocks(df, group_cols, order_cols)
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(_BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_window = Window.partitionBy(_BLOCK, *group_cols).orderBy(*order_cols)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    carryover_exprs, output_exprs = {}, {}
    for name, measure in measures.items():
        carryover_exprs[f"_before_{name}"] = F.sum(name).over(preceding_window)
        carryover_exprs[f"_total_{name}"] = F.sum(name).over(group_window)
        output_exprs[name] = zeroifnull(f"_before_{name}") + F.sum(
            zeroifnull(measure)
        ).over(running_window)
        output_exprs[f"total_{name}"] = coalesce(
            f"_total_{name}", F.sum(zeroifnull(measure)).over(full_block_window)
        )
    block_sums = blocks.groupBy(*group_cols, _BLOCK).agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    return (
        _join_carryover(blocks, block_sums, group_cols, carryover_exprs)
        .withColumns(output_exprs)
        .select(*df.columns, *output_exprs)
    )


def with_filled_value(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` by forward-filling ``value`` within each group and backfilling any leading nulls.

    ``order_cols`` are sorted ascending and must uniquely identify the rows within a group.
    """
    blocks = _assign_block_ids(checkpoint(df), group_cols, order_cols)
    sort_key = when(value.isNotNull(), struct(*order_cols))
    block_endpoints = (
        blocks.filter(col("_is_cut"))
        .groupBy(*group_cols, _BLOCK)
        .agg(
            min_by(value, sort_key).alias("_first"),
            max_by(value, sort_key).alias("_last"),
        )
    )
    group_window = Window.partitionBy(*group_cols).orderBy(_BLOCK)
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    carryover = coalesce(
        last("_last", True).over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        first("_first", True).over(group_window.rowsBetween(*unbounded_frame)),
    )
    block_window = Window.partitionBy(_BLOCK, *group_cols).orderBy(*order_cols)
    filled_value = coalesce(
        last(value, True).over(
            block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        "_carried",
        first(value, True).over(block_window.rowsBetween(*unbounded_frame)),
    )
    # Repartition explicitly: the window's own shuffle would include both ``value`` and its source columns.
    rows = _join_carryover(
        blocks, block_endpoints, group_cols, {"_carried": carryover}
    ).repartition(_BLOCK, *group_cols)
    return rows.select(*df.columns, filled_value.alias(output_col))


def with_range_buckets(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a range bucket index for the numeric ``input_col``. Buckets are ascending and have similar row counts."""
    num_buckets = shuffle_partitions(df.sparkSession)
    boundaries = df.approxQuantile(
        input_col, [i / num_buckets for i in range(num_buckets)], 0.25 / num_buckets
    )
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, 0.0, *boundaries, math.inf}),
        inputCol=input_col,
        outputCol=output_col,
    )
    return bucketizer.transform(df).withColumn(
        output_col, coalesce(col(output_col).cast("int"), lit(-1))
    )


def number_rows_by_group(
    df: DataFrame, group_cols: Sequence[str], order_col: str, bucket_col: str
) -> NumberedGroups:
    """Assign 1-based global row numbers to a materialized table, ordered by ``group_cols`` and then ``order_col``.

    ``group_cols`` must not contain nulls. Blocks are defined by ``bucket_col`` from :func:`with_range_buckets`, so
    the same buckets can be reused across groupings. Only the counts per group and block are sorted by group; the
    rows are shuffled once and sorted on two numeric columns.
    """
    block_keys = [*group_cols, bucket_col]
    end_offsets = with_running_totals(
        materialize(df.groupBy(*block_keys).agg(count("*").alias("_n"))),
        [],
        block_keys,
        _end=col("_n"),
    )
    start_offsets = materialize(
        end_offsets.select(*block_keys, "_n", (col("_end") - col("_n")).alias("_start"))
    )
    row_number = col("_start") + F.row_number().over(
        Window.partitionBy("_start").orderBy(order_col)
    )
    return NumberedGroups(
        join_lookup(df, start_offsets, block_keys, weight="_n").select(
            *df.columns, row_number.alias("place")
        ),
        materialize(
            start_offsets.groupBy(*group_cols).agg(
                F.sum("_n").alias("size"), F.min("_start").alias("before")
            )
        ),
    )


def _partition_into_blocks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition into blocks, checkpointing so that all consumers see the same randomly sampled boundaries."""
    return checkpoint(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            _BLOCK, spark_partition_id()
        )
    )


def _assign_block_ids(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add per-group block ids without shuffling ``df``, and flag groups that contain a boundary as ``_is_cut``.

    Only a sample is range-partitioned. The first row of each sampled block becomes a boundary, so the broadcast holds
    one boundary per shuffle partition. Boundaries affect only how balanced the blocks are, never the query result.
    """
    spark = df.sparkSession
    sort_key = struct(*order_cols)
    # Disable AQE coalescing: even a small sample needs as many blocks as the full table.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sample = _partition_into_blocks(
            df.select(*group_cols, *order_cols).sample(PLANNING_SHARE, seed=0),
            group_cols,
            order_cols,
        )
    block_starts = (
        sample.groupBy(_BLOCK)
        .agg(F.min(struct(*group_cols, *order_cols)).alias("_first"))
        .select("_first.*")
    )
    boundary_keys = [col(key).alias(f"_cut_{key}") for key in group_cols]
    boundaries = checkpoint(
        block_starts.groupBy(*boundary_keys).agg(
            sort_array(collect_list(sort_key)).alias("_cuts")
        )
    )

    rows = df.join(
        broadcast(boundaries),
        [col(key).eqNullSafe(col(f"_cut_{key}")) for key in group_cols] or None,
        "left",
    )
    rows = rows.withColumn(_BLOCK, lit(0))
    # Binary search for the number of boundaries at or before the row's sort key.
    for bit in reversed(range(shuffle_partitions(spark).bit_length())):
        candidate_block = col(_BLOCK) + 2**bit
        boundary_reached = try_element_at("_cuts", candidate_block) <= sort_key
        rows = rows.withColumn(
            _BLOCK, when(boundary_reached, candidate_block).otherwise(col(_BLOCK))
        )
    return rows.select(*df.columns, _BLOCK, col("_cuts").isNotNull().alias("_is_cut"))


def _join_carryover(
    blocks: DataFrame,
    summaries: DataFrame,
    group_cols: Sequence[str],
    carryover_exprs: dict[str, Column],
) -> DataFrame:
    """Join carryover columns onto groups that span multiple blocks, leaving them null for all other groups.

    At most one group spans each boundary, so the broadcast averages fewer than two rows per block.
    """
    join_keys = [*group_cols, _BLOCK]
    carryover = (
        summaries.withColumns(
            {
                **carryover_exprs,
                "_blocks": count("*").over(Window.partitionBy(*group_cols)),
            }
        )
        .filter(col("_blocks") > 1)
        .select(*[col(key).alias(f"_key_{key}") for key in join_keys], *carryover_exprs)
    )
    return blocks.join(
        broadcast(carryover),
        [col(key).eqNullSafe(col(f"_key_{key}")) for key in join_keys],
        "left",
    )
