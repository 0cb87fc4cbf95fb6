"""Skew-aware lookup joins for large tables, where one join key may account for a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from tallyloom.session import shuffle_partitions
from tallyloom.workspace import materialize

# Broadcast threshold for materialized tables, in bytes. Can be overridden in the session config.
BROADCAST_SETTING = "spark.tallyloom.broadcastBytes"
BROADCAST_BYTES = 10 * 1024 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized table, or a selection from one, is within the broadcast threshold.

    The estimate is based on file sizes and does not trigger a Spark job.
    """
    threshold = int(df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a normally small table, such as the codebook, unless it exceeds the threshold."""
    return broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], weight: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to a materialized ``lookup`` with one row per join key.

    A small lookup is broadcast; a large one falls back to :func:`join_salted`.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return join_salted(df, lookup, on, weight, how)


def join_lookup_with_key_counts(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    keys_df: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Like :func:`join_lookup`, for a ``lookup`` with no weight column to identify hot keys.

    If it is too large to broadcast, key counts are computed from ``keys_df``: ``df`` or its materialized source table.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return join_skewed(df, lookup, on, materialize(keys_df.groupBy(*on).count()), how)


def join_salted(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], weight: str, how: str = "inner"
) -> DataFrame:
    """Shuffle join ``df`` to ``lookup``, salting the hot keys.

    The ``weight`` column of ``lookup`` must hold each key's approximate row count in ``df``.
    """
    return join_skewed(df, lookup, on, lookup.select(*on, weight), how)


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    key_counts: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting the hot keys in ``left`` and replicating their matches in ``right``.

    ``key_counts`` is a materialized table with one row per distinct value of some or all ``on`` columns. Its last
    column is that key's approximate row count in ``left``. A key is hot if it has more rows than an average
    partition, so there are fewer hot keys than partitions.
    """
    *key_cols, weight = key_counts.columns
    num_partitions = shuffle_partitions(left.sparkSession)
    num_shards = ceil(
        col(weight) / key_counts.select(F.sum(weight)).scalar() * num_partitions
    ).cast("int")
    hot_keys = broadcast(
        key_counts.select(*key_cols, num_shards.alias("_shards")).filter(
            col("_shards") > 1
        )
    )
    num_salts = coalesce("_shards", lit(1))
    # Salt by partition ID rather than per row so that task retries route their rows deterministically.
    salted = left.join(hot_keys, key_cols, "left").withColumn(
        "_salt", spark_partition_id() % num_salts
    )
    replicated = right.join(hot_keys, key_cols, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_shards")
        .join(replicated.drop("_shards"), [*on, "_salt"], how)
        .drop("_salt")
    )
