"""Single-pass approximate aggregations using bounded-memory sketches."""

import math

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    substring_index,
    when,
)

from tallyloom.functions.lists import item_set, set_label
from tallyloom.layout import LIST_SEPARATOR, MIN_GROUP_SIZE
from tallyloom.operators.aggregates import filter_by_min_group_size
from tallyloom.operators.cleaning import with_item_sets
from tallyloom.operators.responses import filter_valid_salaries

_PERCENTILES = (10, 50, 90, 99)

# Set labels contain no empty items, so a doubled separator unambiguously delimits two labels.
_ANSWER_SEPARATOR = LIST_SEPARATOR * 2

# Partial sketches are first merged in this many salted groups, so no single task has to merge them all.
_MERGE_GROUPS = 64


def approx_salary_quantiles(
    responses: DataFrame, size: int = 1_000, min_count: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Estimate salary quantiles per country and globally using KLL sketches.

    Each quantile is an observed salary. With the default ``size``, the normalized rank error is at most 0.3%
    with 99% confidence. Results are exact for groups smaller than ``size``.
    """
    scopes = filter_valid_salaries(responses, ["country"]).withColumn(
        "country", explode(array("country", lit(None)))
    )
    partials = _group_with_salt(scopes, "country").agg(
        kll_sketch_agg_double("salary", size).alias("sketch")
    )
    merged = partials.groupBy("country").agg(
        kll_merge_agg_double("sketch", size).alias("sketch")
    )
    probabilities = lit([percent / 100 for percent in _PERCENTILES])
    quantiles = merged.withColumns(
        {
            "n": kll_sketch_get_n_double("sketch"),
            "found": kll_sketch_get_quantile_double("sketch", probabilities),
        }
    )
    return filter_by_min_group_size(quantiles, "n", min_count).select(
        when(col("country").isNull(), "world").otherwise("country").alias("scope"),
        coalesce("country", lit("")).alias("country"),
        "n",
        *[
            get("found", index).alias(f"p{percent}")
            for index, percent in enumerate(_PERCENTILES)
        ],
    )


def language_user_sketches(responses: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of respondent IDs per wave and language. Error is about 0.8% at precision 14."""
    identified = responses.filter(col("respondent_id").isNotNull())
    users = identified.select(
        "wave", explode(item_set("languages")).alias("language"), "respondent_id"
    )
    sketch = hll_sketch_agg("respondent_id", precision)
    return _merge_sketches(
        _group_with_salt(users, "wave", "language").agg(sketch.alias("sketch"))
    )


def approx_language_users(sketches: DataFrame) -> DataFrame:
    """Estimate per-wave and cumulative distinct users of each language from precomputed sketches.

    A wave may have several sketches, e.g. one per load. A respondent in multiple sketches is counted once.
    """
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("language").orderBy("wave")
    )
    return _merge_sketches(sketches).select(
        "wave",
        "language",
        hll_sketch_estimate("sketch").alias("users"),
        hll_sketch_estimate(cumulative_sketch).alias("users_so_far"),
    )


def approx_frequent_stacks(responses: DataFrame, share: float = 0.001) -> DataFrame:
    """Find the full language and IDE stacks that occur in at least ``share`` of rows, using a frequent-items sketch.

    A sketch with ``m`` counters has an error below ``3.5 / m`` of the row count, which is kept under
    ``share / 4``. A threshold of ``0.75 * share`` therefore keeps every stack that reaches ``share``
    and excludes every stack below ``share / 2``.
    """
    num_counters = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    parsed = with_item_sets(responses, ["languages", "ides"])
    stacks = parsed.select(
        concat_ws(_ANSWER_SEPARATOR, set_label("languages"), set_label("ides")).alias(
            "stack"
        )
    )
    partials = _group_with_salt(stacks).agg(
        count("*").alias("rows"),
        call_function("approx_top_k_accumulate", "stack", lit(num_counters)).alias(
            "sketch"
        ),
    )
    # Spark cannot combine zero sketches. Grouping by a constant makes empty input return no rows instead.
    merged = partials.groupBy(lit("all")).agg(
        F.sum("rows").alias("rows"),
        call_function("approx_top_k_combine", "sketch", lit(num_counters)).alias(
            "sketch"
        ),
    )
    estimates = merged.select(
        "rows", inline(call_function("approx_top_k_estimate", "sketch", lit(top_k)))
    )
    return estimates.filter(col("count") >= 0.75 * share * col("rows")).select(
        substring_index("item", _ANSWER_SEPARATOR, 1).alias("languages"),
        substring_index("item", _ANSWER_SEPARATOR, -1).alias("ides"),
        col("count").alias("n"),
    )


def _group_with_salt(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        *keys, "merge_group"
    )


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("wave", "language").agg(
        hll_union_agg("sketch").alias("sketch")
    )
