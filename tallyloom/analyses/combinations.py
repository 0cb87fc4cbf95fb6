"""Co-occurrence analyses of languages and tools."""

import math

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    unwrap_udt,
)

from tallyloom.functions.lists import set_label, tool_set
from tallyloom.layout import MIN_GROUP_SIZE
from tallyloom.operators.aggregates import filter_by_min_group_size
from tallyloom.operators.cleaning import with_columns_no_pushdown, with_item_sets
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ordering import descending_order
from tallyloom.sources.tables import create_local_df
from tallyloom.workspace import checkpoint, materialize

# Target number of tool mentions that each task caches and builds its FP-trees from.
_TASK_MENTIONS = 4_000_000


def language_pairs(responses: DataFrame, min_count: int = MIN_GROUP_SIZE) -> DataFrame:
    """Find language pairs used by at least ``min_count`` respondents, with lift and Jaccard similarity.

    Pairs are generated once per distinct language set, after pruning languages with fewer than ``min_count``
    users. Those cannot be part of a frequent pair, so long lists of rare write-ins generate no extra pairs.
    """
    language_sets = checkpoint(
        _count_language_sets(responses).withColumn(
            "stack_id", monotonically_increasing_id()
        )
    )
    exploded = language_sets.select(
        "stack_id", "n", explode("languages").alias("language")
    )
    frequent = materialize(
        filter_by_min_group_size(
            exploded.groupBy("language").agg(F.sum("n").alias("users")),
            "users",
            min_count,
        )
    )
    pruned = (
        join_lookup(exploded, frequent, ["language"], weight="users")
        .groupBy("stack_id", "n")
        .agg(sort_array(collect_list(struct("language", "users"))).alias("members"))
    )
    left_items = pruned.select(
        "n", "members", posexplode("members").alias("index", "a")
    )
    pairs = left_items.select(
        "n",
        "a",
        explode(F.slice("members", col("index") + 2, size("members"))).alias("b"),
    )
    counts = pairs.groupBy(
        col("a.language").alias("language_a"), col("b.language").alias("language_b")
    ).agg(
        F.sum("n").alias("n_both"),
        first("a.users").alias("n_a"),
        first("b.users").alias("n_b"),
    )
    n_both = col("n_both")
    n_a = col("n_a")
    n_b = col("n_b")
    n_respondents = language_sets.select(F.sum("n")).scalar()
    metrics = {
        "lift": n_both / n_a * n_respondents / n_b,
        "jaccard": n_both / (n_a + n_b - n_both),
    }
    return filter_by_min_group_size(counts, "n_both", min_count).withColumns(metrics)


def frequent_tool_sets(
    responses: DataFrame, min_percent: float = 1, min_count: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Mine frequent itemsets of languages and IDEs, of any size, that meet both support thresholds (FP-growth).

    FP-growth caches its input deserialized, where strings take hundreds of times their stored size. To limit memory,
    only frequent tools are passed in, encoded as integers, and the partition count scales with their mentions.
    """
    spark = responses.sparkSession
    baskets = with_columns_no_pushdown(
        responses, tools=tool_set("languages", "ides")
    ).filter(size("tools") > 0)
    baskets = materialize(baskets.select("tools"))
    total = baskets.count()
    min_freq = max(min_count, math.ceil(total * min_percent / 100))
    tool_counts = baskets.select(explode("tools").alias("tool")).groupBy("tool").count()
    frequent_counts = dict(
        filter_by_min_group_size(tool_counts, "count", min_freq).collect()
    )
    if not frequent_counts:
        return create_local_df(
            spark, [], "tools string, n_tools int, n bigint, support double"
        )
    vocab = sorted(frequent_counts)
    vectors = CountVectorizerModel.from_vocabulary(
        vocab, inputCol="tools", outputCol="held"
    ).transform(baskets)
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(sum(frequent_counts.values()) / _TASK_MENTIONS),
    )
    encoded = checkpoint(
        vectors.select(unwrap_udt("held")["indices"].alias("tools")).repartition(
            n_partitions
        )
    )
    # FP-growth uses ceil(minSupport * total); subtracting 0.5 makes that round up to exactly ``min_freq``.
    fp_growth = FPGrowth(
        itemsCol="tools",
        minSupport=(min_freq - 0.5) / total,
        numPartitions=min(n_partitions, len(vocab)),
    )
    return filter_by_min_group_size(
        fp_growth.fit(encoded).freqItemsets, "freq", min_freq
    ).select(
        set_label(transform("items", lambda index: lit(vocab)[index])).alias("tools"),
        size("items").alias("n_tools"),
        col("freq").alias("n"),
        (col("freq") / total).alias("support"),
    )


def language_reach(responses: DataFrame, steps: int = 10) -> DataFrame:
    """Greedily select the languages that together cover the most respondents (maximum coverage).

    Each step runs one aggregation over the distinct language sets not yet covered and collects a single row.
    """
    language_sets = checkpoint(_count_language_sets(responses))
    rows, n_covered = [], 0
    uncovered = language_sets
    for step in range(1, steps + 1):
        exploded = uncovered.select(explode("languages").alias("language"), "n")
        gains = exploded.groupBy("language").agg(F.sum("n").alias("gained"))
        best = gains.orderBy(*descending_order("gained", "language")).first()
        if best is None:
            break
        n_covered += best.gained
        rows.append((step, best.language, best.gained, n_covered))
        uncovered = language_sets.filter(
            ~arrays_overlap("languages", lit([language for _, language, _, _ in rows]))
        )
    result = create_local_df(
        responses.sparkSession,
        rows,
        "step int, language string, gained bigint, reached bigint",
    )
    return result.withColumn(
        "reach_share", col("reached") / language_sets.select(F.sum("n")).scalar()
    )


def _count_language_sets(responses: DataFrame) -> DataFrame:
    """Count rows (``n``) per distinct non-empty set of ``languages``. Each distinct string is split only once."""
    item_sets = with_item_sets(responses.groupBy("languages").count(), ["languages"])
    return item_sets.groupBy(sort_array("languages").alias("languages")).agg(
        F.sum("count").alias("n")
    )
