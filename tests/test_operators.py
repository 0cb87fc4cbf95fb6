"""Operator tests on small DataFrames. Distributed operators are run across many partitions."""

import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    last,
    percentile,
    row_number,
    when,
    zeroifnull,
)

from tallyloom.operators import aggregates, cleaning, joins, ordering, quantiles, scans
from tallyloom.operators.clipping import sigma_clip
from tallyloom.operators.least_squares import fit_additive
from tallyloom.operators.pagerank import pagerank
from tallyloom.session import session_settings
from tallyloom.sources.tables import create_local_df
from tests.support import assert_same_rows, max_partition_size, collect_rows


@pytest.fixture
def skewed(spark, as_if_large):
    """Return a skewed DataFrame: one hot key has two thirds of the rows, and the null key most of the rest."""
    rng = random.Random(3)
    keys = ["hot"] * 8 + [None] * 3
    rows = [
        (
            i,
            rng.choice([*keys, f"g{i % 40}"]),
            rng.choice([None, 1, 2, rng.randrange(99)]),
        )
        for i in range(900)
    ]
    return create_local_df(spark, rows, "id int, key string, value int")


def test_select_positions_handles_duplicate_and_dotted_column_names(spark):
    df = create_local_df(spark, [(1, 2, 3)], "a int, b int, c int").toDF(
        "x.y", "same", "same"
    )
    assert cleaning.select_positions(df, {2: "last", 0: "first"}).first().asDict() == {
        "last": 3,
        "first": 1,
    }


def test_filters_handle_nulls_and_whitespace_as_documented(spark):
    answers = create_local_df(
        spark, [("a",), ("NA",), (" NA",), (" Salary ",), ("",), (None,)], "x string"
    )
    assert_same_rows(
        cleaning.drop_missing(answers, ["x"]), [("a",), (" NA",), (" Salary ",), ("",)]
    )
    assert_same_rows(
        cleaning.drop_missing(answers, ["x"], marker=""),
        [("a",), ("NA",), (" NA",), (" Salary ",)],
    )
    assert_same_rows(
        cleaning.drop_header_rows(answers, {"x": "Salary"}),
        [("a",), ("NA",), (" NA",), ("",), (None,)],
    )


@pytest.mark.parametrize("bad", ["abc", "1,000", ""])
def test_parse_number_applies_error_mode_to_invalid_values(spark, bad):
    salaries = create_local_df(
        spark, [("2e4",), (" NA",), (None,), (bad,)], "salary string"
    )
    assert collect_rows(cleaning.parse_number(salaries, "salary", "drop")) == [
        (20000.0,)
    ]
    assert collect_rows(cleaning.parse_number(salaries, "salary", "null")) == [
        (20000.0,),
        (None,),
        (None,),
        (None,),
    ]
    assert collect_rows(
        cleaning.parse_number(salaries.filter(col("salary") != bad), "salary")
    ) == [(20000.0,), (None,)]
    with pytest.raises(PySparkException, match="unreadable salary"):
        cleaning.parse_number(salaries, "salary").collect()


def test_conditional_share_includes_nulls_in_denominator(spark):
    flags = create_local_df(
        spark, [(True,), (False,), (None,), (True,)], "flag boolean"
    )
    assert collect_rows(aggregates.conditional_share(flags, col("flag"))) == [
        (2, 4, 0.5)
    ]
    assert collect_rows(aggregates.conditional_share(flags.limit(0), col("flag"))) == []


def test_aggregate_by_set_member_includes_empty_sets_in_total(spark):
    df = create_local_df(
        spark,
        [(1, ["a", "b"]), (1, ["a"]), (1, []), (2, ["b"])],
        "wave int, held array<string>",
    )
    by_wave = aggregates.aggregate_by_set_member(
        df, "held", "item", ["wave"], n=count("*")
    )
    assert_same_rows(by_wave, [(1, "a", 2, 3), (1, "b", 1, 3), (2, "b", 1, 1)])
    assert_same_rows(
        aggregates.aggregate_by_set_member(df, "held", "item", n=count("*")),
        [("a", 2, 4), ("b", 2, 4)],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_with_key_counts_detects_and_salts_hot_key(spark, as_if_large, how):
    df = spark.range(0, 1600, 1, 8).withColumn(
        "key", expr("if(id % 2 = 0, 0, nullif(id, 1))")
    )
    lookup = spark.range(1200).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined = joins.join_lookup_with_key_counts(df, lookup, ["key"], df, how)
    assert_same_rows(joined, collect_rows(df.join(lookup, "key", how)))
    assert (
        max_partition_size(joined)
        < 800
        <= max_partition_size(df.join(lookup, "key", how))
    )


def test_number_rows_matches_global_row_number_across_partitions(skewed):
    order = [desc("value"), asc("id")]
    numbered = ordering.number_rows(skewed, order)
    assert numbered.rdd.getNumPartitions() > 1 and numbered.dtypes[0] == (
        "place",
        "bigint",
    )
    expected = skewed.select(row_number().over(Window.orderBy(*order)), "*")
    assert numbered.collect() == expected.collect()


@pytest.mark.parametrize(
    "threshold", ["1000", "3"], ids=["cut on the map side", "ranked in blocks"]
)
def test_top_k_per_group(spark, skewed, threshold):
    order = [desc("value"), asc("id")]
    ranked = skewed.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        assert_same_rows(
            ordering.top_k_per_group(skewed, ["key"], order, 200),
            collect_rows(ranked.filter("place <= 200")),
        )


def test_running_totals_match_builtin_window(skewed):
    window = Window.partitionBy("key")
    amount = zeroifnull("value")
    expected = skewed.select(
        "*", F.sum(amount).over(window.orderBy(desc("id"))), F.sum(amount).over(window)
    )
    assert_same_rows(
        scans.with_running_totals(skewed, ["key"], [desc("id")], so_far=col("value")),
        collect_rows(expected),
    )


def test_running_totals_are_unchanged_after_shuffle_output_loss(spark, skewed):
    totals = scans.with_running_totals(skewed, ["key"], ["id"], so_far=col("value"))
    expected = totals.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(totals.collect(), expected)


@pytest.mark.parametrize("givers", ["value > 50", "id between 440 and 460", "false"])
def test_with_filled_value_matches_builtin_window(skewed, givers):
    donor_value = when(expr(givers), col("id"))
    window = Window.partitionBy("key").orderBy("id")
    backward_fill = first(donor_value, True).over(
        window.rowsBetween(0, Window.unboundedFollowing)
    )
    expected = skewed.select(
        "*", coalesce(last(donor_value, True).over(window), backward_fill)
    )
    assert_same_rows(
        scans.with_filled_value(skewed, ["key"], ["id"], donor_value, "giver"),
        collect_rows(expected),
    )


def test_quantiles_match_builtin_percentile(skewed):
    probabilities = [0.0, 0.1, 0.5, 0.99, 1.0]
    ranked = quantiles.rank_values(skewed, ["key"], "value")
    actual = ranked.groupBy("key").agg(
        *[quantiles.quantile("value", p) for p in probabilities]
    )
    expected = (
        skewed.dropna(subset="value")
        .groupBy("key")
        .agg(*[percentile("value", p) for p in probabilities])
    )
    assert_same_rows(actual, collect_rows(expected))


def test_pagerank_matches_exact_solution_with_dangling_nodes_and_sharded_edges(
    spark, monkeypatch
):
    monkeypatch.setattr("tallyloom.operators.pagerank._LINKS_PER_SHARD", 2)
    weights = np.array([[0, 3, 1, 1], [2, 0, 2, 0], [1, 1, 0, 1], [0, 0, 0, 0]])
    edges = [
        ("abcd"[i], "abcd"[j], int(weight))
        for (i, j), weight in np.ndenumerate(weights)
        if weight
    ]
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    scores = np.linalg.solve(np.eye(4) - 0.85 * transition_matrix.T, np.ones(4))
    graph = create_local_df(spark, edges, "source string, target string, weight bigint")
    expected = zip(
        "abcd",
        weights.sum(axis=0).tolist(),
        weights.sum(axis=1).tolist(),
        (scores / scores.sum()).tolist(),
    )
    assert_same_rows(pagerank(graph), expected)


def test_fit_additive_matches_dense_least_squares_per_group(spark):
    rng = random.Random(5)
    pairs = [
        ("a", "x"),
        ("a", "y"),
        ("b", "x"),
        ("b", "y"),
        ("c", "y"),
        ("alone", "apart"),
    ]
    rows = [
        (group, *pair, rng.choice([1, 1000]), rng.uniform(5, 15))
        for group in (1, 2)
        for pair in pairs
    ]
    levels = [(group, level) for group in (1, 2) for level in set(sum(pairs, ()))]
    design = np.array(
        [
            [group == row[0] and level in row[1:3] for group, level in levels]
            for row in rows
        ]
    )
    sqrt_weights = np.sqrt([row[3] for row in rows])
    means = np.array([row[4] for row in rows])
    fitted = (
        design
        @ np.linalg.lstsq(
            design * sqrt_weights[:, None], means * sqrt_weights, rcond=None
        )[0]
    )
    cells = create_local_df(
        spark, rows, "group int, first string, second string, n bigint, mean double"
    )
    model = fit_additive(cells, ["first", "second"], ["group"])
    actual = model.predict(cells).select(*cells.columns, "fitted")
    assert_same_rows(
        actual, [(*row, value) for row, value in zip(rows, fitted.tolist())]
    )


def test_sigma_clip_edge_cases(spark):
    groups = {
        "all equal": [0.1] * 30,
        "exactly three deviations out": [0.3] * 9 + [70000.7],
        "nothing far": [1.0, 2.0, 3.0] * 4,
        "one after another": [1.0, 3.0] * 10 + [1e3, 1e300],
        "out of passes": [1.0, 3.0] * 10 + [65.0, 1e6, 1e9, 1e12],
        "equal once clipped": [5.0] * 20 + [-900.0],
        "too few": [1.0] * 9,
    }
    df = create_local_df(
        spark,
        [(key, v) for key, values in groups.items() for v in values],
        "name string, x double",
    )
    expected = [
        ("all equal", 30, 30, 0, 0.1),
        ("exactly three deviations out", 10, 10, 0, 7000.34),
        ("nothing far", 12, 12, 0, 2.0),
        ("one after another", 22, 20, 2, 2.0),
        ("out of passes", 24, 21, 3, 5.0),
        ("equal once clipped", 21, 20, 1, 5.0),
    ]
    assert_same_rows(sigma_clip(df, "name", "x", 3, 3, min_count=10), expected)
