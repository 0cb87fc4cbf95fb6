"""Test the steps that let multiple imputation process each response once rather than once per imputation."""

from pyspark.sql.functions import col, lit

from tallyloom.models import imputation
from tallyloom.operators.least_squares import AdditiveModel
from tallyloom.operators.scans import number_rows_by_group, with_range_buckets
from tallyloom.sources.tables import create_local_df
from tallyloom.workspace import materialize
from tests.support import assert_same_rows, max_partition_size


def test_number_rows_by_group_splits_skewed_group_across_partitions(spark, as_if_large):
    rows = [
        ("a", None),
        *[("a", 7 * n) for n in range(-300, 300)],
        ("b", 5),
        ("b", 2**62),
        ("b", 2**62 + 1),
    ]
    bucketed_df = with_range_buckets(
        create_local_df(spark, rows[::-1], "team string, id bigint"), "id", "id_range"
    )
    numbered_df, groups_df = number_rows_by_group(
        materialize(bucketed_df), ["team"], "id", "id_range"
    )
    assert_same_rows(
        numbered_df.drop("id_range"),
        [(*row, row_number) for row_number, row in enumerate(rows, start=1)],
    )
    assert_same_rows(groups_df, [("a", 601, 0), ("b", 3, 601)])
    assert max_partition_size(numbered_df.filter("place > 0")) < len(rows) / 2


def test_each_model_predicts_with_its_own_effects(spark):
    rows = [(1, "x=a", 1.0, 1), (2, "x=a", 2.0, 1), (2, "x=b", 5.0, 1)]
    effects_df = create_local_df(
        spark, rows, "model int, term string, effect double, support bigint"
    )
    levels_df = create_local_df(
        spark, [("a", [1, 2]), ("b", [1, 2]), ("c", [2])], "x string, models array<int>"
    )
    predictions_df = (
        AdditiveModel(10.0, effects_df, ["x"], ["model"])
        .predict_each(levels_df, col("models"), 2)
        .drop("models")
    )
    assert_same_rows(
        predictions_df,
        [
            ("a", 1, 11.0),
            ("a", 2, 12.0),
            ("b", 1, 10.0),
            ("b", 2, 15.0),
            ("c", 2, 10.0),
        ],
    )


def test_only_responses_with_missing_values_are_replicated_per_imputation(spark):
    base_schema = "response_id bigint, id_range int, standing string, professional string, education string"
    rows = [
        (1, 0, "0", "Pro", "School", "3"),
        (2, 0, "0", "Pro", None, None),
        (3, 0, "9", "Pro", "School", None),
    ]
    responses_df = create_local_df(spark, rows, f"{base_schema}, experience string")
    imputed_df = imputation._impute_background(
        responses_df, responses_df, lit([1, 2]), seed=0
    )
    replicated_rows = [
        (response_id, i, "School", years)
        for response_id, years in [(2, "3"), (3, "NA")]
        for i in (1, 2)
    ]
    actual_df = imputed_df.select(
        "response_id", "imputation", "education", "experience"
    )
    assert_same_rows(actual_df, [(1, None, "School", "3"), *replicated_rows])
