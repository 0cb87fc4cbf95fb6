"""Test shuffle volume and edge cases of hot-deck salary imputation. The responses are synthetic."""

import pytest
from pyspark.sql.functions import expr

from tallyloom.models.hot_deck import hot_deck_salaries
from tallyloom.operators.scans import with_filled_value
from tallyloom.session import session_settings
from tallyloom.workspace import materialize
from tests.support import (
    assert_same_rows,
    max_partition_size,
    make_response,
    make_responses_df,
    collect_rows,
    collect_task_metrics,
)

NUM_ROWS = 30_000


@pytest.fixture
def one_upload(spark):
    """Return responses that share an imputation group and timestamp. Only two, with distant IDs, have a salary."""
    return spark.range(NUM_ROWS).selectExpr(
        "id as response_id",
        "2024 as wave",
        "timestamp '2024-02-01' as received_at",
        "'A' as country",
        "'x' as education",
        "if(id in (9000, 21000), string(id), 'NA') as salary",
    )


def test_hot_deck_shuffles_once_for_deduplication_and_once_for_donor_matching(
    spark, one_upload
):
    materialized_df = materialize(one_upload)
    metrics = collect_task_metrics(
        spark, lambda: collect_rows(hot_deck_salaries(materialized_df))
    )
    assert 2 * NUM_ROWS <= metrics["shuffled"] <= metrics["fetched"] < 2.1 * NUM_ROWS


def test_hot_deck_splits_skewed_group_across_partitions(spark, as_if_large, one_upload):
    donor_pairs = [
        (response_id, 9000 if response_id < 21_000 else 21_000)
        for response_id in range(NUM_ROWS)
    ]
    expected = [
        (n, float(donor_id), *(("own", None) if n == donor_id else ("donor", donor_id)))
        for n, donor_id in donor_pairs
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        imputed_df = hot_deck_salaries(one_upload)
        assert_same_rows(imputed_df, expected)
        assert max_partition_size(imputed_df.filter("origin = 'donor'")) < NUM_ROWS / 4


def test_hot_deck_handles_nulls_duplicates_and_reused_ids(spark, as_if_large):
    group_values = {"country": "A", "education": "x"}
    rows = [
        *[
            make_response(1, **group_values),
            make_response(2, salary="20", **group_values),
        ]
        * 2,
        make_response(3, salary="30", received_at=None, **group_values),
        *[
            make_response(4, country=country, education="x", salary="40")
            for country in ("B", "C")
        ],
        make_response(5, wave=None, **group_values),
        make_response(6, wave=None, salary="60", **group_values),
        make_response(7, education="x", salary="70"),
        make_response(8, education="x"),
        make_response(9, country="", education="", salary=""),
        make_response(10, country=" ", education="\t", salary="-1"),
    ]
    observed_rows = [
        (2, 20.0),
        (3, 30.0),
        (4, 40.0),
        (4, 40.0),
        (6, 60.0),
        (7, 70.0),
        (10, -1.0),
    ]
    recipient_rows = [
        (1, 30.0, "donor", 3),
        (5, 60.0, "donor", 6),
        (8, None, "none", None),
        (9, -1.0, "donor", 10),
    ]
    assert_same_rows(
        hot_deck_salaries(make_responses_df(spark, rows)),
        [(*row, "own", None) for row in observed_rows] + recipient_rows,
    )
    assert hot_deck_salaries(make_responses_df(spark, [])).isEmpty()


@pytest.mark.parametrize("by", [["key"], []], ids=["a null key", "no key"])
def test_values_are_forward_filled_across_range_boundaries_with_nulls(
    spark, as_if_large, by
):
    input_df = spark.range(4000).selectExpr(
        "id", "string(null) as key", "if(id < 2000, null, id div 700) as time"
    )
    filled_df = with_filled_value(
        input_df, by, ["time", "id"], expr("if(id % 900 = 0, id, null)"), "giver"
    )
    assert_same_rows(
        filled_df.select("id", "giver"),
        [(row_id, row_id - row_id % 900) for row_id in range(4000)],
    )
