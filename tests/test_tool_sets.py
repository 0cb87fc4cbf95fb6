"""Tests for how frequent itemset mining over tools is partitioned across tasks."""

from unittest import mock

from pyspark.ml.fpm import FPGrowth

from tallyloom.analyses import combinations
from tests.support import (
    assert_same_rows,
    max_partition_size,
    make_response,
    make_responses_df,
)


def test_basket_count_per_partition_is_bounded(spark, monkeypatch):
    row_count = 40 * spark.sparkContext.defaultParallelism
    rows = [
        make_response(i, languages=f"Go; Own {i}", ides="Go") for i in range(row_count)
    ]
    responses_df = make_responses_df(
        spark, [*rows, make_response(row_count, languages="Rare")]
    ).coalesce(1)
    monkeypatch.setattr(combinations, "_TASK_MENTIONS", 40, raising=False)
    with mock.patch.object(
        FPGrowth, "fit", autospec=True, side_effect=FPGrowth.fit
    ) as fit_spy:
        result_df = combinations.frequent_tool_sets(responses_df)
    assert max_partition_size(fit_spy.call_args.args[1]) <= 21
    expected_itemsets = [("ide:Go", 1), ("lang:Go", 1), ("ide:Go;lang:Go", 2)]
    assert_same_rows(
        result_df,
        [
            (*itemset, row_count, row_count / (row_count + 1))
            for itemset in expected_itemsets
        ],
    )
