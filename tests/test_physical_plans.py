"""Tests for the physical plan properties that the jobs rely on at scale."""

import gzip
import os
import re
from unittest import mock

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from tallyloom.analyses import headline
from tallyloom.jobs import report
from tallyloom.jobs.incremental import (
    DELIVERY_KEY,
    filter_lines_by_delivery,
    read_salary_totals,
    update_salary_totals_from,
)
from tallyloom.layout import positions_of
from tallyloom.models import salary
from tallyloom.operators.aggregates import aggregate_by_set_member
from tallyloom.operators.joins import BROADCAST_SETTING, join_lookup, join_skewed
from tallyloom.operators.responses import latest_responses
from tallyloom.operators.scans import with_running_totals
from tallyloom.plans import basics, languages, respondents, salaries
from tallyloom.session import session_settings
from tallyloom.sources.csv_files import read_survey
from tallyloom.sources.tables import read_responses, read_table, ensure_parallelism
from tallyloom.workspace import materialize
from tests.support import (
    assert_same_rows,
    write_csv_folder,
    csv_line,
    physical_plan,
    collect_rows,
)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (basics.group_mean, {"country", "salary"}),
        (basics.count_values, {"languages"}),
        (salaries.cs_salary_gap, {"professional", "country", "major", "salary"}),
        (
            languages.panel_language_changes,
            {"response_id", "respondent_id", "wave", "received_at", "languages"},
        ),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, query, columns):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", physical_plan(query(spark, small_dir))
    )
    assert set(re.findall(r"(\w+)#", scanned_columns)) == columns


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        cohort_plan = physical_plan(
            respondents.cs_background_by_country(spark, small_dir)
        )
        lines = read_table(spark, small_dir, "survey_lines")
        delivery_plan = physical_plan(
            filter_lines_by_delivery(
                lines, materialize(lines.select(*DELIVERY_KEY).limit(1))
            )
        )
        assert "EqualTo(professional,Professional developer)" in cohort_plan
        assert (
            "GreaterThanOrEqual(landed_at" in delivery_plan
            and "EqualTo(file_name" in delivery_plan
        )


def test_headline_analysis_uses_one_map_side_codegen_stage_and_one_shuffle(
    spark, tmp_path
):
    survey = read_survey(
        spark, write_csv_folder(tmp_path, {"a.csv": [csv_line()]}), positions_of("ides")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = physical_plan(headline.top_ides(survey))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert (
        "TakeOrderedAndProject" in after_shuffle and "partial_count" in before_shuffle
    )
    assert all("*(1)" in node for node in before_shuffle.strip().splitlines()[1:-1])
    assert plan.count("{96}") == 1


def test_salary_parsing_is_not_duplicated_in_filter(spark, small_dir):
    nodes = physical_plan(basics.group_mean(spark, small_dir)).splitlines()
    assert ["Generate" in node for node in nodes if "RLIKE" in node] == [True]


def test_hot_keys_are_reduced_before_shuffle(spark, small_dir):
    latest_plan = physical_plan(latest_responses(read_responses(spark, small_dir)))
    assert "partial_max" in latest_plan and "Window" not in latest_plan
    assert re.search(
        r"WindowGroupLimit .* Partial",
        physical_plan(respondents.stratified_sample(spark, small_dir)),
    )


def test_running_totals_split_hot_key_across_partitions(spark, as_if_large):
    totals = with_running_totals(
        spark.range(8000).withColumn("key", lit("hot")), ["key"], ["id"], n=lit(1)
    )
    partition_sizes = (
        totals.groupBy(spark_partition_id()).agg(count("n").alias("rows")).collect()
    )
    assert max(row.rows for row in partition_sizes) < 4000


def test_lookup_is_broadcast_below_threshold_and_salted_above(spark):
    df = spark.range(12_000, numPartitions=60).selectExpr(
        "id", "if(id % 3 > 0, 0, nullif(id, 3)) as key"
    )
    lookup = materialize(df.filter("key < 9000").groupBy("key").count())
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert "Exchange hashpartitioning" not in physical_plan(
            join_lookup(df, lookup, ["key"], "count")
        )
        with session_settings(
            spark, {BROADCAST_SETTING: "1000", "spark.sql.shuffle.partitions": "40"}
        ):
            salted = join_lookup(df, lookup, ["key"], "count", "left")
            assert "SortMergeJoin" in physical_plan(salted)
            assert_same_rows(salted, collect_rows(df.join(lookup, "key", "left")))
            assert (
                max(
                    size
                    for _, size in salted.groupBy(spark_partition_id())
                    .count()
                    .collect()
                )
                < 2000
            )


def test_join_skewed_salts_many_to_many_join_with_one_skewed_key_column(
    spark, as_if_large
):
    left_df = spark.range(6000, numPartitions=16).selectExpr(
        "id", "if(id % 3 > 0, 0, id) as key", "0 as part"
    )
    right_df = spark.range(12_000).selectExpr(
        "id div 4 as key", "id % 2 as part", "id as partner"
    )
    joined = join_skewed(
        left_df, right_df, ["key", "part"], materialize(left_df.groupBy("key").count())
    )
    assert_same_rows(joined, collect_rows(left_df.join(right_df, ["key", "part"])))
    assert (
        max(size for _, size in joined.groupBy(spark_partition_id()).count().collect())
        < 6000
    )


def test_salary_totals_skip_already_loaded_csv_files(spark, tmp_path):
    source = write_csv_folder(tmp_path / "in", {})
    totals_path = str(tmp_path / "totals")

    def update_totals() -> None:
        for path in (tmp_path / "in").iterdir():
            os.utime(path, (1e9, 1e9))
        update_salary_totals_from(spark, source, totals_path)

    (tmp_path / "in" / "old.csv.gz").write_bytes(
        gzip.compress(csv_line(country="X", salary="1").encode())
    )
    update_totals()
    # Deliberately corrupt the already loaded archive so that any job that reopens it fails.
    write_csv_folder(
        tmp_path / "in",
        {"old.csv.gz": ["not gzip"], "new ü+.csv": [csv_line(country="X", salary="2")]},
    )
    update_totals()
    assert_same_rows(read_salary_totals(spark, totals_path), [("X", 2, 3.0, None)])


@pytest.mark.parametrize("query", [basics.select_positions, basics.drop_header_rows])
def test_unselected_fields_are_not_parsed(spark, small_dir, query):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = physical_plan(query(spark, small_dir))
    assert "{80}" in plan and "lambdafunction" not in plan


def test_group_totals_are_broadcast_below_threshold_and_salted_above(spark):
    df = spark.range(100).selectExpr("id % 2 as wave", "array(string(id)) as held")
    for threshold, expected in [("1000000", "BroadcastHashJoin"), ("-1", "_salt")]:
        with session_settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                BROADCAST_SETTING: threshold,
            },
        ):
            assert expected in physical_plan(
                aggregate_by_set_member(df, "held", "item", ["wave"], n=count("*"))
            )


def test_salary_baseline_salts_hot_country_key(spark, as_if_large):
    columns = (
        "'A' home",
        "if(id < 6, 'train', 'test') split",
        "1d label",
        "3d predicted_salary",
    )
    assert "_salt" in physical_plan(
        salary._evaluate(materialize(spark.range(9).selectExpr(*columns)))
    )


@pytest.mark.parametrize("name", report.ANALYSES)
def test_headline_result_is_checkpointed_once(spark, tmp_path, name):
    survey = read_survey(spark, write_csv_folder(tmp_path, {"a.csv": [csv_line()]}))
    with mock.patch.object(
        type(survey), "checkpoint", autospec=True, side_effect=lambda df: df
    ) as mock_checkpoint:
        report.ANALYSES[name].compute(survey, report.ReportOptions())
    assert mock_checkpoint.call_count == 1


def test_ensure_parallelism_is_noop_with_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df) is df
