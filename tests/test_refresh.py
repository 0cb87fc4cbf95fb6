"""Tests that a refresh shares work across jobs and matches their standalone output. The responses are synthetic."""

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tallyloom.cli import build_parser
from tallyloom.jobs import refresh
from tallyloom.jobs.disclosure import public_use_file
from tallyloom.jobs.exports import clean_responses
from tallyloom.models.salary import train_salary_model
from tallyloom.operators.joins import BROADCAST_SETTING
from tallyloom.session import session_settings
from tallyloom.sources.tables import write_table
from tests.support import (
    assert_same_rows,
    csv_line,
    make_lines_df,
    physical_plan,
    make_response,
    make_responses_df,
    collect_rows,
    collect_task_metrics,
)

BASE_RESPONSES = [
    make_response(response_id, country="A", languages="Go", salary="5")
    for response_id in range(12)
]
EDGE_CASE_RESPONSES = [
    *[BASE_RESPONSES[1]] * 3,
    # Duplicate response IDs that differ in a column only some of the jobs read.
    make_response(2, country="A", languages="C", salary="5"),
    make_response(3, country="A", languages="Go", wanted_languages="C", salary="5"),
    *[(None, *BASE_RESPONSES[4][1:])] * 2,
    make_response(20, wave=None),
    make_response(21, country="", languages="", salary=""),
]


@contextmanager
def stored_plans(frame):
    """Capture the physical plan of every DataFrame written or checkpointed inside the block."""
    plans, original_checkpoint = [], frame.checkpoint

    def record_plan(df):
        plans.append(physical_plan(df))
        return df

    write_spy = property(lambda df: DataFrameWriter(record_plan(df)))
    with mock.patch.multiple(
        frame,
        write=write_spy,
        checkpoint=lambda df: original_checkpoint(record_plan(df)),
    ):
        yield plans


@pytest.mark.parametrize(
    ("limit", "scans"),
    [(10**6, 6), (-1, 5)],
    ids=["few repeats", "too many to broadcast"],
)
def test_refresh_scans_for_duplicate_responses_once(spark, tmp_path, limit, scans):
    responses = write_table(
        make_responses_df(spark, BASE_RESPONSES + EDGE_CASE_RESPONSES).coalesce(1),
        str(tmp_path / "online_form"),
    )
    settings = {
        BROADCAST_SETTING: str(limit),
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings), stored_plans(type(responses)) as plans:
        refresh.write_outputs(
            make_lines_df(spark, [csv_line()]), responses, str(tmp_path / "refresh")
        )
    assert "".join(plans).count("online_form") == scans

    standalone_outputs = {
        "clean_responses": clean_responses(responses, str(tmp_path / "clean")),
        "public_use_file": public_use_file(responses, str(tmp_path / "public")),
        "salary_prediction": train_salary_model(
            responses, str(tmp_path / "model")
        ).scores,
    }
    assert [df.count() for df in standalone_outputs.values()] == [16, 15, 17]
    for job, expected in standalone_outputs.items():
        actual = spark.read.parquet(str(tmp_path / "refresh" / job))
        assert_same_rows(actual.select(*expected.columns), collect_rows(expected))


def test_salary_model_reads_materialized_rows_only_to_train_score_and_evaluate(
    spark, tmp_path
):
    num_rows = 1000
    responses = make_responses_df(
        spark,
        [make_response(i, salary="5" if i % 2 else "NA") for i in range(num_rows)],
    )
    metrics = collect_task_metrics(
        spark, lambda: train_salary_model(responses.coalesce(1), str(tmp_path))
    )
    # One full scan each for training and scoring, plus the labelled half for the quality report.
    assert 2.5 * num_rows <= metrics["read"] < 3 * num_rows


def test_public_use_file_has_at_most_one_anti_join_per_plan(spark, tmp_path):
    responses = make_responses_df(spark, BASE_RESPONSES + EDGE_CASE_RESPONSES)
    with stored_plans(type(responses)) as plans:
        public_df = public_use_file(responses, str(tmp_path))
    assert max(plan.count("LeftAnti") for plan in plans) == 1
    assert_same_rows(public_df, [(2024, "A", "NA", "NA", 0)] * 13 + [(None,) * 5] * 2)


@pytest.mark.parametrize(
    "job", ["clean_responses", "public_use_file", "train_salary_model"]
)
def test_deliveries_parameter_is_not_a_cli_option(job):
    _, unknown_args = build_parser().parse_known_args(
        [job, "in", "out", "--deliveries"]
    )
    assert unknown_args == ["--deliveries"]
