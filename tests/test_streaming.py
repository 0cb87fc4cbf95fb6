"""Tests for streaming jobs across interruptions, restarts and resubmissions."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col

from tallyloom.jobs.intake import split_outcomes
from tallyloom.plans import statements, streams
from tallyloom.session import session_settings
from tallyloom.sources.snapshots import SnapshotTable
from tallyloom.sources.tables import read_responses
from tallyloom.streaming import dashboards, loading
from tallyloom.streaming.inbox import read_inbox
from tests import awkward
from tests.support import (
    START,
    assert_matches_sql,
    assert_same_rows,
    write_csv_folder,
    csv_line,
    make_response,
    stop_at_commit,
)


class StreamHarness:
    """Test harness that runs a streaming job with its own inbox, output and checkpoint directories."""

    def __init__(self, spark, folder: Path, job, table: str = "survey_responses"):
        self.spark = spark
        self.job = job
        self.table = table
        self.inbox = folder / "inbox"
        self.output = str(folder / "out")
        self.checkpoint = str(folder / "checkpoint")
        self.inbox.mkdir()

    def land(self, rows: list[tuple]) -> Path:
        path = self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
        awkward.write_parquet_file(path, self.table, rows)
        return path

    def catch_up(self, transform=lambda df: df) -> None:
        stream_df = read_inbox(
            self.spark, str(self.inbox), self.table, files_per_batch=1
        )
        self.job(transform(stream_df), self.output, self.checkpoint).awaitTermination()

    def published(self):
        return SnapshotTable(self.spark, self.output).read()


@pytest.mark.parametrize(
    "job",
    [
        dashboards.cs_background_ratio,
        dashboards.top_answers,
        dashboards.salary_by_country,
        dashboards.revised_salary_by_education,
        dashboards.daily_fieldwork,
    ],
)
def test_processes_exactly_once_despite_failures_before_and_after_commit(
    spark, awkward_dir, tmp_path, job
):
    stream = StreamHarness(spark, tmp_path, job)
    rows = awkward.tables()["survey_responses"]
    stream.land(rows[:700])
    stream.land(rows[700:1400])
    with stop_at_commit(2), pytest.raises(StreamingQueryException):
        stream.catch_up()
    with stop_at_commit(1, after=True), pytest.raises(StreamingQueryException):
        stream.catch_up()
    stream.land(rows[1400:])
    stream.catch_up()
    assert_matches_sql(
        stream.published(),
        statements.build_statement(f"stream_{job.__name__}"),
        awkward_dir,
    )


def test_group_is_removed_when_it_drops_below_ten_respondents(spark, tmp_path):
    def make_row(
        response_id: int,
        respondent_id: int,
        country: str = "United States",
        salary: str = "0.1",
    ):
        return make_response(
            response_id, respondent_id=respondent_id, country=country, salary=salary
        )

    stream = StreamHarness(spark, tmp_path, dashboards.revised_salary_by_education)
    base_rows = [
        make_row(10 + respondent_id, respondent_id) for respondent_id in range(9)
    ]
    steps = [
        ([*base_rows, make_row(19, 9, salary="1e300")], [(2024, "NA", 10, 1e299)]),
        ([make_row(30, 9, country="Elsewhere")], []),
        ([make_row(25, 9)], []),
        ([make_row(31, 9)], [(2024, "NA", 10, 0.1)]),
    ]
    for batch_rows, expected in steps:
        stream.land(batch_rows)
        stream.catch_up()
        assert_same_rows(stream.published(), expected)


def test_single_resubmission_does_not_rewrite_entire_wave(spark, tmp_path):
    def make_row(response_id: int, respondent_id: int | None, salary: str):
        return make_response(
            response_id,
            respondent_id=respondent_id,
            country="United States",
            salary=salary,
        )

    stream = StreamHarness(spark, tmp_path, dashboards.revised_salary_by_education)
    stream.land([make_row(i, i + 1 if i % 2 else None, "10") for i in range(100)])
    stream.catch_up()
    existing_files = set(Path(stream.output).rglob("part-*"))
    stream.land([make_row(100, 2, "110")])
    stream.catch_up()
    written_df = spark.read.parquet(
        *map(str, set(Path(stream.output).rglob("part-*")) - existing_files)
    )
    # Expect four rows: the new response, the totals for two powers of two, and the published mean.
    assert written_df.count() == 4
    assert_same_rows(stream.published(), [(2024, "NA", 100, 11.0)])


def test_late_arriving_lines_load_exactly_once_across_restarts(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, loading.load_survey, "survey_lines")
    # The unclosed quote is synthetic test data.
    stream.land(
        [("a.csv", 1, START, csv_line(country="A")), ("a.csv", 2, START, '"open')]
    )
    stream.catch_up()
    os.utime(
        stream.land(
            [("b.csv", line_no, START, csv_line(country="B")) for line_no in (1, 2)]
        ),
        (1e9, 1e9),
    )
    with pytest.raises(StreamingQueryException):
        stream.catch_up(lambda df: df.filter(assert_true(col("line_no") < 2).isNull()))
    for _ in range(2):
        stream.catch_up()
    load_result = loading.read_loaded_survey(spark, stream.output)
    assert_same_rows(
        load_result.table.select("line_no", "country"), [(1, "A"), (1, "B"), (2, "B")]
    )
    assert_same_rows(load_result.quarantine, [("a.csv", 2, '"open')])


def test_raw_csv_files_load_exactly_once_and_preserve_line_numbers(spark, tmp_path):
    # Synthetic data: every tenth line has an unclosed quote.
    files = {
        name: [f"{name}{n}" if n % 10 else '"' for n in range(1, 300)]
        for name in ("a b.csv", "c.csv", "d.csv")
    }
    paths = (
        write_csv_folder(tmp_path / "inbox", files),
        str(tmp_path / "out"),
        str(tmp_path / "checkpoint"),
    )

    def run_stream() -> None:
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
            loading.load_csv_files(
                spark, *paths, {0: "form"}, files_per_batch=2
            ).awaitTermination()

    with stop_at_commit(1, after=True), pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    load_result = split_outcomes(SnapshotTable(spark, paths[1]).read())
    expected = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    assert_same_rows(
        load_result.table.drop("batch"), [row for row in expected if row[1] % 10]
    )
    assert_same_rows(
        load_result.quarantine, [row for row in expected if not row[1] % 10]
    )


def test_multi_file_table_is_streamed_in_place(spark, awkward_dir, tmp_path):
    read_responses(spark, awkward_dir).repartition(7).write.parquet(
        str(tmp_path / "survey_responses.parquet")
    )
    result_df = streams.stream_cs_background_ratio(spark, str(tmp_path))
    assert_matches_sql(
        result_df, statements.build_statement("stream_cs_background_ratio"), awkward_dir
    )
