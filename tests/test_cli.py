"""Test CLI arguments, outputs and exit codes."""

import subprocess
import sys
from pathlib import Path

import pytest

from tallyloom.cli import main
from tallyloom.commands import BATCH_JOBS, STREAMING_JOBS
from tests import awkward
from tests.support import (
    HEADER,
    assert_same_rows,
    write_csv_folder,
    csv_line,
    make_response,
    read_result_lines,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def source(tmp_path: Path) -> str:
    return write_csv_folder(
        tmp_path / "in",
        {"a.csv": [HEADER, csv_line(country="X", ides="b; a; b", salary="1e7"), ""]},
    )


def test_job_runs_in_subprocess(source, tmp_path):
    args = ["salary_by_country", source, str(tmp_path / "out"), "--min-count", "1"]
    command = [sys.executable, "-m", "tallyloom", *args]
    assert (
        subprocess.run(command, cwd=Path(__file__).parents[1], timeout=300).returncode
        == 0
    )
    assert read_result_lines(tmp_path / "out") == ["X\t1.0E7"]


def test_failures_return_exit_code_one(source, tmp_path):
    output_path = str(tmp_path / "out")
    assert main(["top_ides", source, output_path, "--strict"]) == 1
    assert main(["top_ides", str(tmp_path / "nowhere"), output_path]) == 1
    assert main(["top_ides", source]) == 1
    assert main(["survey_report", source, output_path, "--analyses", "unheard_of"]) == 1
    assert main(["drop_resent_lines", source, source]) == 1
    assert not Path(output_path).exists()


def test_report_runs_selected_analyses(source, tmp_path):
    options = ["--analyses", "top_ides", "salary_by_country_all", "--top-ides", "1"]
    assert main(["survey_report", source, str(tmp_path / "out"), *options]) == 0
    assert read_result_lines(tmp_path / "out") == ["X\t1.0E7", "b\t2"]


def test_ingestion_jobs_read_csv_directory(spark, source, tmp_path):
    assert (
        main(
            [
                "load_survey_table",
                source,
                str(tmp_path / "out"),
                "--names",
                "3=land",
                "152=pay",
            ]
        )
        == 0
    )
    loaded_df = spark.read.parquet(str(tmp_path / "out" / "outcome=loaded"))
    assert_same_rows(
        loaded_df.select("file_name", "line_no", "land", "pay"),
        [("a.csv", 2, "X", "1e7")],
    )
    assert (
        main(["validate_survey_files", source, str(tmp_path / "report"), "--strict"])
        == 1
    )


def test_analysis_result_is_written_as_parquet(spark, tmp_path):
    input_path = tmp_path / "responses.parquet"
    awkward.write_parquet_file(
        input_path, "survey_responses", [make_response(1, country="X", salary="70")]
    )
    options = ["--width", "50", "--bands", "2", "--min-count", "1"]
    assert (
        main(["salary_histogram", str(input_path), str(tmp_path / "out"), *options])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), [("X", 0, 0, 0.0), ("X", 50, 1, 1.0)]
    )


def test_streaming_job_processes_available_data_and_stops(spark, tmp_path):
    input_dir, output_dir, checkpoint_dir = (
        tmp_path / name for name in ("inbox", "out", "checkpoint")
    )
    input_dir.mkdir()
    awkward.write_parquet_file(
        input_dir / "1.parquet",
        "survey_responses",
        [make_response(1, professional="Student", major="Art")],
    )
    options = ["--cohort", "Student", "--majors", "Art", "Music"]
    assert (
        main(
            [
                "stream_cs_background_ratio",
                str(input_dir),
                str(output_dir),
                str(checkpoint_dir),
                *options,
            ]
        )
        == 0
    )
    assert main(["read_snapshot", str(output_dir), str(tmp_path / "current")]) == 0
    assert_same_rows(spark.read.parquet(str(tmp_path / "current")), [(2024, 1, 1, 1.0)])


def test_every_job_prints_help(capsys):
    assert main(["--help"]) == 0
    for name in BATCH_JOBS | STREAMING_JOBS:
        assert main([name, "--help"]) == 0
        assert f"tallyloom {name}" in capsys.readouterr().out
