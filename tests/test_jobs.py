"""Test the output files and rerun behavior of batch jobs. The malformed lines are synthetic."""

import itertools
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from tallyloom.jobs import exports, incremental, intake, refresh
from tallyloom.sources import filesystem
from tallyloom.sources.csv_files import read_survey
from tallyloom.sources.results import IncompleteResultError
from tallyloom.sources.tables import read_fields
from tests.support import (
    HEADER,
    START,
    assert_same_rows,
    csv_line,
    make_lines_df,
    make_response,
    make_responses_df,
    read_result_lines,
    stop_at_commit,
)

VALID_LINE = csv_line(country="A, B", languages="Go; C", salary="10")
MALFORMED_LINE = 'a,"b'


def test_load_quarantines_malformed_lines_and_rerun_overwrites_both_outputs(
    spark, tmp_path
):
    lines_df = make_lines_df(spark, [HEADER, VALID_LINE, MALFORMED_LINE, "", "x"])
    result = intake.load_survey_table(
        lines_df, str(tmp_path), {152: "pay", 0: "form", 3: "land"}
    )
    assert result.table.columns == ["file_name", "line_no", "pay", "form", "land"]
    assert_same_rows(
        result.table, [("a.csv", 2, "10", "NA", "A, B"), ("a.csv", 5, "", "x", "")]
    )
    assert_same_rows(result.quarantine, [("a.csv", 3, MALFORMED_LINE)])
    rerun_result = intake.load_survey_table(
        make_lines_df(spark, [VALID_LINE]), str(tmp_path)
    )
    assert (rerun_result.table.count(), rerun_result.quarantine.count()) == (1, 0)


def test_strict_validation_fails_after_writing_its_report(spark, tmp_path):
    lines_df = make_lines_df(spark, [HEADER, csv_line(width=160)])
    assert (
        intake.validate_survey_files(
            lines_df, str(tmp_path / "wide"), width=160, strict=True
        )
        .first()
        .passed
    )
    with pytest.raises(intake.ValidationError):
        intake.validate_survey_files(lines_df, str(tmp_path / "usual"), strict=True)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "usual")).select(
            "n_too_long", "first_bad_line"
        ),
        [(1, 2)],
    )


def test_every_non_header_line_is_accepted_or_quarantined(spark, tmp_path):
    lines_df = make_lines_df(
        spark, [HEADER, VALID_LINE, MALFORMED_LINE, VALID_LINE, "x"]
    )
    for _ in range(2):
        quarantine_df = intake.quarantine_bad_lines(
            lines_df, str(tmp_path / "ok"), str(tmp_path / "bad")
        )
    assert read_result_lines(tmp_path / "ok") == [VALID_LINE, VALID_LINE]
    assert_same_rows(
        quarantine_df,
        [
            ("a.csv", 3, "bad_quoting", None, MALFORMED_LINE),
            ("a.csv", 5, "too_short", 1, "x"),
        ],
    )


def test_quarantine_bad_lines_reads_each_line_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    lines_df = make_lines_df(spark, [HEADER, VALID_LINE, MALFORMED_LINE])
    intake.quarantine_bad_lines(
        lines_df.mapInArrow(count_rows, lines_df.schema),
        str(tmp_path / "ok"),
        str(tmp_path / "bad"),
    )
    assert rows_read.value == 3


def test_quarantine_bad_lines_does_not_overwrite_input(spark, tmp_path):
    lines_df = intake.archive_lines(
        make_lines_df(spark, [VALID_LINE, MALFORMED_LINE]), str(tmp_path / "lines")
    )
    with pytest.raises(ValueError, match="overlap"):
        intake.quarantine_bad_lines(
            lines_df, str(tmp_path / "ok"), str(tmp_path / "lines")
        )
    assert lines_df.count() == 2 and not (tmp_path / "ok").exists()


def test_deduplicated_lines_are_readable_as_survey_input(spark, tmp_path):
    original_df = make_lines_df(spark, [HEADER, VALID_LINE, VALID_LINE], "z.csv")
    resent_df = make_lines_df(
        spark, [VALID_LINE, VALID_LINE + " "], "a.csv", START + timedelta(days=1)
    )
    for _ in range(2):
        report_df = intake.drop_resent_lines(
            resent_df.union(original_df), str(tmp_path)
        )
    assert_same_rows(report_df, [("z.csv", 2, 3, 2), ("a.csv", 2, 1, 1)])
    assert sorted(read_result_lines(tmp_path)) == [VALID_LINE, VALID_LINE + " "]
    assert_same_rows(read_survey(spark, str(tmp_path), {3: "country"}), [("A, B",)] * 2)


def test_long_table_section_partition_is_readable_independently(
    spark, awkward_dir, tmp_path
):
    intake.answers_long_table(
        make_lines_df(spark, [VALID_LINE]),
        read_fields(spark, awkward_dir),
        str(tmp_path),
    )
    tools_df = spark.read.parquet(str(tmp_path / "section_name=tools"))
    assert_same_rows(
        tools_df,
        [("a.csv", 1, "languages", 1, "Go"), ("a.csv", 1, "languages", 2, "C")],
    )


def test_salary_totals_resume_after_interruption_and_update_partial_year(
    spark, tmp_path
):
    arrival_times = [START + timedelta(days=days) for days in (0, 400, 800, 801)]
    file_dfs = [
        make_lines_df(spark, [VALID_LINE] * 3, f"{i}.csv", arrival_time)
        for i, arrival_time in enumerate(arrival_times)
    ]
    initial_df = file_dfs[0].union(file_dfs[1]).union(file_dfs[2])
    path = str(tmp_path)
    with stop_at_commit(2), pytest.raises(InterruptedError):
        incremental.update_salary_totals(initial_df, path)
    assert_same_rows(
        incremental.read_salary_totals(spark, path), [("A, B", 3, 30.0, None)]
    )
    assert len(incremental.update_salary_totals(initial_df, path)) == 2
    assert incremental.update_salary_totals(initial_df, path) == []
    assert (
        len(incremental.update_salary_totals(initial_df.union(file_dfs[3]), path)) == 1
    )
    assert_same_rows(
        incremental.read_salary_totals(spark, path), [("A, B", 12, 120.0, 10.0)]
    )


def test_salary_totals_count_late_files_with_equal_or_older_timestamps_once(
    spark, tmp_path
):
    initial_df = make_lines_df(spark, [VALID_LINE], "a.csv")
    path = str(tmp_path)
    late_df = make_lines_df(spark, [VALID_LINE], "b.csv").union(
        make_lines_df(spark, [VALID_LINE], "c.csv", START - timedelta(seconds=5))
    )
    incremental.update_salary_totals(initial_df, path)
    (batch,) = incremental.update_salary_totals(initial_df.union(late_df), path)
    incremental.merge_salary_totals(initial_df.union(late_df), batch, path)
    assert_same_rows(
        incremental.read_salary_totals(spark, path), [("A, B", 3, 30.0, None)]
    )


def test_single_row_upsert_writes_one_row(spark, tmp_path):
    initial_rows = [make_response(i, respondent_id=i) for i in range(50)]
    path = str(tmp_path)
    incremental.upsert_responses(make_responses_df(spark, initial_rows), path)
    existing_files = set(tmp_path.rglob("part-*"))
    incremental.upsert_responses(
        make_responses_df(spark, [make_response(99, respondent_id=0)]), path
    )
    assert (
        spark.read.parquet(
            *map(str, set(tmp_path.rglob("part-*")) - existing_files)
        ).count()
        == 1
    )
    assert_same_rows(
        incremental.read_current_responses(spark, path),
        [make_response(99, respondent_id=0), *initial_rows[1:]],
    )


def test_failed_refresh_is_incomplete_and_rerun_overwrites_it(spark, tmp_path):
    lines_df = make_lines_df(spark, [VALID_LINE, MALFORMED_LINE])
    path = str(tmp_path)
    responses_df = make_responses_df(
        spark, [make_response(i, languages="Go", salary="5") for i in range(1, 11)]
    )
    totals_df = refresh.survey_refresh(lines_df, responses_df, path)
    assert_same_rows(
        totals_df.drop("job"), [(1, 1), (10, 10), (10, 10), (10, 8), (1, 10)]
    )
    with pytest.raises(PySparkException):
        refresh.survey_refresh(lines_df, responses_df.drop("years_coding"), path)
    with pytest.raises(IncompleteResultError):
        refresh.read_control_totals(spark, path)
    assert_same_rows(
        refresh.survey_refresh(lines_df.limit(0), responses_df.limit(0), path).drop(
            "job"
        ),
        [(0, 0)] * 5,
    )


def test_upserts_are_order_independent(spark, tmp_path):
    latest_row = make_response(5, respondent_id=1)
    other_rows = [
        make_response(2),
        make_response(3),
        make_response(4, respondent_id=1, wave=2025),
    ]
    batches = [
        [
            make_response(9, respondent_id=1, received_at=START, salary="1"),
            other_rows[0],
        ],
        [latest_row, other_rows[0], other_rows[1]],
        [
            make_response(1, respondent_id=1, received_at=latest_row[4], salary="2"),
            other_rows[2],
        ],
    ]
    for i, permutation in enumerate(itertools.permutations(batches)):
        path = str(tmp_path / str(i))
        for batch in [*permutation, permutation[0]]:
            incremental.upsert_responses(make_responses_df(spark, batch), path)
        assert_same_rows(
            incremental.read_current_responses(spark, path), [latest_row, *other_rows]
        )


def test_interrupted_upsert_leaves_table_readable(spark, tmp_path):
    old_row, new_row = (make_response(i, respondent_id=1) for i in (1, 2))
    path = str(tmp_path)
    incremental.upsert_responses(make_responses_df(spark, [old_row]), path)
    with stop_at_commit(1), pytest.raises(InterruptedError):
        incremental.upsert_responses(make_responses_df(spark, [new_row]), path)
    assert len(filesystem.list_names(spark, f"{path}/data")) == 2
    assert_same_rows(incremental.read_current_responses(spark, path), [old_row])
    incremental.upsert_responses(make_responses_df(spark, [new_row]), path)
    assert_same_rows(incremental.read_current_responses(spark, path), [new_row])


def test_clean_responses_partitions_by_wave_and_rejects_invalid_salary_in_strict_mode(
    spark, tmp_path
):
    valid_rows = [
        make_response(1, salary=" 5 "),
        make_response(2, wave=2025, salary=" NA"),
    ]
    exports.clean_responses(
        make_responses_df(spark, valid_rows), str(tmp_path / "a"), strict=True
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "a" / "wave=2025")).select("salary_status"),
        [("missing",)],
    )
    invalid_df = make_responses_df(spark, [*valid_rows, make_response(3, salary="45k")])
    with pytest.raises(PySparkException, match="unreadable salary: '45k'"):
        exports.clean_responses(invalid_df, str(tmp_path / "b"), strict=True)
    assert exports.clean_responses(invalid_df, str(tmp_path / "b")).count() == 3


def test_cohort_extract_applies_custom_parameters(spark, tmp_path):
    rows = [
        make_response(1, professional="Student", country="NA", major="Art", salary=""),
        make_response(2, professional="Student", country=" x ", salary="1"),
        make_response(3, professional="Student", country="?", salary="1"),
    ]
    for _ in range(2):
        extract_df = exports.cohort_extract(
            make_responses_df(spark, rows), str(tmp_path), "Student", "?", ["Art"]
        )
    assert_same_rows(
        extract_df, [(1, "NA", "Art", "", True), (2, " x ", "?", "1", False)]
    )


def test_export_salary_ranking_writes_sorted_lines(spark, tmp_path):
    salaries = ["5e4", "1e7", "50000", "NA", "-0", "0", "0.00025", "-2500", "2e23"]
    rows = [make_response(i, salary=salary) for i, salary in enumerate(salaries)]
    exports.export_salary_ranking(
        make_responses_df(spark, rows * 2), str(tmp_path), files=3
    )
    expected = [
        "8\t2.0E23",
        "1\t1.0E7",
        "0\t50000.0",
        "2\t50000.0",
        "6\t2.5E-4",
        "4\t-0.0",
        "5\t0.0",
        "7\t-2500.0",
    ]
    assert read_result_lines(tmp_path) == expected
    assert len(list(tmp_path.glob("part-*"))) == 3
