"""End-to-end tests for the headline analyses, from CSV input to result files. The malformed lines are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyloom.jobs.report import ANALYSES, ReportOptions, run_analysis, run_report
from tallyloom.layout import COMPUTING_MAJORS, FIELD_NAMES
from tallyloom.sources.results import IncompleteResultError, read_results
from tests.support import (
    HEADER,
    write_csv_folder,
    csv_line,
    read_result_lines,
    stop_at_commit,
)

PD = "Professional developer"
M1, M2, M3, M4 = COMPUTING_MAJORS

# Each tuple is a row count followed by the values of the eight named fields.
RESPONDENTS = [
    (
        6,
        PD,
        "United States",
        "Bachelor",
        M1,
        "Java; Python; SQL",
        "Vim; IntelliJ",
        "High school",
        "100000",
    ),
    (
        4,
        PD,
        " United States ",
        "Bachelor ",
        "Mathematics",
        "Python; SQL",
        "Vim",
        "College",
        "50000",
    ),
    (10, "Student", "United States", "NA", "NA", "Python", "NA", "NA", "2e4"),
    (
        10,
        PD,
        "Germany",
        "Master",
        M4,
        "C#; SQL",
        "Visual Studio",
        "High school",
        "60000.5",
    ),
    (9, PD, "France", "Master", "NA", "NA", "Emacs;Vim;", "College", "40000"),
    (1, PD, "France", "Master", M2, "C++; C++", "Atom", "High school", "NA"),
    (2, f" {PD}", "NA", "NA", M1, "Go", "Atom", "NA", "30000"),
    (2, PD, "United States", "Doctorate", M3, "C", "NA", "High school", "150000"),
]

EXPECTED = {
    "cs_background_ratio": [("CSBG ratio", 19 / 32)],
    "top_ides": [
        ("Vim", 19),
        ("Visual Studio", 10),
        ("Emacs", 9),
        ("IntelliJ", 6),
        ("Atom", 3),
    ],
    "top_languages": [
        ("Python", 20),
        ("SQL", 20),
        ("C#", 10),
        ("Java", 6),
        ("C", 2),
        ("C++", 2),
        ("Go", 2),
    ],
    "salary_by_country": [("Germany", 60000.5), ("United States", 1300000 / 22)],
    "salary_by_education": [("Bachelor", 80000.0), ("NA", 20000.0)],
    "salary_by_country_all": [
        (" United States ", 50000.0),
        ("France", 40000.0),
        ("Germany", 60000.5),
        ("NA", 30000.0),
        ("United States", 1100000 / 18),
    ],
    "salary_by_parents_education": [
        ("College", 560000 / 13),
        ("High school", 1500005 / 18),
    ],
}


def expected_lines(name: str) -> list[str]:
    return [f"{key}\t{value}" for key, value in EXPECTED[name]]


@pytest.fixture
def source(tmp_path: Path) -> str:
    """Write two CSV files, one with a mid-file header row and one with no header, and return their directory."""
    lines = [
        csv_line(dict(zip(FIELD_NAMES, values)))
        for count, *values in RESPONDENTS
        for _ in range(count)
    ]
    return write_csv_folder(
        tmp_path / "in",
        {"a.csv": [*lines[:3], HEADER, *lines[3:25]], "b.csv": lines[25:]},
    )


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_writes_one_ordered_file(spark, as_if_large, source, tmp_path, name):
    run_analysis(name, spark, source, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("part-*"))) == 1
    assert read_result_lines(tmp_path / "out") == expected_lines(name)


def test_report_writes_all_results_partitioned_by_analysis(spark, source, tmp_path):
    run_report(spark, source, str(tmp_path / "out"))
    for name in ANALYSES:
        assert read_result_lines(
            tmp_path / "out" / f"analysis={name}"
        ) == expected_lines(name)


def test_report_writes_empty_file_for_each_empty_result(spark, tmp_path):
    output = tmp_path / "out"
    run_report(
        spark,
        write_csv_folder(tmp_path / "in", {"a.csv": [csv_line(ides="Vim")]}),
        str(output),
    )
    assert all(
        len(list((output / f"analysis={name}").glob("part-*"))) == 1
        for name in ANALYSES
    )
    assert [tuple(row) for row in read_results(spark, str(output)).collect()] == [
        ("top_ides", 1, "Vim", "1")
    ]


def test_report_is_incomplete_until_empty_files_are_written(spark, tmp_path):
    source = write_csv_folder(tmp_path / "in", {"a.csv": [csv_line(ides="Vim")]})
    output = str(tmp_path / "out")
    with stop_at_commit(1), pytest.raises(InterruptedError):
        run_report(spark, source, output, ["top_ides", "top_languages"])
    with pytest.raises(IncompleteResultError):
        read_results(spark, output)


def test_report_applies_options_to_selected_analyses(spark, source, tmp_path):
    options = ReportOptions(
        cohort="Student", majors=["NA"], top_ides=1, country="France", min_count=9
    )
    analysis_names = ["cs_background_ratio", "top_ides", "salary_by_education"]
    run_report(spark, source, str(tmp_path / "out"), analysis_names, options)
    assert read_result_lines(tmp_path / "out") == [
        "CSBG ratio\t1.0",
        "Master\t40000.0",
        "Vim\t19",
    ]


def test_rerun_after_interruption_overwrites_stale_output_and_temp_files(
    spark, source, tmp_path
):
    output = tmp_path / "out"
    for stale_dir in (
        "analysis=top_ides",
        "analysis=top_languages",
        "_temporary/0/task_1",
    ):
        write_csv_folder(output / stale_dir, {"part-00007.txt": ["stale\t1"]})
    with pytest.raises(IncompleteResultError):
        read_results(spark, str(output))
    for _ in range(2):
        run_report(spark, source, str(output), ["top_ides"])
        assert read_result_lines(output) == expected_lines("top_ides")


def test_failed_stage_preserves_previous_report(spark, source, tmp_path):
    output = tmp_path / "out"
    run_report(spark, source, str(output), ["top_ides"])
    write_csv_folder(
        Path(source),
        {"late.csv": [csv_line(country="France", ides="Vim", salary="45k")]},
    )
    with pytest.raises(PySparkException, match="unreadable salary"):
        run_report(spark, source, str(output), options=ReportOptions(strict=True))
    assert read_result_lines(output) == expected_lines("top_ides")


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (" ", "blank line"),
        (csv_line() + ',"open', "wrongly quoted"),
        (csv_line(width=153), "fewer than 154 fields"),
        (csv_line(country="France", salary="1,000"), "unreadable salary"),
    ],
)
def test_malformed_lines_fail_in_strict_mode_and_are_skipped_by_default(
    spark, source, tmp_path, line, complaint
):
    write_csv_folder(Path(source), {"bad.csv": [line]})
    with pytest.raises(PySparkException, match=complaint):
        run_analysis(
            "salary_by_country",
            spark,
            source,
            str(tmp_path / "out"),
            ReportOptions(strict=True),
        )
    run_analysis("salary_by_country", spark, source, str(tmp_path / "out"))
    assert read_result_lines(tmp_path / "out") == expected_lines("salary_by_country")


def test_strict_mode_ignores_invalid_salary_in_filtered_out_row(
    spark, source, tmp_path
):
    write_csv_folder(
        Path(source), {"abroad.csv": [csv_line(country="France", salary="private")]}
    )
    run_analysis(
        "salary_by_education",
        spark,
        source,
        str(tmp_path / "out"),
        ReportOptions(strict=True),
    )
    assert read_result_lines(tmp_path / "out") == expected_lines("salary_by_education")


def test_mean_weights_rows_equally_across_files_and_keeps_keys_verbatim(
    spark, tmp_path
):
    lines_a = [csv_line(country="A_B", salary=salary) for salary in ("10", "20", "30")]
    lines_b = [
        csv_line(country=country, salary=salary)
        for country, salary in [("A_B", "100"), (' a "q", #', "1e7"), ("", "1")]
    ]
    source = write_csv_folder(tmp_path / "in", {"a.csv": lines_a, "b.csv": lines_b})
    run_analysis("salary_by_country_all", spark, source, str(tmp_path / "out"))
    assert read_result_lines(tmp_path / "out") == [
        "\t1.0",
        ' a "q", #\t1.0E7',
        "A_B\t40.0",
    ]


def test_country_filter_handles_quotes_and_ignores_matches_in_other_fields(
    spark, tmp_path
):
    country = 'The "Isles"'
    lines = [
        csv_line(country=country, salary="1"),
        csv_line(country="Elsewhere", major=country, salary="9"),
    ]
    source = write_csv_folder(tmp_path / "in", {"a.csv": lines})
    options = ReportOptions(country=country, min_count=1)
    run_analysis("salary_by_education", spark, source, str(tmp_path / "out"), options)
    assert read_result_lines(tmp_path / "out") == ["NA\t1.0"]


def test_top_k_breaks_ties_by_name(spark, tmp_path):
    source = write_csv_folder(
        tmp_path / "in", {"a.csv": [csv_line(ides=";".join("lkjihgfedcba"))]}
    )
    run_analysis("top_ides", spark, source, str(tmp_path / "out"))
    assert read_result_lines(tmp_path / "out") == [f"{ide}\t1" for ide in "abcdefghij"]


def test_output_never_overwrites_input_or_unrelated_files(spark, source, tmp_path):
    for output in (source, f"{source}/out", str(tmp_path)):
        with pytest.raises(ValueError, match="overlap"):
            run_analysis("top_ides", spark, source, output)
    unrelated_dir = write_csv_folder(tmp_path / "home", {"notes.txt": ["keep me"]})
    for output in (unrelated_dir, f"{unrelated_dir}/notes.txt"):
        with pytest.raises(FileExistsError):
            run_analysis("top_ides", spark, source, output)
    assert (tmp_path / "home" / "notes.txt").read_text() == "keep me\n"
