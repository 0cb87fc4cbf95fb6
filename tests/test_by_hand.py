"""Test analyses on small inputs against manually calculated results."""

from datetime import timedelta

import pytest

from tallyloom.analyses import (
    background,
    panel,
    quality,
    questions,
    ratings,
    salary_means,
    salary_spread,
    weighting,
)
from tallyloom.jobs.channels import merge_survey_channels
from tallyloom.jobs.disclosure import public_use_file
from tallyloom.models.hot_deck import hot_deck_salaries
from tallyloom.sources.tables import SCHEMAS, create_local_df
from tests.support import (
    HEADER,
    START,
    assert_same_rows,
    csv_line,
    make_lines_df,
    make_response,
    make_responses_df,
)


@pytest.fixture
def survey(spark):
    """Return a factory that builds responses from column names, rows and shared answers, with IDs starting at 1."""

    def make_survey_df(columns: str, rows: list[tuple], **shared_answers):
        records = (
            dict(zip(columns.split(), row, strict=True)) | shared_answers
            for row in rows
        )
        return make_responses_df(
            spark,
            [
                make_response(response_id, **answers)
                for response_id, answers in enumerate(records, start=1)
            ],
        )

    return make_survey_df


def make_codebook(spark, *fields: tuple):
    rows = [
        (name, position, name, section, kind)
        for name, position, section, kind in fields
    ]
    return create_local_df(spark, rows, SCHEMAS["survey_fields"])


def test_public_use_file_suppresses_answers_until_group_reaches_min_count(
    survey, tmp_path
):
    rows = [("A", "x", "15000")] * 3 + [
        ("A", "y", "25000"),
        ("A", "y", "1e9"),
        ("A", "z", "-5"),
    ]
    public_df = public_use_file(
        survey("country education salary", rows), str(tmp_path), min_count=3
    )
    suppressed_rows = [
        (2024, "A", "NA", None, band) for band in (20_000, 300_000, None)
    ]
    assert_same_rows(public_df, [(2024, "A", "NA", "x", 10_000)] * 3 + suppressed_rows)


def test_public_use_file_fully_suppresses_residual_group_below_min_count(
    survey, tmp_path
):
    public_df = public_use_file(
        survey("country salary", [("A", "15000")] * 20 + [("B", "95000")]),
        str(tmp_path),
    )
    assert_same_rows(public_df, [(2024, "A", "NA", "NA", 10_000)] * 20 + [(None,) * 5])


def test_panel_retention_is_zero_for_waves_without_returning_respondents(survey):
    rows = [(1, 2022), (1, 2022), (2, 2022), (3, 2023), (1, 2024), (None, 2024)]
    expected = [(2022, 2022, 2, 1.0), (2022, 2023, 0, 0.0), (2022, 2024, 1, 0.5)]
    expected += [(2023, 2023, 1, 1.0), (2023, 2024, 0, 0.0)]
    assert_same_rows(
        panel.panel_retention(survey("respondent_id wave", rows)), expected
    )


def test_resent_files(spark):
    def make_file_df(file_name: str, day_offset: int, countries: str):
        lines = [HEADER, *(csv_line(country=country) for country in countries)]
        return make_lines_df(
            spark, lines, file_name, START + timedelta(days=day_offset)
        )

    lines_df = (
        make_file_df("z.csv", 0, "abcd")
        .union(make_file_df("cut.csv", 1, "abbe"))
        .union(make_file_df("own.csv", 2, "afg"))
    )
    assert_same_rows(quality.resent_files(lines_df), [("cut.csv", "z.csv", 2, 3)])


def test_questionnaire_dropoff(spark):
    fields_df = make_codebook(
        spark,
        ("a", 10, "start", "text"),
        ("b", 11, "middle", "text"),
        ("c", 12, "end", "text"),
    )
    records = [
        {10: "x", 11: "x", 12: "x"},
        {10: "x", 12: "x"},
        {11: "x"},
        {10: "x", 11: " "},
        {},
    ]
    funnel_df = quality.questionnaire_dropoff(
        make_lines_df(spark, map(csv_line, records)), fields_df
    )
    assert_same_rows(
        funnel_df, [(1, "start", 4, 3, 1), (2, "middle", 3, 2, 1), (3, "end", 2, 2, 2)]
    )


def test_straightlining_scores(spark):
    fields_df = make_codebook(
        spark,
        *[(f"r{position}", position, "all", "rating") for position in range(10, 16)],
    )
    lines = [
        csv_line(dict(enumerate(answers, start=10)))
        for answers in ("444441", "22355?", "3333??")
    ]
    scores_df = quality.straightlining_scores(make_lines_df(spark, lines), fields_df)
    assert_same_rows(
        scores_df, [("a.csv", 1, 6, 4, 5, True), ("a.csv", 2, 5, 5, 2, False)]
    )


def test_channel_comparison(spark, survey):
    lines_df = make_lines_df(spark, [csv_line(country=country) for country in "AAAB"])
    comparison_df = quality.channel_comparison(
        lines_df, survey("country", list("ABBB")), ["country"], min_count=1
    )
    # z = 0.5 / sqrt(0.5 * 0.5 * (1/4 + 1/4))
    expected = [
        ("country", "A", 3, 1, 0.75, 0.25, -1.414214),
        ("country", "B", 1, 3, 0.25, 0.75, 1.414214),
    ]
    assert_same_rows(comparison_df, expected, tolerance=1e-6)


def test_salary_inequality(survey):
    rows = [("equal", "7")] * 10 + [("one rich", "10")] * 9 + [("one rich", "110")]
    inequality_df = salary_spread.salary_inequality(survey("country salary", rows))
    # Gini = 18 * 100 / (2 * 10 * 10 * 20): 18 ordered pairs differ by 100, and the mean is 20.
    assert_same_rows(
        inequality_df, [("equal", 10, 0.0, 0.1), ("one rich", 10, 0.45, 0.55)]
    )


def test_salary_change_decomposition(survey):
    rows = [
        (2023, "A", "100"),
        (2023, "B", "20"),
        (2024, "A", "110"),
        *[(2024, "B", "30")] * 3,
    ]
    decomposition_df = salary_means.salary_change_decomposition(
        survey("wave country salary", rows)
    )
    assert_same_rows(decomposition_df, [(2024, 50.0, -10.0, 10.0, -20.0)])


def test_question_associations_include_zero_count_cells(spark):
    fields_df = make_codebook(
        spark, ("professional", 1, "all", "single"), ("remote", 10, "all", "single")
    )
    choices = [
        ("professional", "P", 1),
        ("professional", "S", 2),
        ("remote", "y", 1),
        ("remote", "n", 2),
    ]
    lines_df = make_lines_df(
        spark,
        [
            csv_line({1: status, 10: answer})
            for status, answer in ["Py"] * 3 + ["Pn"] + ["Sn"] * 4
        ],
    )
    associations_df = questions.question_associations(
        lines_df, fields_df, create_local_df(spark, choices, SCHEMAS["survey_choices"])
    )
    # chi-squared = 8 * (3 * 4 - 1 * 0) ** 2 / (4 * 4 * 3 * 5)
    assert_same_rows(associations_df, [("remote", 8, 4.8, 1, 0.774597)], tolerance=1e-6)


def test_rating_correlations_use_pairwise_complete_records(spark):
    fields_df = make_codebook(
        spark,
        ("a", 10, "all", "rating"),
        ("b", 11, "all", "rating"),
        ("c", 12, "all", "rating"),
    )
    lines = [
        csv_line(dict(enumerate(answers, start=10)))
        for answers in ("114", "234", "32?", "5?4")
    ]
    expected = [("a", "b", 3, 0.5), ("a", "c", 3, None), ("b", "c", 2, None)]
    assert_same_rows(
        ratings.rating_correlations(make_lines_df(spark, lines), fields_df), expected
    )


def test_cs_salary_gap(survey):
    rows = [("CS", "10"), ("CS", "16"), ("Art", "1"), ("Art", "9"), ("NA", "500")]
    gap_df = background.cs_salary_gap(
        survey("major salary", rows, professional="P", country="A"), "P", ["CS"], 2
    )
    # t = (13 - 5) / sqrt(18 / 2 + 32 / 2)
    assert_same_rows(gap_df, [("A", 2, 2, 13.0, 5.0, 1.6)])


def test_cs_background_matches_reference_wilson_intervals(survey):
    rows = [("A", "CS")] * 5 + [("A", "Art")] * 4 + [("A", None)] + [("B", "Art")] * 10
    shares_df = background.cs_background_by_country(
        survey("country major", rows, professional="P"), "P", ["CS"]
    )
    expected = [
        (2024, "A", 5, 10, 0.5, 0.2366, 0.7634),
        (2024, "B", 0, 10, 0.0, 0.0, 0.2775),
    ]
    assert_same_rows(shares_df, expected, tolerance=2e-4)


def test_weighted_language_shares(spark, survey):
    rows = [("A", "Go"), ("A", "Go; C"), ("A", "Go"), ("B", "C"), ("unlisted", "Go")]
    margins_df = create_local_df(
        spark,
        [("country", "A", 300), ("country", "B", 700)],
        SCHEMAS["population_margins"],
    )
    shares_df = weighting.weighted_language_shares(
        survey("country languages", rows), margins_df, min_count=1
    )
    assert_same_rows(shares_df, [(2024, "Go", 3, 0.75, 0.3), (2024, "C", 2, 0.5, 0.8)])


def test_language_salary_premium(survey):
    rows = [("A", "Go", "400"), ("A", "C", "100"), ("B", "Go", "64"), ("B", None, "1")]
    premium_df = salary_means.language_salary_premium(
        survey("country languages salary", rows), min_count=1
    )
    # The peer group geometric means are 200 and 8, so the salary ratios for Go are 2 and 8.
    assert_same_rows(premium_df, [("Go", 2, 4.0), ("C", 1, 0.5)])


def test_salary_percentile_ranks_use_midranks_for_ties(survey):
    rows = [("A", "10"), ("A", "20"), ("B", "20"), (None, "40")]
    ranks_df = salary_spread.salary_percentile_ranks(
        survey("country salary", rows), min_count=2
    )
    expected = [
        (1, 10.0, 0.125, 0.25),
        (2, 20.0, 0.5, 0.75),
        (3, 20.0, 0.5, None),
        (4, 40.0, 0.875, None),
    ]
    assert_same_rows(ranks_df, expected)


def test_hot_deck_prefers_nearest_preceding_donor(survey):
    rows = [
        ("A", "NA"),
        ("A", "20"),
        ("A", "30"),
        ("A", "45k"),
        ("A", "50"),
        ("B", "NA"),
    ]
    imputed_df = hot_deck_salaries(survey("country salary", rows, education="x"))
    expected = [
        (1, 20.0, "donor", 2),
        (2, 20.0, "own", None),
        (3, 30.0, "own", None),
        (4, 30.0, "donor", 3),
    ]
    assert_same_rows(
        imputed_df, [*expected, (5, 50.0, "own", None), (6, None, "none", None)]
    )


def test_merge_channels_keeps_first_delivery_and_latest_submission(
    spark, survey, tmp_path
):
    record = csv_line(country=" A ", salary="5e1")
    earlier_lines_df = make_lines_df(
        spark, [HEADER, record, record], "z.csv", START - timedelta(days=31, seconds=1)
    )
    responses_df = survey(
        "respondent_id country salary",
        [(7, "old", "1"), (7, "", "45k"), (None, " NA", "3")],
    )
    for _ in range(2):
        merged_df = merge_survey_channels(
            earlier_lines_df.union(make_lines_df(spark, [record])),
            responses_df,
            str(tmp_path),
        )
    expected = [
        ("csv", "z.csv:2", 2023, "A", 50.0),
        ("online", "2", 2024, "", None),
        ("online", "3", 2024, None, 3.0),
    ]
    assert_same_rows(
        merged_df.select("channel", "source_id", "wave", "country", "salary"), expected
    )
