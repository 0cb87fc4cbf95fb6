"""Tests for shuffle volume and edge cases when pairing a respondent's waves. The responses are synthetic."""

from tallyloom.analyses.panel import panel_salary_growth
from tests.support import (
    START,
    assert_same_rows,
    make_response,
    make_responses_df,
    collect_task_metrics,
)

NUM_ROWS = 30_000


def make_two_wave_responses(spark, respondent_id_expr: str):
    """Build responses that alternate between wave 2023 (salary 100) and wave 2024 (salary 110)."""
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id as response_id",
        f"{respondent_id_expr} as respondent_id",
        "int(2023 + id % 2) as wave",
        "timestamp_seconds(id) as received_at",
        "'A' as country",
        "string(100 + id % 2 * 10) as salary",
    )


def test_each_response_is_shuffled_once(spark):
    responses = make_two_wave_responses(spark, "id div 2")
    expected = [(2024, "A", NUM_ROWS // 2, NUM_ROWS // 2, 1.1)]
    metrics = collect_task_metrics(
        spark, lambda: assert_same_rows(panel_salary_growth(responses), expected)
    )
    assert NUM_ROWS <= metrics["shuffled"] < 1.1 * NUM_ROWS


def test_hot_respondent_id_is_reduced_before_shuffle(spark, as_if_large):
    responses = make_two_wave_responses(
        spark, f"if(id < {NUM_ROWS // 3}, -1, id div 2)"
    )
    num_pairs = NUM_ROWS // 3 + 1
    metrics = collect_task_metrics(
        spark,
        lambda: assert_same_rows(
            panel_salary_growth(responses), [(2024, "A", num_pairs, num_pairs, 1.1)]
        ),
    )
    assert metrics["shuffled"] < 0.7 * NUM_ROWS


def test_handles_nulls_duplicates_and_resubmissions(spark, as_if_large):
    def make_row(response_id, respondent_id, wave, salary, country="A", **overrides):
        return make_response(
            response_id,
            respondent_id=respondent_id,
            wave=wave,
            salary=salary,
            country=country,
            **overrides,
        )

    rows = [
        *[
            make_row(i, respondent_id, 2023, "100")
            for i, respondent_id in enumerate([None, 1, 2, 3, 4, 5, 6, 7])
        ],
        make_row(10, None, 2024, "900"),
        *[make_row(11, 1, 2024, "150", country=" A")] * 2,
        *[make_row(12, 2, 2024, "900"), make_row(13, 2, 2024, "")],
        *[make_row(14, 3, 2024, "900"), make_row(15, 3, 2024, "900", country=None)],
        *[
            make_row(16, 4, 2024, "900", received_at=START),
            make_row(17, 4, 2024, "50", received_at=START),
        ],
        *[make_row(18, 5, 2024, "200"), make_row(18, 5, 2024, "20")],
        *[make_row(19, 6, 2024, "100"), make_row(20, 6, 2024, "900", received_at=None)],
        *[make_row(21, 7, None, "900"), make_row(22, 7, 2025, "900")],
    ]
    assert_same_rows(
        panel_salary_growth(make_responses_df(spark, rows), min_count=1),
        [(2024, "A", 4, 2, 1.25)],
    )
    assert panel_salary_growth(make_responses_df(spark, [])).isEmpty()
