"""Registry of the jobs exposed by the CLI, keyed by command name."""

from collections.abc import Callable
from functools import partial

from tallyloom.analyses import (
    background,
    combinations,
    panel,
    popularity,
    quality,
    questions,
    ratings,
    salary_means,
    salary_spread,
    sampling,
    sketches,
    weighting,
    write_ins,
)
from tallyloom.jobs import (
    channels,
    disclosure,
    exports,
    incremental,
    intake,
    refresh,
    report,
)
from tallyloom.models import (
    hot_deck,
    importance,
    imputation,
    major,
    recommendations,
    salary,
    segments,
)
from tallyloom.operators import records
from tallyloom.sources import snapshots
from tallyloom.streaming import dashboards, loading

# These jobs report line positions, so their CSV input is read with line numbers. Other jobs scan it directly.
JOBS_WITH_LINE_NUMBERS = (
    intake.archive_lines,
    intake.validate_survey_files,
    intake.quarantine_bad_lines,
    intake.drop_resent_lines,
    intake.load_survey_table,
    intake.answers_long_table,
    records.scan_escaped_csv,
    quality.straightlining_scores,
)

_JOBS_NAMED_BY_FUNCTION = (
    *JOBS_WITH_LINE_NUMBERS,
    incremental.read_salary_totals,
    incremental.upsert_responses,
    incremental.read_current_responses,
    channels.merge_survey_channels,
    refresh.survey_refresh,
    snapshots.read_snapshot,
    exports.clean_responses,
    exports.cohort_extract,
    exports.export_salary_ranking,
    exports.salary_cube,
    disclosure.public_use_file,
    quality.questionnaire_dropoff,
    quality.resent_files,
    quality.channel_comparison,
    questions.question_profile,
    questions.topline_frequencies,
    questions.off_codebook_answers,
    questions.banner_crosstabs,
    questions.question_associations,
    ratings.rating_correlations,
    ratings.rating_components,
    popularity.mention_ranking,
    popularity.top_languages_by_country,
    popularity.top_ides_by_language,
    popularity.language_trend,
    popularity.language_loyalty,
    popularity.language_pull_rank,
    write_ins.write_in_matches,
    combinations.language_pairs,
    combinations.frequent_tool_sets,
    combinations.language_reach,
    background.cs_background_by_country,
    background.cs_salary_gap,
    background.education_mobility,
    panel.panel_language_changes,
    panel.panel_salary_growth,
    panel.panel_retention,
    salary_means.salary_by_language,
    salary_means.salary_by_language_stack,
    salary_means.real_salary_by_region,
    salary_means.language_salary_premium,
    salary_means.salary_additive_fit,
    salary_means.salary_change_decomposition,
    salary_spread.salary_quantiles_by_country,
    salary_spread.salary_inequality,
    salary_spread.salary_histogram,
    salary_spread.salary_outliers,
    salary_spread.salary_percentile_ranks,
    salary_spread.clipped_salary_means,
    weighting.weighted_language_shares,
    weighting.raking_weights,
    weighting.weighted_salary_by_wave,
    sampling.stratified_sample,
    sampling.bootstrap_salary_intervals,
    sketches.approx_salary_quantiles,
    sketches.language_user_sketches,
    sketches.approx_language_users,
    sketches.approx_frequent_stacks,
    salary.train_salary_model,
    salary.predict_salaries,
    major.train_major_model,
    major.predict_majors,
    recommendations.train_recommender,
    recommendations.recommend_languages,
    segments.developer_segments,
    hot_deck.hot_deck_salaries,
    imputation.salary_multiple_imputation,
    importance.salary_drivers,
)


def _make_headline_job(name: str) -> Callable:
    job = partial(report.run_analysis, name)
    job.__doc__ = report.ANALYSES[name].function.__doc__
    return job


BATCH_JOBS: dict[str, Callable] = {
    **{name: _make_headline_job(name) for name in report.ANALYSES},
    "survey_report": report.run_report,
    "update_salary_totals": incremental.update_salary_totals_from,
    **{job.__name__: job for job in _JOBS_NAMED_BY_FUNCTION},
}

STREAMING_JOBS: dict[str, Callable] = {
    "stream_load_survey": loading.load_survey,
    "stream_load_csv_files": loading.load_csv_files,
    "stream_cs_background_ratio": dashboards.cs_background_ratio,
    "stream_top_answers": dashboards.top_answers,
    "stream_salary_by_country": dashboards.salary_by_country,
    "stream_revised_salary_by_education": dashboards.revised_salary_by_education,
    "stream_daily_fieldwork": dashboards.daily_fieldwork,
}
