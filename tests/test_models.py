"""Tests for the ML models: holdout accuracy, label leakage, and recovery of known synthetic effects."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyloom.layout import COMPUTING_MAJORS
from tallyloom.models import (
    importance,
    imputation,
    major,
    recommendations,
    salary,
    segments,
)
from tallyloom.plans import modelling
from tallyloom.sources.tables import (
    SCHEMAS,
    read_choices,
    read_responses,
    create_local_df,
)
from tests import plain
from tests.support import (
    assert_same_rows,
    csv_line,
    make_lines_df,
    make_response,
    make_responses_df,
    collect_rows,
)


def expected_split(row, has_label: bool) -> str:
    return (
        "unlabeled"
        if not has_label
        else "test" if row.response_id % 5 == 0 else "train"
    )


def test_salary_model_beats_country_mean_baseline_and_reloads(
    spark, medium_dir, tmp_path
):
    responses = read_responses(spark, medium_dir)
    run = salary.train_salary_model(responses, str(tmp_path))
    scores = {key: (split, value) for key, split, value in collect_rows(run.scores)}
    log_salaries = {"train": [], "test": []}
    for row in plain.distinct_responses(medium_dir):
        split, predicted = scores.pop(row.response_id)
        assert split == expected_split(row, (plain.parse_number(row.salary) or 0) > 0)
        if split in log_salaries:
            log_salaries[split].append(
                (
                    plain.trim(row.country),
                    math.log(plain.parse_number(row.salary)),
                    math.log(predicted),
                )
            )
    assert not scores
    by_country = defaultdict(list)
    for country, actual, _ in log_salaries["train"]:
        by_country[country].append(actual)
    global_mean = statistics.fmean(actual for _, actual, _ in log_salaries["train"])
    country_means = {
        country: statistics.fmean(values) for country, values in by_country.items()
    }
    model_mae = statistics.fmean(
        abs(actual - predicted) for _, actual, predicted in log_salaries["test"]
    )
    baseline_mae = statistics.fmean(
        abs(actual - country_means.get(country, global_mean))
        for country, actual, _ in log_salaries["test"]
    )
    assert model_mae <= 0.75 * baseline_mae
    assert_same_rows(
        run.quality, [(len(log_salaries["test"]), model_mae, baseline_mae)]
    )
    assert_same_rows(
        salary.predict_salaries(responses, str(tmp_path)),
        collect_rows(run.scores.drop("split")),
    )


def test_salary_model_handles_high_cardinality_country(spark, tmp_path):
    rng = random.Random(1)
    country_effects = [rng.gauss(10, 1) for _ in range(2000)]
    rows = []
    for response_id in range(60_000):
        country = rng.randrange(2000)
        degree = rng.randrange(2)
        pay = str(math.exp(country_effects[country] + 0.4 * degree))
        rows.append(
            make_response(
                response_id,
                country=f"Land {country}",
                education=str(degree),
                salary=pay,
            )
        )
    quality = salary.train_salary_model(
        make_responses_df(spark, rows), str(tmp_path)
    ).quality.first()
    assert quality.log_error <= 0.3 * quality.baseline_log_error


def test_major_model_meets_auc_and_calibration_targets_and_reloads(
    spark, medium_dir, tmp_path
):
    responses = read_responses(spark, medium_dir)
    run = major.train_major_model(responses, str(tmp_path))
    scores = {
        key: (split, probability)
        for key, split, probability in collect_rows(run.scores)
    }
    cohort = [
        row
        for row in plain.distinct_responses(medium_dir)
        if row.professional == "Professional developer"
    ]
    splits = {
        row.response_id: expected_split(row, row.major not in (None, "NA"))
        for row in cohort
    }
    assert {key: split for key, (split, _) in scores.items()} == splits
    test_rows = [row for row in cohort if splits[row.response_id] == "test"]
    probabilities = np.array([scores[row.response_id][1] for row in test_rows])
    is_positive = np.array([row.major in COMPUTING_MAJORS for row in test_rows])
    auc = (
        1
        + np.sign(
            np.subtract.outer(probabilities[is_positive], probabilities[~is_positive])
        ).mean()
    ) / 2
    assert auc >= 0.7
    assert probabilities.mean() == pytest.approx(is_positive.mean(), abs=0.05)
    assert run.quality.first().roc_area == pytest.approx(auc, abs=0.005)
    assert_same_rows(
        major.predict_majors(responses, str(tmp_path)),
        collect_rows(run.scores.drop("split")),
    )


def test_recommender_beats_popularity_baseline_and_reloads(spark, medium_dir, tmp_path):
    responses = read_responses(spark, medium_dir)
    run = recommendations.train_recommender(
        responses, read_choices(spark, medium_dir), str(tmp_path)
    )
    rows = [
        row
        for row in plain.distinct_responses(medium_dir)
        if plain.item_set(row.languages)
    ]
    used = {row.response_id: plain.item_set(row.languages) for row in rows}
    targets = {
        row.response_id: plain.item_set(row.wanted_languages) - used[row.response_id]
        for row in rows
    }
    popularity = Counter(
        language for key in targets if key % 5 for language in targets[key]
    )
    choices = [
        row.choice
        for row in plain.table(medium_dir, "survey_choices")
        if row.field_name == "languages"
    ]
    by_popularity = sorted(
        choices, key=lambda language: (-popularity[language], language)
    )
    test_ids = [key for key in targets if key % 5 == 0]
    candidates = {
        key: [language for language in by_popularity if language not in used[key]]
        for key in test_ids
    }
    baseline_hits = sum(
        len(targets[key].intersection(candidates[key][:3])) for key in test_ids
    )
    hits = sum(
        language in targets[key]
        for key, _, language in collect_rows(run.scores)
        if key % 5 == 0
    )
    assert hits >= 1.7 * baseline_hits
    assert_same_rows(run.quality, [(len(test_ids), hits, baseline_hits)])
    assert_same_rows(
        recommendations.recommend_languages(responses, str(tmp_path)),
        collect_rows(run.scores),
    )


def test_recommends_only_unused_choices_even_with_few_candidates(spark, awkward_dir):
    choices = {
        row.choice
        for row in plain.table(awkward_dir, "survey_choices")
        if row.field_name == "languages"
    }
    recommended = defaultdict(dict)
    for key, rank, language in collect_rows(
        modelling.language_recommendations(spark, awkward_dir)
    ):
        recommended[key][language] = rank
    for row in plain.distinct_responses(awkward_dir):
        used = plain.item_set(row.languages)
        candidates = choices - used if used else set()
        assert set(recommended[row.response_id]) <= candidates
        assert (
            sorted(recommended[row.response_id].values())
            == [1, 2, 3][: len(candidates)]
        )


@pytest.mark.parametrize(
    ("label", "forged"),
    [("salary", "123"), ("major", "Art"), ("wanted_languages", "C++")],
)
def test_holdout_labels_do_not_leak_into_training(
    spark, awkward_dir, tmp_path, label, forged
):
    choices = read_choices(spark, awkward_dir)
    train = {
        "salary": salary.train_salary_model,
        "major": major.train_major_model,
        "wanted_languages": lambda df, path: recommendations.train_recommender(
            df, choices, path
        ),
    }[label]
    original_df = read_responses(spark, awkward_dir)
    altered_df = original_df.withColumn(
        label, when(col("response_id") % 5 == 0, forged).otherwise(col(label))
    )
    scores = collect_rows(
        train(original_df, str(tmp_path / "honest")).scores.drop("split")
    )
    assert all(0 < row[1] < math.inf for row in scores)
    assert_same_rows(
        train(altered_df, str(tmp_path / "altered")).scores.drop("split"),
        scores,
        tolerance=1e-6,
    )


def lowest_k_means_cost(vectors: np.ndarray, num_restarts: int = 20) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(np.unique(vectors, axis=0), 8, replace=False)
        for _ in range(20):
            distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    vectors[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_segments_have_low_inertia_and_exact_centroid_distances(
    spark, data_dir, small_dir, tmp_path
):
    tools_by_id = {
        row.response_id: tools
        for row in plain.distinct_responses(data_dir)
        if (tools := plain.tool_set(row))
    }
    counts = Counter(tool for tools in tools_by_id.values() for tool in tools)
    features = [tool for tool, n in counts.items() if 100 * n >= len(tools_by_id)]
    keys, labels, distances = zip(
        *collect_rows(
            segments.developer_segments(read_responses(spark, data_dir), str(tmp_path))
        )
    )
    assert sorted(keys) == sorted(tools_by_id) and set(labels) == set(range(8))
    vectors = np.array(
        [[feature in tools_by_id[key] for feature in features] for key in keys],
        dtype=float,
    )
    assert len({(*vector, label) for vector, label in zip(vectors, labels)}) == len(
        np.unique(vectors, axis=0)
    )
    centroids = np.array(
        [vectors[np.equal(labels, segment)].mean(axis=0) for segment in range(8)]
    )
    assert distances == pytest.approx(
        ((vectors - centroids[list(labels)]) ** 2).sum(axis=1), abs=1e-9
    )
    assert sum(distances) <= 1.05 * lowest_k_means_cost(vectors)
    # The edge-case dataset samples tools independently, so only the sample dataset has real clusters.
    if data_dir == small_dir:
        assert sum(distances) <= 0.72 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    sizes = Counter(labels)
    profiles = [
        (segment, sizes[segment], features[i], float(share))
        for (segment, i), share in np.ndenumerate(centroids)
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "profiles")), profiles)


@pytest.mark.parametrize(
    "lists",
    [["Go"] * 3, [f"own{n}" for n in range(150)]],
    ids=["all alike", "none common"],
)
def test_identical_feature_vectors_form_a_single_segment(spark, tmp_path, lists):
    responses = make_responses_df(
        spark,
        [make_response(i, languages=languages) for i, languages in enumerate(lists)],
    )
    expected = [(i, 0, 0.0) for i in range(len(lists))]
    assert_same_rows(segments.developer_segments(responses, str(tmp_path)), expected)


def test_imputation_corrects_non_response_bias(spark):
    """Doctorate holders earn three times as much and mostly omit their salary; some rows also lack education."""
    rng = random.Random(2)
    rows = []
    true_salaries = defaultdict(list)
    for response_id in range(6000):
        country = f"Land {rng.randrange(6)}"
        education = rng.choice(["Doctor", "School"])
        pay = (
            (1 + int(country[-1]))
            * (30_000 if education == "Doctor" else 10_000)
            * rng.lognormvariate(0, 0.3)
        )
        true_salaries[country].append(pay)
        reported_salary = (
            "NA" if rng.random() < (0.8 if education == "Doctor" else 0.1) else str(pay)
        )
        education = None if rng.random() < 0.1 else education
        covariates = {
            "country": country,
            "education": education,
            "professional": "Pro",
            "years_coding": 3,
        }
        rows.append(make_response(response_id, salary=reported_salary, **covariates))
    responses = make_responses_df(spark, rows)
    pooled = imputation.salary_multiple_imputation(responses).collect()
    assert len(pooled) == 6
    for row in pooled:
        true_mean = statistics.mean(true_salaries[row.country])
        assert (
            row.n == len(true_salaries[row.country])
            and row.observed_salary < 0.8 * true_mean
        )
        assert (
            row.avg_salary == pytest.approx(true_mean, rel=0.05)
            and row.low < true_mean < row.high
        )
        assert row.std_error > statistics.stdev(true_salaries[row.country]) / math.sqrt(
            row.n
        )
    repartitioned_result = imputation.salary_multiple_imputation(
        responses.repartition(3)
    )
    assert_same_rows(repartitioned_result, map(tuple, pooled), tolerance=1e-3)


def test_imputation_uses_rows_with_missing_covariates_and_preserves_long_tails(spark):
    """40% of salaries are missing at random. Lowland has no years_coding values; Tailland has a few high outliers."""
    rng = random.Random(4)
    rows = []
    true_salaries = defaultdict(list)
    for response_id in range(41_000):
        country, years, base_pay = (
            ("Lowland", None, 5000)
            if response_id < 1000
            else ("Tailland", rng.randrange(9), 50_000)
        )
        pay = (
            base_pay
            * rng.lognormvariate(0, 0.2)
            * (100 if years is not None and response_id % 1000 == 0 else 1)
        )
        true_salaries[country].append(pay)
        reported_salary = "NA" if rng.random() < 0.4 else str(pay)
        rows.append(
            make_response(
                response_id, country=country, years_coding=years, salary=reported_salary
            )
        )
    pooled = imputation.salary_multiple_imputation(
        make_responses_df(spark, rows)
    ).collect()
    assert len(pooled) == 2
    for row in pooled:
        assert 0 < row.low < statistics.mean(true_salaries[row.country]) < row.high
        assert row.avg_salary == pytest.approx(row.observed_salary, rel=0.015)
        assert 0.1 < row.missing_information < 0.7


def test_imputation_preserves_observed_statistics_on_edge_case_data(spark, awkward_dir):
    salaries = defaultdict(list)
    for row in plain.distinct_responses(awkward_dir):
        salaries[plain.known(row.country)].append(plain.parse_number(row.salary) or 0)
    observed = {
        country: [pay for pay in values if pay > 0]
        for country, values in salaries.items()
        if country is not None
    }
    pooled = modelling.salary_multiple_imputation(spark, awkward_dir).collect()
    expected = [
        (key, len(salaries[key]), len(values), statistics.mean(values))
        for key, values in observed.items()
    ]
    assert_same_rows(
        [row[:4] for row in pooled], [row for row in expected if row[2] >= 10]
    )
    assert all(
        0 < row.low < row.avg_salary < row.high and 0 <= row.missing_information < 1
        for row in pooled
    )


@pytest.mark.parametrize(
    "in_cents", [range(0), range(0, 3000, 150)], ids=["clean", "some in cents"]
)
def test_salary_drivers_ranks_known_effects_first(spark, in_cents):
    rng, lines = random.Random(6), []
    for response_id in range(3000):
        high_income = rng.random() < 0.5
        remote = rng.random() < 0.5
        rust = rng.random() < 0.5
        years = rng.randrange(1, 30)
        log_pay = (
            10
            + 2 * high_income
            + 0.8 * remote
            + 0.5 * rust
            + 0.2 * math.log(years)
            + rng.gauss(0, 0.3)
        )
        answers = {
            0: str(response_id),
            10: str(remote),
            11: str(years),
            12: str(high_income),
            13: f"remark {rng.randrange(1500)}",
        }
        languages = f"own{rng.randrange(50)}" + "; Rust" * rust
        pay = math.exp(log_pay) * (100 if response_id in in_cents else 1)
        lines.append(
            csv_line(
                answers, country=str(high_income), languages=languages, salary=str(pay)
            )
        )
    field_specs = [
        ("id", 0, "id"),
        ("remote", 10, "single"),
        ("years", 11, "number"),
        ("languages", 88, "multi"),
    ]
    field_specs += [("echo_of_country", 12, "single"), ("remark", 13, "text")]
    field_specs += [("country", 3, "single"), ("salary", 152, "number")]
    fields = create_local_df(
        spark,
        [(name, position, name, "all", kind) for name, position, kind in field_specs],
        SCHEMAS["survey_fields"],
    )
    ranking = importance.salary_drivers(
        make_lines_df(spark, lines + lines[:1000]), fields
    ).collect()
    assert [row.field_name for row in ranking[:3]] == ["remote", "languages", "years"]
    assert [row.explained_share for row in ranking] == pytest.approx(
        [0.47, 0.18, 0.08, 0, 0], abs=0.03
    )


def test_salary_drivers_ranks_all_candidate_fields(spark, data_dir):
    fields = plain.table(data_dir, "survey_fields")
    ranking = modelling.salary_drivers(spark, data_dir).collect()
    candidates = {field.field_name for field in fields if field.kind != "id"} - {
        "country",
        "education",
        "salary",
    }
    assert sorted(row.field_name for row in ranking) == sorted(candidates)
    assert [row.place for row in ranking] == list(range(1, len(candidates) + 1))
    assert all(0 <= row.explained_share <= 1 for row in ranking)
