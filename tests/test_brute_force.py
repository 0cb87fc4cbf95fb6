"""Test queries with no SQL equivalent against brute-force implementations or their stated error bounds."""

import itertools
import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import rand

from tallyloom.analyses import sampling, sketches, write_ins
from tallyloom.plans import ingestion, languages, questionnaire, respondents, salaries
from tallyloom.sources.tables import SCHEMAS, read_responses, create_local_df
from tests import plain
from tests.support import (
    assert_same_rows,
    make_response,
    make_responses_df,
    collect_rows,
)


def edit_distance(a: str, b: str) -> int:
    a, b = (text.encode().lower().decode() for text in (a, b))
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_write_in_matches(spark, data_dir):
    choices = [
        row
        for row in plain.table(data_dir, "survey_choices")
        if row.field_name == "languages"
    ]
    expected = []
    for item, n in Counter(
        item
        for row in plain.responses(data_dir)
        for item in plain.item_set(row.languages)
    ).items():
        if all(item != row.choice for row in choices):
            distance, _, choice = min(
                (edit_distance(item, row.choice), row.choice_no, row.choice)
                for row in choices
            )
            expected.append(
                (item, n, choice, distance) if distance <= 2 else (item, n, None, None)
            )
    assert_same_rows(languages.write_in_matches(spark, data_dir), expected)


def test_write_in_edit_distance_counts_code_points_not_bytes(spark):
    texts = [
        "".join(chars)
        for size in range(1, 6)
        for chars in itertools.product("aAžＺ😀", repeat=size)
    ]
    responses_df = make_responses_df(
        spark, [make_response(1, languages=";".join(texts))]
    )
    for choice in ("a😀ž", "ＺＺaž😀", "A", ""):
        choices_df = create_local_df(
            spark, [("languages", choice, 1)], SCHEMAS["survey_choices"]
        )
        distances = {
            text: edit_distance(text, choice) for text in texts if text != choice
        }
        expected = [
            (text, distance if distance <= 2 else None)
            for text, distance in distances.items()
        ]
        assert_same_rows(
            write_ins.write_in_matches(responses_df, choices_df).select(
                "item", "distance"
            ),
            expected,
        )


def test_export_salary_ranking(spark, data_dir):
    salary_id_pairs = [
        (plain.parse_number(row.salary), row.response_id)
        for row in plain.distinct_responses(data_dir)
    ]
    ranking = sorted(
        (pair for pair in salary_id_pairs if pair[0] is not None),
        key=lambda pair: (-pair[0], pair[1]),
    )
    exported = collect_rows(ingestion.export_salary_ranking(spark, data_dir))
    actual = [(rank, key, float(text)) for rank, key, text in exported]
    assert sorted(actual) == [
        (rank, key, salary) for rank, (salary, key) in enumerate(ranking, 1)
    ]


def test_frequent_tool_sets(spark, data_dir):
    baskets = [
        tools for row in plain.responses(data_dir) if (tools := plain.tool_set(row))
    ]
    expected = []

    def extend_itemset(itemset: list[str], matching_baskets: list[frozenset]) -> None:
        for tool, n in Counter(
            tool
            for basket in matching_baskets
            for tool in basket
            if [tool] > itemset[-1:]
        ).items():
            if n >= 10 and 100 * n >= len(baskets):
                expected.append(
                    (";".join([*itemset, tool]), len(itemset) + 1, n, n / len(baskets))
                )
                extend_itemset(
                    [*itemset, tool],
                    [basket for basket in matching_baskets if tool in basket],
                )

    extend_itemset([], baskets)
    assert_same_rows(languages.frequent_tool_sets(spark, data_dir), expected)


def test_language_reach(spark, data_dir):
    uncovered = [
        used
        for row in plain.responses(data_dir)
        if (used := plain.item_set(row.languages))
    ]
    total, expected = len(uncovered), []
    while uncovered and len(expected) < 10:
        gains = Counter(language for used in uncovered for language in used)
        best = min(gains, key=lambda language: (-gains[language], language))
        uncovered = [used for used in uncovered if best not in used]
        expected.append(
            (
                len(expected) + 1,
                best,
                gains[best],
                total - len(uncovered),
                1 - len(uncovered) / total,
            )
        )
    assert_same_rows(languages.language_reach(spark, data_dir), expected)


def test_language_pull_rank(spark, data_dir):
    sets = [
        (plain.item_set(row.languages), plain.item_set(row.wanted_languages))
        for row in plain.responses(data_dir)
    ]
    edges = Counter(
        (source, target)
        for used, wanted in sets
        for source in used
        for target in wanted - used
    )
    index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge})
    }
    weights = np.zeros((len(index), len(index)), dtype=int)
    for (source, target), weight in edges.items():
        weights[index[source], index[target]] = weight
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition_matrix.T, np.ones(len(index))
    )
    expected = zip(
        index,
        weights.sum(axis=0).tolist(),
        weights.sum(axis=1).tolist(),
        (scores / scores.sum()).tolist(),
    )
    assert_same_rows(languages.language_pull_rank(spark, data_dir), expected)


def reference_raking_weights(data_dir: str) -> dict[int, float]:
    fields = ("country", "education", "professional")
    margins = plain.table(data_dir, "population_margins")
    targets = {
        (row.field_name, row.choice): row.developers
        for row in margins
        if row.developers > 0
    }
    rows = plain.distinct_responses(data_dir)
    weights = {}
    for wave in {row.wave for row in rows}:
        wave_rows = [row for row in rows if row.wave == wave]
        answers = {
            row.response_id: [
                (field, plain.trim(getattr(row, field))) for field in fields
            ]
            for row in wave_rows
        }
        eligible = {
            key: choices
            for key, choices in answers.items()
            if all(choice in targets for choice in choices)
        }
        weights |= dict.fromkeys(eligible, 1.0)
        for position in [0, 1, 2] * 20:
            sums = Counter()
            for key, choices in eligible.items():
                sums[choices[position]] += weights[key]
            population = sum(targets[choice] for choice in sums)
            for key, choices in eligible.items():
                weights[key] *= (
                    len(eligible)
                    * targets[choices[position]]
                    / population
                    / sums[choices[position]]
                )
    return weights


def test_raking_weights(spark, data_dir):
    weights = reference_raking_weights(data_dir)
    expected = [
        (row.response_id, row.wave, weights.get(row.response_id))
        for row in plain.distinct_responses(data_dir)
    ]
    assert_same_rows(respondents.raking_weights(spark, data_dir), expected)


def test_weighted_salary_by_wave(spark, data_dir):
    weights = reference_raking_weights(data_dir)
    pairs_by_wave = defaultdict(list)
    for row in plain.distinct_responses(data_dir):
        if row.response_id in weights and plain.parse_number(row.salary) is not None:
            pairs_by_wave[row.wave].append(
                (weights[row.response_id], plain.parse_number(row.salary))
            )
    expected = []
    for wave, pairs in pairs_by_wave.items():
        weight, salary = np.transpose(pairs)
        effective_n = weight.sum() ** 2 / (weight @ weight)
        expected.append(
            (
                wave,
                len(salary),
                effective_n,
                salary.mean(),
                np.average(salary, weights=weight),
            )
        )
    assert_same_rows(salaries.weighted_salary_by_wave(spark, data_dir), expected)


def test_clipped_salary_means(spark, data_dir):
    expected = []
    for country, values in plain.salaries_by_country(data_dir).items():
        inliers, passes = values, 0
        for _ in range(20):
            mean, stddev = statistics.mean(inliers), statistics.pstdev(inliers)
            next_inliers = [
                value for value in inliers if abs(value - mean) <= 3 * stddev
            ]
            inliers, passes = next_inliers, passes + (len(next_inliers) < len(inliers))
        expected.append(
            (country, len(values), len(inliers), passes, statistics.mean(inliers))
        )
    assert_same_rows(salaries.clipped_salary_means(spark, data_dir), expected)


def test_salary_additive_fit(spark, data_dir):
    log_salaries = defaultdict(list)
    for row in plain.responses(data_dir):
        cell = tuple(
            map(plain.known, (row.country, row.education, row.parents_education))
        )
        if None not in cell and (plain.parse_number(row.salary) or 0) > 0:
            log_salaries[cell].append(math.log(plain.parse_number(row.salary)))
    levels = {level for cell in log_salaries for level in enumerate(cell)}
    design = np.array(
        [
            [cell[position] == answer for position, answer in levels]
            for cell in log_salaries
        ]
    )
    counts = np.array([len(values) for values in log_salaries.values()])
    means = np.array([np.mean(v) for v in log_salaries.values()])
    effects = np.linalg.lstsq(
        design * np.sqrt(counts)[:, None], means * np.sqrt(counts), rcond=None
    )[0]
    cell_stats = zip(
        counts.tolist(), np.exp(means).tolist(), np.exp(design @ effects).tolist()
    )
    assert_same_rows(
        salaries.salary_additive_fit(spark, data_dir),
        [cell + stats for cell, stats in zip(log_salaries, cell_stats)],
    )


def test_rating_components(spark, data_dir):
    records = plain.read_records(data_dir)
    columns = {}
    for field in plain.table(data_dir, "survey_fields"):
        if field.kind == "rating":
            texts = [plain.trim(record[field.field_no]) for record in records]
            ratings = np.array(
                [int(text) if text in list("12345") else np.nan for text in texts]
            )
            if len(set(ratings[~np.isnan(ratings)])) > 1:
                columns[field.field_name] = np.nan_to_num(
                    ratings, nan=np.nanmean(ratings)
                )
    eigenvectors, eigenvalues, _ = np.linalg.svd(np.corrcoef(list(columns.values())))
    expected = [
        (
            component + 1,
            name,
            float(eigenvalues[component]),
            float(loading * np.sign(max(eigenvectors[:, component], key=abs))),
        )
        for component in range(3)
        for name, loading in zip(columns, eigenvectors[:, component])
    ]
    assert_same_rows(questionnaire.rating_components(spark, data_dir), expected)


def test_approx_salary_quantiles_stay_within_one_percent_rank_error(spark, data_dir):
    groups = {
        ("country", country): values
        for country, values in plain.salaries_by_country(data_dir).items()
    }
    groups["world", ""] = sorted(
        sum(plain.salaries_by_country(data_dir, 1).values(), [])
    )
    actual = collect_rows(salaries.approx_salary_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for scope, country, n, *estimates in actual:
        values, tolerance = groups[scope, country], 0.01 * n + 1
        assert estimates == sorted(estimates)
        for p, estimate in zip([0.1, 0.5, 0.9, 0.99], estimates):
            assert estimate in values
            assert (
                bisect_left(values, estimate) + 1 - tolerance
                <= p * n
                <= bisect_right(values, estimate) + tolerance
            )


def test_approx_language_users_stay_within_five_percent(spark, data_dir):
    users = defaultdict(set)
    for row in plain.responses(data_dir):
        for language in (
            plain.item_set(row.languages) if row.respondent_id is not None else ()
        ):
            users[row.wave, language].add(row.respondent_id)
    waves = {wave for wave, _ in users}
    actual = collect_rows(languages.approx_language_users(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(users)
    for wave, language, user_count, cumulative_count in actual:
        cumulative_users = set().union(
            *[users[other_wave, language] for other_wave in waves if other_wave <= wave]
        )
        assert (user_count, cumulative_count) == pytest.approx(
            (len(users[wave, language]), len(cumulative_users)), rel=0.05, abs=2
        )


def test_sketches_merge_across_batches(spark):
    def build_sketches(start: int, end: int, wave: int):
        df = spark.range(start, end).selectExpr(
            "id as respondent_id", f"{wave} as wave", "'Go' as languages"
        )
        return sketches.language_user_sketches(df)

    sketches_df = (
        build_sketches(0, 60_000, 1)
        .union(build_sketches(40_000, 100_000, 1))
        .union(build_sketches(90_000, 120_000, 2))
    )
    actual = collect_rows(
        sketches.approx_language_users(sketches_df)
        .orderBy("wave")
        .select("users", "users_so_far")
    )
    assert sum(actual, ()) == pytest.approx(
        (100_000, 100_000, 30_000, 120_000), rel=0.05
    )


def test_approx_frequent_stacks_include_all_heavy_hitters(spark, data_dir):
    sets = [
        (plain.item_set(row.languages), plain.item_set(row.ides))
        for row in plain.responses(data_dir)
    ]
    counts = Counter(
        tuple(";".join(sorted(items)) for items in pair) for pair in sets if all(pair)
    )
    actual = {
        row[:2]: row[2]
        for row in collect_rows(languages.approx_frequent_stacks(spark, data_dir))
    }
    max_error = 0.0005 * counts.total()
    assert {stack for stack, n in counts.items() if n >= 2 * max_error} <= set(actual)
    assert all(
        counts[stack] >= max_error and abs(counts[stack] - n) <= max_error
        for stack, n in actual.items()
    )


def test_approx_frequent_stacks_stay_within_error_bound_on_sketch_overflow(spark):
    languages_expr = "case when id % 1000 = 0 then 'common' when id % 2100 = 1 then 'rare' else string(id) end as languages"
    df = spark.range(420_000, numPartitions=3).selectExpr(
        languages_expr, "'Vim' as ides"
    )
    ((actual_languages, _, n),) = collect_rows(sketches.approx_frequent_stacks(df))
    assert (actual_languages, n) == ("common", pytest.approx(420, abs=210))


def test_stratified_sample_is_exact_in_size_and_unbiased(spark, data_dir):
    strata = defaultdict(list)
    for row in sorted(
        plain.distinct_responses(data_dir), key=lambda row: row.response_id
    ):
        if plain.known(row.country) is not None:
            strata[plain.known(row.country)].append(row.response_id)
    sample = collect_rows(respondents.stratified_sample(spark, data_dir))
    assert len(set(sample)) == len(sample)
    sizes = {country: len(ids) for country, ids in strata.items()}
    assert Counter(country for _, country, _ in sample) == {
        country: min(n, 100) for country, n in sizes.items()
    }
    assert all(
        key in strata[country] and weight == max(1, sizes[country] / 100)
        for key, country, weight in sample
    )
    ranks = [
        (strata[country].index(key) + 0.5) / len(strata[country])
        for key, country, weight in sample
        if weight > 1
    ]
    assert abs(statistics.mean(ranks) - 0.5) <= 1.5 / math.sqrt(len(ranks))


def test_bootstrap_matches_analytical_standard_error(spark, data_dir):
    groups = plain.salaries_by_country(data_dir)
    actual = collect_rows(salaries.bootstrap_salary_intervals(spark, data_dir))
    means = [
        (country, len(values), statistics.mean(values))
        for country, values in groups.items()
    ]
    assert_same_rows([row[:3] for row in actual], means)
    for country, n, mean, std_error, low, high in actual:
        expected = statistics.pstdev(groups[country]) / math.sqrt(n)
        assert std_error == pytest.approx(expected, rel=0.3)
        assert low <= mean <= high and 2 * expected <= high - low <= 6 * expected


def test_bootstrap_handles_multi_chunk_and_zero_variance_groups(spark):
    large_df = spark.range(35_000).selectExpr(
        "'Large' as country", "string(id) as salary"
    )
    constant_df = make_responses_df(
        spark, [make_response(i, country="Flat", salary="0.1") for i in range(12)]
    )
    combined_df = large_df.union(constant_df.select("country", "salary"))
    actual = (
        sampling.bootstrap_salary_intervals(combined_df).orderBy("country").collect()
    )
    assert tuple(actual[0]) == ("Flat", 12, 0.1, 0, 0.1, 0.1)
    assert actual[1].std_error == pytest.approx(math.sqrt(35_000 / 12), rel=0.15)


@pytest.mark.parametrize(
    "draw", [sampling.stratified_sample, sampling.bootstrap_salary_intervals]
)
def test_sampling_depends_on_seed_not_row_order_or_partitioning(
    spark, awkward_dir, draw
):
    responses_df = read_responses(spark, awkward_dir)
    baseline = collect_rows(draw(responses_df, seed=4))
    assert_same_rows(
        draw(responses_df.orderBy(rand(1)).repartition(5), seed=4), baseline
    )
    assert set(collect_rows(draw(responses_df, seed=5))) != set(baseline)
