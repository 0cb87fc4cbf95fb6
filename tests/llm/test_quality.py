import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tallyloom.llm import queries
from tallyloom.llm.boosting import BoostingParams, fit_forest
from tallyloom.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tallyloom.llm.tables import read_corpus_table
from tallyloom.llm.text_statistics import text_statistics
from tallyloom.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    empty_documents,
    edge_case_documents,
    generate_text,
)
from tests.support import physical_plan

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_match_hand_computed_values():
    statistics = text_statistics(
        pa.array(["", "Go go go go\nstop now!\n\nstop now!", "é"])
    )
    assert all(values[0] == 0 for values in statistics.values())
    expected = {
        "bytes": 32,
        "upper_case_share": 1 / 32,
        "exclamation_share": 2 / 32,
        "words": 8,
        "mean_word_length": 3,
        "word_length_variance": 1,
        "plain_word_share": 6 / 8,
        "repeated_word_share": 5 / 8,
        "top_word_share": 4 / 8,
        "repeated_trigram_share": 1 / 6,
        "lines": 3,
        "finished_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)
    assert (statistics["non_ascii_share"][2], statistics["byte_entropy"][2]) == (1, 1)


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(0).normal(size=(3000, 4))
    targets = ((samples[:, 0] > 0.5) ^ (samples[:, 1] > -0.3)).astype(float)
    forest = fit_forest(
        samples[:2000], targets[:2000], BoostingParams(trees=30, depth=3)
    )
    probabilities = forest.predict(samples[2000:])
    assert ((probabilities > 0.5) == targets[2000:]).mean() > 0.97

    for row, probability in zip(samples[2000:2050], probabilities):
        margin = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < 7:
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - 7]
        assert probability == pytest.approx(1 / (1 + math.exp(-margin)))


def test_model_fit_on_capped_sample_drops_low_quality_documents(spark):
    docs = make_documents(
        spark,
        [
            generate_text(n, 50 + n) if n % 4 else "BUY!!! " * (50 + n)
            for n in range(400)
        ],
    )
    labels = create_local_df(
        spark, [(n, int(n % 4 > 0)) for n in range(300)], LABELS_SCHEMA
    )
    model = fit_quality_model(docs, labels, max_examples=100)
    assert round(102 / (1 + math.exp(-model.prior)), 6).is_integer()
    filtered_df = drop_low_quality(docs, model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(400) if n % 4
    ]
    assert (
        physical_plan(score_quality(docs, model).filter("predicted = 1")).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = edge_case_documents(spark)
    labels = create_local_df(
        spark,
        [(1, 0), (5, 1), (6, 1), (6, 0), (7, None), (8, 1), (None, 0), (99, 1), (4, 7)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(docs, labels)
    assert model.prior == pytest.approx(math.log((2.5 + 1) / (1.5 + 1)))
    scores = [row.score for row in score_quality(docs, model).select("score").collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(0 < score < 1 for score in scores)
    assert drop_low_quality(docs, model).columns == docs.columns

    untrained_model = fit_quality_model(empty_documents(spark), labels)
    assert {
        tuple(row)
        for row in score_quality(docs, untrained_model)
        .select("score", "predicted")
        .collect()
    } == {(0.5, 1)}
    assert score_quality(empty_documents(spark), model).collect() == []


def test_query_has_high_recall_on_held_out_labels(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir)
    holdout_df = scores.filter("held_out").join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    recalls = (
        holdout_df.groupBy("quality")
        .agg(avg((col("predicted") == col("quality")).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.9 for _, recall in recalls)
