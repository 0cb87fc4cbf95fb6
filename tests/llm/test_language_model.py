import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array

from tallyloom.llm import queries
from tallyloom.llm.language_model import (
    END_TOKEN,
    ClusteringParams,
    fit_class_model,
    score_documents,
)
from tallyloom.llm.word_classes import class_log_likelihood, exchange_gains
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_statement,
    make_documents,
    collect_sorted_by_id,
    empty_documents,
    edge_case_documents,
    tokenize_words,
)
from tests.support import assert_same_rows

PARTS_OF_SPEECH = [
    ["the", "a"],
    ["cat", "dog", "bird", "fish"],
    ["runs", "sleeps", "eats", "hides", "waits"],
]


def reference_scores(
    model, training_texts: list[str | None], rows: list[tuple]
) -> list[tuple]:
    """Compute unigram and class bigram scores from their formulas, using ``model`` only for word class assignments."""
    vocabulary = sorted(
        {
            word
            for text in [*training_texts, *(row[1] for row in rows)]
            for word in tokenize_words(text)
        }
        | {END_TOKEN}
    )
    class_by_word = dict(
        zip(
            vocabulary,
            model.unit_classes[model.lexicon.look_up(pa.array(vocabulary))[1]].tolist(),
        )
    )
    bigrams = [
        pair
        for text in training_texts
        for pair in pairwise([END_TOKEN, *tokenize_words(text), END_TOKEN])
    ]
    word_counts = Counter(b for _, b in bigrams)
    transition_counts = Counter(
        (class_by_word[a], class_by_word[b]) for a, b in bigrams
    )
    class_counts = Counter(class_by_word[b] for _, b in bigrams)
    class_vocab_sizes = Counter(class_by_word[word] for word in word_counts)
    successor_counts = Counter(a for a, _ in transition_counts)
    results = []
    for doc_id, text, *_ in rows:
        tokens, score = [*tokenize_words(text), END_TOKEN], 0.0
        for prev_word, word in pairwise([END_TOKEN, *tokens]):
            a, b = class_by_word[prev_word], class_by_word[word]
            num_successors = max(successor_counts[a], 1)
            class_prior = (class_counts[b] + 1) / (
                len(bigrams) + len(model.transitions)
            )
            transition_prob = (
                transition_counts[a, b] + num_successors * class_prior
            ) / (class_counts[a] + num_successors)
            score += math.log10(
                transition_prob
                * (word_counts[word] + 1)
                / (class_counts[b] + class_vocab_sizes[b] + 1)
            )
        unigram_score = sum(
            math.log10((word_counts[word] + 1) / (len(bigrams) + len(word_counts) + 1))
            for word in tokens
        )
        in_vocab_count = sum(word in word_counts for word in tokens)
        results.append(
            (
                doc_id,
                len(tokens),
                in_vocab_count,
                unigram_score,
                score,
                10 ** (-score / len(tokens)),
            )
        )
    return results


def test_exchange_gains_match_log_likelihood_deltas():
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 12, 400)
    assignment = rng.integers(0, 4, 12)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    membership = np.eye(5)[assignment]
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    transitions = membership.T @ bigrams @ membership
    gains = exchange_gains(
        transitions,
        assignment,
        off_diagonal @ membership,
        off_diagonal.T @ membership,
        bigrams.diagonal(),
    )
    for unit, target_class in np.ndindex(12, 5):
        new_membership = np.eye(5)[
            np.where(np.arange(12) == unit, target_class, assignment)
        ]
        delta = class_log_likelihood(
            new_membership.T @ bigrams @ new_membership
        ) - class_log_likelihood(transitions)
        assert gains[unit, target_class] - gains[
            unit, assignment[unit]
        ] == pytest.approx(delta, abs=1e-8)


def test_classes_match_parts_of_speech_and_scores_reflect_word_order(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choice(words) for words in PARTS_OF_SPEECH * 4) for _ in range(200)
    ]
    model = fit_class_model(make_documents(spark, texts), ClusteringParams(classes=4))
    learned_classes = (
        model.word_classes()
        .groupBy("word_class")
        .agg(sort_array(collect_list("word")))
        .collect()
    )
    assert sorted(words for _, words in learned_classes) == sorted(
        map(sorted, [[END_TOKEN], *PARTS_OF_SPEECH])
    )
    scores_df = score_documents(
        make_documents(spark, ["The cat runs", "runs cat the"]), model
    )
    fluent, scrambled = collect_sorted_by_id(scores_df, "unigram_score", "perplexity")
    assert fluent["unigram_score"] == pytest.approx(scrambled["unigram_score"])
    assert fluent["perplexity"] < 4 and scrambled["perplexity"] > 1000


def test_each_frequent_word_gets_its_own_clustering_unit(spark):
    words = [f"w{n}" for n in range(31_000)]
    docs_df = make_documents(spark, [" ".join(words)] * 10 + ["rare"] * 9)
    lexicon = fit_class_model(
        docs_df, ClusteringParams(classes=4, sweeps=1), cached_words=100
    ).lexicon
    assert sorted(lexicon.look_up(pa.array(words))[1].tolist()) == list(
        range(1, 31_001)
    )
    assert lexicon.own == 31_001 <= lexicon.look_up(pa.array(["rare"]))[1][0]


def test_edge_case_scores_match_reference_when_counts_are_joined(spark, as_if_large):
    training_texts = [row[1] for row in EDGE_CASE_ROWS if row[0] != 8]
    docs_df = edge_case_documents(spark)
    params = ClusteringParams(classes=6, own_words=20, endings=16, sweeps=1)
    model = fit_class_model(
        docs_df.filter(~col("doc_id").eqNullSafe(8)), params, cached_words=30
    )
    assert_same_rows(
        score_documents(docs_df, model),
        reference_scores(model, training_texts, EDGE_CASE_ROWS),
    )


def test_handles_empty_input(spark):
    model = fit_class_model(empty_documents(spark), ClusteringParams(sweeps=1))
    assert (
        model.tokens == 0
        and score_documents(empty_documents(spark), model).collect() == []
    )
    assert_same_rows(
        score_documents(make_documents(spark, ["a b"]), model),
        reference_scores(model, [], [(0, "a b")]),
    )


def test_query_outperforms_unigram_baseline_on_held_out_texts(spark, medium_dir):
    scores_df = queries.perplexities(spark, medium_dir)
    assert_matches_statement(scores_df, "unigram_scores", medium_dir)
    gain = (
        scores_df.filter("held_out")
        .agg(F.sum(col("score") - col("base_score")) / F.sum("n_tokens"))
        .first()[0]
    )
    assert 10**gain > 1.5
