import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from tallyloom.llm import queries
from tallyloom.llm.language_id import (
    STRETCH,
    SuffixAutomaton,
    cross_parse,
    fit_languages,
    identify_languages,
)
from tallyloom.llm.tables import read_documents
from tallyloom.sources.tables import create_local_df
from tests.llm.corpus import (
    make_documents,
    collect_sorted_by_id,
    empty_documents,
    edge_case_documents,
    generate_text,
)

SAMPLES = {
    "en": "The weather is fine today, and the children are playing in the garden with their friends. ",
    "de": "Das Wetter ist heute schön, und die Kinder spielen mit ihren Freunden im Garten. ",
    "ru": "Сегодня хорошая погода, и дети играют в саду со своими друзьями. ",
}


def reference_phrase_count(text: bytes, sample: bytes) -> int:
    start = phrase_count = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        start, phrase_count = end, phrase_count + 1
    return phrase_count


def automaton_phrase_counts(
    texts: list[bytes], automaton: SuffixAutomaton
) -> list[int]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array(list(map(len, texts)))
    return cross_parse(data, lengths, [automaton])[:, 0].tolist()


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=40), min_size=1, max_size=4),
    st.integers(1, 20),
)
def test_automaton_counts_greedy_longest_matches(sample, texts, repeats):
    texts = [text.encode() * repeats for text in texts]
    automaton = SuffixAutomaton.of(sample.encode())
    assert automaton_phrase_counts(texts, automaton) == [
        reference_phrase_count(text, sample.encode()) for text in texts
    ]
    assert automaton.states <= max(2 * len(sample), 1)


def test_phrases_cross_chunk_boundaries_but_not_document_boundaries():
    sample = generate_text(1, 500).encode()
    texts = [
        sample,
        b"",
        sample[: 2 * STRETCH],
        sample[2 * STRETCH :],
        sample + b"!" + sample,
    ]
    assert automaton_phrase_counts(texts, SuffixAutomaton.of(sample)) == [1, 0, 1, 1, 3]


def test_counts_phrases_in_periodic_text_when_parses_never_synchronize():
    assert automaton_phrase_counts(
        [b"x" * 700_000, b"x" * 701], SuffixAutomaton.of(b"x" * 7)
    ) == [100_000, 101]


def test_prediction_uses_full_text(spark):
    training_df = create_local_df(
        spark,
        [*SAMPLES.items(), ("en-copy", SAMPLES["en"])],
        "lang string, text string",
    )
    texts = [
        "THEIR garden!!!",
        "die Freunde spielen",
        "ДЕТИ В САДУ",
        SAMPLES["en"] * 50 + SAMPLES["de"] * 500,
    ]
    rows = collect_sorted_by_id(
        identify_languages(make_documents(spark, texts), fit_languages(training_df)),
        "lang_pred",
        "score",
    )
    assert [row["lang_pred"] for row in rows] == ["en", "de", "ru", "de"]
    assert [row["score"] for row in rows] == pytest.approx([0.5, 1, 1, 1], abs=0.02)


def test_training_sample_is_bounded_and_deduplicated(spark, small_dir):
    docs_df = read_documents(spark, small_dir)
    automata = fit_languages(docs_df, passages=4)
    automata_from_duplicates = fit_languages(docs_df.union(docs_df), passages=4)
    assert all(
        200 < automaton.sample_size <= 4 * 2 * 257 for automaton in automata.values()
    )
    assert all(
        np.array_equal(automata[lang].edges, automata_from_duplicates[lang].edges)
        for lang in ("de", "en", "es", "fr")
    )
    with pytest.raises(ValueError, match="at most 3 languages"):
        fit_languages(docs_df, max_languages=3)


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = edge_case_documents(spark)
    automata = fit_languages(docs_df)
    assert sorted(automata) == ["de", "en", "fr", "tr"]
    for row in (
        identify_languages(docs_df, automata)
        .select("text", "lang_pred", "score")
        .collect()
    ):
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in automata and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_languages(empty_documents(spark), automata).collect() == []
    untrained_predictions_df = identify_languages(
        docs_df, fit_languages(empty_documents(spark))
    )
    assert {
        row.lang_pred for row in untrained_predictions_df.select("lang_pred").collect()
    } == {"und"}


def test_query_is_accurate_on_held_out_texts(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).join(
        read_documents(spark, medium_dir), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg((col("lang_pred") == col("lang")).cast("int")))
        .first()[0]
        >= 0.97
    )
