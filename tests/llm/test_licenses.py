import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import queries
from tallyloom.llm.licenses import NOTICES, Notice, Scanner, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_statement,
    make_documents,
    collect_sorted_by_id,
    empty_documents,
    edge_case_documents,
)
from tests.support import assert_same_rows, physical_plan

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
SCANNER = Scanner(NOTICES)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def normalize_text(text: str) -> str:
    return " ".join(WORD_PATTERN.findall(text.lower()))


def test_detects_notices_with_spans_and_edit_distances(spark):
    # The misspellings are intentional test data.
    texts = [
        "\U0001f600 Under the MIT -- License.",
        "the Apahce Licence is too far, but the Apache Licnse is not",
        "GNU Lesser General Public License",
        "CC BY-NC 4.0; All rihgts reserved",
        "please submit license forms",
        "mit license mit license",
    ]
    rows = collect_sorted_by_id(
        scan_licenses(make_documents(spark, texts)), "notices", "labels", "score"
    )
    matches = [
        [
            (
                match["label"],
                text[match["start"] : match["end"]],
                match["word"],
                match["edits"],
            )
            for match in row["notices"]
        ]
        for text, row in zip(texts, rows)
    ]
    assert matches == [
        [("mit", "MIT -- License", 3, 0)],
        [("apache", "Apache Licnse", 8, 1)],
        [
            ("lgpl", "Lesser General Public License", 1, 0),
            ("gpl", "General Public License", 2, 0),
        ],
        [
            ("cc-by-nc", "CC BY-NC", 0, 0),
            ("cc-by", "CC BY", 0, 0),
            ("all-rights-reserved", "All rihgts reserved", 5, 2),
        ],
        [],
        [("mit", "mit license", 0, 0), ("mit", "mit license", 2, 0)],
    ]
    assert [row["labels"] for row in rows[2:5]] == [
        ["lgpl"],
        ["all-rights-reserved", "cc-by-nc"],
        [],
    ]
    assert [row["score"] for row in rows] == pytest.approx([1, 13 / 14, 1, 1, 0, 1])


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.sampled_from(NOTICES), st.data())
def test_notice_matches_iff_any_word_ngram_is_within_max_edits(notice, data):
    phrase = mutated = normalize_text(notice.phrase)
    for _ in range(data.draw(st.integers(0, notice.max_edits + 1))):
        position = data.draw(st.integers(0, len(mutated)))
        num_deleted = data.draw(st.integers(0, 1))
        mutated = (
            mutated[:position]
            + data.draw(st.sampled_from(["", "e", "x", " ", "é"]))
            + mutated[position + num_deleted :]
        )
    text = (
        data.draw(st.sampled_from(["", "a ", "see "]))
        + mutated
        + data.draw(st.sampled_from(["", " a", " below"]))
    )
    words = normalize_text(text).split()
    ngrams = [
        " ".join(words[start:stop])
        for stop in range(len(words) + 1)
        for start in range(stop)
    ]
    min_distance = min(edit_distance(ngram, phrase) for ngram in ngrams)

    matches = [match for match in SCANNER.scan(text)[1] if match.phrase == phrase]
    assert [match.edits for match in matches] == (
        [min_distance] if min_distance <= notice.max_edits else []
    )
    assert all(
        edit_distance(normalize_text(text[match.start : match.end]), phrase)
        == match.edits
        for match in matches
    )


def test_rejects_phrase_with_fewer_characters_than_seeds():
    with pytest.raises(ValueError, match="cannot be matched"):
        Scanner([Notice("short", "ab", 2)])


def test_handles_edge_cases_and_empty_input(spark):
    expected = [
        (row[0], len(WORD_PATTERN.findall(row[1] or "")), [], 0.0, "extra")
        for row in EDGE_CASE_ROWS
    ]
    scanned_df = scan_licenses(edge_case_documents(spark))
    assert_same_rows(
        scanned_df.select("doc_id", "n_words", "labels", "score", "`a.b`"), expected
    )
    assert scan_licenses(empty_documents(spark)).collect() == []


def test_query_counts_exact_mentions_without_a_shuffle(spark, medium_dir):
    result_df = queries.license_notices(spark, medium_dir)
    assert_matches_statement(result_df, "license_mentions", medium_dir)
    assert "Exchange" not in physical_plan(result_df)
