"""All addresses and numbers in these tests are synthetic or published examples."""

import hashlib
import re

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import queries
from tallyloom.llm.personal_data import (
    RECOGNIZERS,
    find_personal_data,
    is_card_number,
    is_iban,
    redact_personal_data,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_statement,
    make_documents,
    collect_sorted_by_id,
    empty_documents,
    edge_case_documents,
)
from tests.support import assert_same_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def collect_pii_spans(spark, texts: list[str], **options) -> list[list[tuple]]:
    rows = collect_sorted_by_id(
        find_personal_data(make_documents(spark, texts), **options), "text", "spans"
    )
    return [
        [
            (s["kind"], row["text"][s["start"] : s["end"]], s["score"])
            for s in row["spans"]
        ]
        for row in rows
    ]


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([*"a1._-+@ ()é", "a@b.c", "1.2.3", "+1", "22"]), max_size=14
    ).map("".join)
)
def test_linear_time_patterns_match_reference_patterns(text):
    for recognizer in RECOGNIZERS[:4]:
        expected = [
            match.span()
            for match in re.finditer(REFERENCE_PATTERNS[recognizer.kind], text)
        ]
        assert [
            match.span() for match in regex.finditer(recognizer.pattern, text)
        ] == expected


def test_checksums_reject_any_changed_digit():
    for is_valid, number in [
        (is_card_number, "4111 1111 1111 1111"),
        (is_iban, "GB82 WEST 1234 5698 7654 32"),
    ]:
        assert is_valid(number)
        for match in re.finditer("[0-9]", number):
            assert not is_valid(
                f"{number[: match.start()]}{(int(match[0]) + 1) % 10}{number[match.end() :]}"
            )


def test_only_valid_spans_are_reported(spark):
    cases = {
        "\U0001f600 é a.b@example.com.": [("email", "a.b@example.com", 0.8)],
        "10.0.0.255 and 10.0.0.256": [("ip", "10.0.0.255", 0.6)],
        "4111-1111-1111-1111, 4111111111111112": [("card", "4111-1111-1111-1111", 0.7)],
        "+1 (202) 555-0100 or +1 555": [("phone", "+1 (202) 555-0100", 0.65)],
        "DE89370400440532013000, DE88370400440532013000": [
            ("iban", "DE89370400440532013000", 0.8)
        ],
        "GB82 WEST 1234 5698 7654 32 SOON": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "2001:db8::7 at 12:30:45": [("long_ip", "2001:db8::7", 0.6)],
        "2024 4111111111111111": [("grouped_card", "4111111111111111", 0.5)],
        "(202) 555-0100": [("local_phone", "(202) 555-0100", 0.4)],
    }
    assert collect_pii_spans(spark, list(cases)) == list(cases.values())


def test_context_words_adjust_the_score(spark):
    texts = [
        "Server 1.2.3.4",
        "version 1.2.3.4",
        "server" + " " * 50 + "1.2.3.4",
        "SSN: 123-45-6789",
        "123-45-6789",
    ]
    assert [
        [score for _, _, score in spans] for spans in collect_pii_spans(spark, texts)
    ] == [[0.9], [0.4], [0.6], [0.6], []]
    assert [len(spans) for spans in collect_pii_spans(spark, texts, min_score=0.5)] == [
        1,
        0,
        1,
        1,
        0,
    ]


def test_long_repetitive_inputs_are_scanned_in_linear_time(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000 + " 1.1.1." + "9" * 5000,
        "+1" + " " * 500_000,
        "1 " * 200_000,
    ]
    assert collect_pii_spans(spark, texts) == [[], [], [], []]


def test_redaction_masks_overlapping_spans_once_and_preserves_non_pii_text(spark):
    texts = ["to 10.0.0.1@example.com, 4111111111111111.", "nothing here 12", None]
    redacted = collect_sorted_by_id(
        redact_personal_data(make_documents(spark, texts)), "text"
    )
    assert [row["text"] for row in redacted] == [
        "to [EMAIL], [CARD].",
        "nothing here 12",
        None,
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = edge_case_documents(spark)
    assert_same_rows(
        find_personal_data(docs).select("doc_id", "spans"),
        [(row[0], []) for row in EDGE_CASE_ROWS],
    )
    assert redact_personal_data(docs).columns == docs.columns
    assert find_personal_data(empty_documents(spark)).collect() == []


def test_query_counts_and_hashes_core_pii_types(spark, medium_dir):
    result = queries.personal_data_spans(spark, medium_dir)
    assert_matches_statement(result, "personal_data_counts", medium_dir)
    for row in result.collect():
        core_spans = ",".join(
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(core_spans.encode()).hexdigest()
