import random
from itertools import product
from os.path import commonprefix

from pyspark.sql.functions import lit

from tallyloom.llm.fingerprints import (
    BASES,
    MODULI,
    common_extensions,
    compare_texts,
    fingerprint_documents,
    fingerprint_spans,
)
from tallyloom.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    empty_documents,
    edge_case_documents,
)
from tests.support import assert_same_rows


def plain_fingerprint(text: str | None) -> str:
    parts = [len(text or "")]
    for base, modulus in zip(BASES, MODULI):
        hash_value = 0
        for char in reversed(text or ""):
            hash_value = (hash_value * base + ord(char)) % modulus
        parts.append(hash_value)
    return "".join(f"{part:08x}" for part in parts)


def random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices("ab\U0001f600", [20, 1, 1], k=rng.randrange(40)))
        for _ in range(count)
    ]


def test_handles_edge_cases_and_empty_input(spark):
    expected = [(row[0], plain_fingerprint(row[1])) for row in EDGE_CASE_ROWS]
    assert_same_rows(
        fingerprint_documents(edge_case_documents(spark)).select(
            "doc_id", "fingerprint"
        ),
        expected,
    )
    assert fingerprint_documents(empty_documents(spark)).collect() == []


def test_no_collisions_on_inputs_that_break_power_of_two_moduli(spark):
    thue_morse = "".join("ab"[n.bit_count() % 2] for n in range(4096))
    texts = [thue_morse, thue_morse.translate({97: 98, 98: 97}), "a", "a\x00", "\x00a"]
    assert fingerprint_documents(make_documents(spark, texts)).select(
        "fingerprint"
    ).distinct().count() == len(texts)


def test_replaces_invalid_utf8_bytes(spark):
    # The invalid UTF-8 is intentional test data.
    docs_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert fingerprint_documents(docs_df).select("fingerprint").first()[
        0
    ] == plain_fingerprint("a�b")


def test_span_fingerprint_matches_substring_fingerprint(spark):
    spans = [
        {"start": start, "end": end}
        for start, end in product([None, -3, 0, 2, 9, 99], repeat=2)
    ]
    rows = [(text, spans) for text in [None, *random_texts(20)]] + [
        ("abc", None),
        ("abc", []),
    ]
    docs_df = create_local_df(
        spark, rows, "text string, spans array<struct<start: int, end: int>>"
    )
    for text, spans, fingerprints in fingerprint_spans(docs_df).collect():
        substrings = [
            (text or "")[max(start or 0, 0) : max(end or 0, 0)]
            for start, end in spans or []
        ]
        assert fingerprints == list(map(plain_fingerprint, substrings))


def test_common_extensions_match_brute_force(spark):
    rows = [
        (a, i, b, j)
        for a, b in product(random_texts(12), repeat=2)
        for i, j in [(0, 0), (3, 7), (None, 50)]
    ]
    pairs_df = create_local_df(spark, rows, "a string, i int, b string, j int")
    expected = [(a, i, b, j, len(commonprefix([a[i:], b[j:]]))) for a, i, b, j in rows]
    assert_same_rows(common_extensions(pairs_df, "a", "i", "b", "j"), expected)


def test_similarity_is_fraction_covered_by_common_prefix_and_suffix(spark):
    expected = [
        ("abcdef", "abcdef", 6, 0, 1.0),
        ("abcdef", "abcdXY", 4, 0, 4 / 6),
        ("abcdef", "abXXXXef", 2, 2, 4 / 8),
        ("aaa", "aaaaaa", 3, 0, 3 / 6),
        ("abc", None, 0, 0, 0.0),
        (None, "", 0, 0, 1.0),
    ]
    pairs_df = create_local_df(
        spark, [row[:2] for row in expected], "text string, old string"
    )
    assert_same_rows(
        compare_texts(pairs_df, ["old"]).drop("fingerprint", "old_fingerprint"),
        expected,
    )
