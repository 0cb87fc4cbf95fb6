"""Test edge cases of column expressions. The malformed CSV lines are synthetic."""

import itertools
import random
import struct
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, size, transform, variance

from tallyloom.functions import csv, draws, lists, numbers, statistics, text
from tallyloom.functions.dates import utc_date
from tallyloom.sources.tables import create_local_df
from tests import plain
from tests.support import collect_rows


def evaluate(spark, expression, values, data_type="string"):
    return [
        value
        for (value,) in collect_rows(
            create_local_df(spark, [(v,) for v in values], f"x {data_type}").select(
                expression
            )
        )
    ]


def assert_evaluates_to(spark, expression, expected: dict, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, data_type)))
        == expected
    )


def all_texts(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_trim_strips_control_characters_but_not_unicode_spaces(spark):
    assert_evaluates_to(
        spark,
        text.trim("x"),
        {
            "\t\x00 a b\r\n": "a b",
            "\u00a0a\u3000": "\u00a0a\u3000",
            " ": "",
            None: None,
        },
    )


def test_missing_answers(spark):
    assert_evaluates_to(
        spark,
        text.null_if_missing("x"),
        {" NA ": None, None: None, "": "", "na": "na", "N/A": "N/A"},
    )
    assert_evaluates_to(
        spark, text.to_category("x"), {" NA ": "NA", None: "NA", "": ""}
    )


def test_in_set_is_exact_and_never_null(spark):
    assert_evaluates_to(
        spark,
        text.in_set("x", ["a"]),
        {"a": True, "A": False, " a": False, None: False},
    )


def test_split_list_drops_only_trailing_empty_strings(spark):
    expected = {
        "a;;b": ["a", "", "b"],
        "a;b;;": ["a", "b"],
        ";a": ["", "a"],
        "a; ": ["a", " "],
        "": [""],
        " NA": [" NA"],
        ";": None,
        "NA": None,
        None: None,
    }
    assert_evaluates_to(spark, lists.split_list("x"), expected)


def test_split_list_treats_separator_as_literal(spark):
    assert_evaluates_to(spark, lists.split_list("x", "|"), {"a|b;c|": ["a", "b;c"]})
    with pytest.raises(ValueError):
        lists.split_list("x", "d")


def test_items_and_sets(spark):
    assert_evaluates_to(
        spark,
        lists.items("x"),
        {"b;\ta c ; NA;;b": ["b", "a c", "b"], ";": [], None: None},
    )
    assert_evaluates_to(
        spark,
        lists.set_label(lists.item_set("x")),
        {"😀; b;Ｚ;b;a": "a;b;Ｚ;😀", None: ""},
    )


def test_parse_double_accepts_only_finite_decimals(spark):
    valid_cases = {
        "52e+03": 52000.0,
        "\t5. ": 5.0,
        "-.5": -0.5,
        "+7E-2": 0.07,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        "",
        "NA",
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "5d",
        "0x10",
        "61,000",
        "١٢",
        "7\u00a0",
        ".",
        "1e",
        "1 2",
        None,
    ]
    assert_evaluates_to(
        spark, numbers.parse_double("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_format_double_uses_decimal_or_scientific_notation(spark):
    expected = {
        50000.0: "50000.0",
        1e7: "1.0E7",
        2.5e-4: "2.5E-4",
        0.001: "0.001",
        0.0: "0.0",
        -2e23: "-2.0E23",
    }
    assert_evaluates_to(spark, numbers.format_double("x"), expected, "double")


def test_format_double_uses_shortest_round_trip_representation(spark):
    rng = random.Random(0)
    values = [
        struct.unpack("d", struct.pack("Q", rng.randrange(1 << 52, 2047 << 52)))[0]
        for _ in range(3000)
    ]
    values += [
        float(f"{rng.randrange(10**rng.randint(1, 17))}e{rng.randint(-12, 25)}")
        for _ in range(3000)
    ]

    def count_significant_digits(number: str) -> int:
        return len(Decimal(number).normalize().as_tuple().digits)

    for value, formatted in zip(
        values, evaluate(spark, numbers.format_double("x"), values, "double")
    ):
        assert (float(formatted), count_significant_digits(formatted)) == (
            value,
            count_significant_digits(repr(value)),
        )


def test_csv_functions_match_reference_parser_on_all_short_lines(spark):
    lines = all_texts('a,"', 8)
    parsed = F.struct(
        csv.has_valid_quoting("x").alias("good"),
        csv.has_valid_quoting(csv.project_fields("x", [1, 3])).alias("still_good"),
        transform(csv.split_raw_fields("x"), csv.unquote).alias("values"),
        transform(
            csv.split_raw_fields(csv.project_fields("x", [3, 1])), csv.unquote
        ).alias("kept"),
        csv.split_raw_fields("x", 3).alias("runs"),
        csv.field_count("x").alias("count"),
        csv.field_at("x", 2).alias("third"),
    )
    for line, actual in zip(lines, evaluate(spark, parsed, lines)):
        expected = plain.fields(line)
        assert actual["good"] == actual["still_good"] == (expected is not None), line
        if expected is not None:
            padded = expected + [""] * 3
            assert (actual["values"], actual["count"]) == (
                expected,
                len(expected),
            ), line
            assert (actual["kept"], actual["third"]) == (
                [padded[1], padded[3]],
                padded[2],
            ), line
            assert [plain.fields(chunk) for chunk in actual["runs"]] == [
                expected[i : i + 3] for i in range(0, len(expected), 3)
            ]


def parse_escaped_line(line: str) -> list[str] | None:
    values, remaining = [], line + ","
    while remaining:
        if not remaining.startswith('"'):
            value, remaining = remaining.split(",", 1)
            if '"' in value:
                return None
        else:
            value, remaining = "", remaining[1:]
            while remaining[:2] == '""' or remaining[:1] not in ('"', ""):
                token_length = 2 if remaining[:2] in ('""', '\\"', "\\\\") else 1
                value = value + remaining[token_length - 1]
                remaining = remaining[token_length:]
            if not remaining.startswith('",'):
                return None
            remaining = remaining[2:]
        values.append(value)
    return values


def test_parse_escaped_fields_matches_reference_parser_on_all_short_lines(spark):
    assert_evaluates_to(
        spark,
        csv.parse_escaped_fields("x"),
        {line: parse_escaped_line(line) for line in all_texts('a,"\\', 7)},
    )


def test_very_long_lines_do_not_overflow_the_stack(spark):
    line = ",".join(['"a""b"'] * 50_000) + ',"' + 'x"",' * 50_000 + '"'
    checks = array(
        csv.has_valid_quoting("x").cast("int"),
        csv.field_count("x"),
        size(csv.split_raw_fields("x")),
        size(csv.parse_escaped_fields("x")),
        F.length(csv.project_fields("x", [40_000])),
    )
    assert evaluate(spark, checks, [line]) == [[1, 50_001, 50_001, 50_001, 6]]


def test_utc_date_ignores_session_time_zone(spark):
    expected = {
        datetime(2024, 2, 29, 23, 59, 59, 999999, UTC): date(2024, 2, 29),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC): date(1969, 12, 31),
    }
    assert_evaluates_to(spark, utc_date("x"), expected, "timestamp")


def test_t_critical_matches_reference_values(spark):
    actual = evaluate(
        spark, statistics.t_critical_95(F.col("x")), [3.0, 10.0, 1e6], "double"
    )
    assert actual == pytest.approx([3.182, 2.228, 1.960], rel=0.01)


def test_random_draws_have_expected_mean_and_variance(spark):
    random_cols = [draws.uniform(1, "id"), draws.normal(1, "id")]
    actual = (
        spark.range(200_000)
        .select(*[moment(col) for col in random_cols for moment in (avg, variance)])
        .first()
    )
    assert list(actual) == pytest.approx([0.5, 1 / 12, 0, 1], rel=0.02, abs=0.007)
