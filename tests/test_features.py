"""Test encoding responses as feature vectors. The padded and malformed answers are synthetic."""

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql.functions import array, col, concat, lit

from tallyloom.functions.lists import item_set, add_prefix
from tallyloom.functions.text import trim
from tallyloom.models.features import hash_answers
from tallyloom.operators.joins import BROADCAST_SETTING
from tallyloom.operators.responses import distinct_wide_responses
from tallyloom.session import session_settings
from tallyloom.sources.tables import create_local_df
from tests.support import assert_same_rows, physical_plan

ANSWERS = [
    None,
    "",
    " ",
    "NA",
    ";",
    "a",
    "ab",
    "abc",
    "abcd",
    "Go;\tGo ; NA;;C\x00",
    " Rüne;日本語;😀　",
    " x",
]


@pytest.mark.parametrize("width", [3, 2**16])
def test_hash_answers_matches_hashing_tf(spark, width):
    answers_df = create_local_df(
        spark,
        [(n, text, text) for n, text in enumerate(ANSWERS)],
        "id int, one string, many string",
    )
    tokens = concat(
        array(concat(lit("one="), "one")), add_prefix("many=", item_set("many"))
    )
    encoder = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=width, binary=True
    )
    expected = dict(
        encoder.transform(answers_df.withColumn("tokens", tokens))
        .select("id", "features")
        .collect()
    )
    for input_df in (answers_df, answers_df.coalesce(1)):
        assert (
            dict(hash_answers(input_df, ["one"], ["many"], width).collect()) == expected
        )


@pytest.mark.parametrize("limit", [10**6, -1])
def test_deduplication_shuffles_only_duplicate_ids_when_under_broadcast_limit(
    spark, limit
):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, "a"),
        (3, None),
        (None, "a"),
        (None, "a"),
        (0, "a"),
    ]
    with session_settings(spark, {BROADCAST_SETTING: str(limit)}):
        deduplicated_df = distinct_wide_responses(
            create_local_df(spark, rows, "response_id bigint, answer string"), "answer"
        )
    assert ("LeftAnti" in physical_plan(deduplicated_df)) == (limit > 0)
    assert_same_rows(deduplicated_df, set(rows))


def test_trim_gives_same_result_for_column_name_and_expression(spark):
    rows = [(text.encode(),) for text in ANSWERS if text is not None] + [
        (None,),
        (b"a\xffb",),
    ]
    text_df = create_local_df(spark, rows, "raw binary").select(
        col("raw").cast("string").alias("text")
    )
    assert text_df.filter(~trim("text").eqNullSafe(trim(col("text")))).isEmpty()
