"""Test that operators return the same results when Spark recomputes lost shuffle output."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, md5, unhex

from tallyloom.llm import hamming, jaccard, language_model, mixing, packing
from tallyloom.llm.queries import END_ID, TOKENIZER
from tallyloom.llm.tables import tokenizer_path
from tallyloom.sources.tables import create_local_df
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows


def mixed(docs: DataFrame) -> DataFrame:
    return mixing.mix_sources(docs, {"web": 2, "books": 1})


def packed(docs: DataFrame) -> DataFrame:
    return packing.pack_documents(
        docs, tokenizer_path(TOKENIZER), END_ID, sequence_length=64
    )


def deduplicated(docs: DataFrame) -> DataFrame:
    return jaccard.deduplicate_by_similarity(
        docs.union(docs.withColumn("text", concat("text", lit(" more"))))
    )


def searched(docs: DataFrame) -> DataFrame:
    codes = docs.select("doc_id", unhex(md5("text").substr(1, 4)).alias("code"))
    return hamming.find_nearest_codes(codes, codes, k=3, id_column="doc_id")


def scored(docs: DataFrame) -> DataFrame:
    clustering = language_model.ClusteringParams(
        classes=4, own_words=10, endings=8, sweeps=1
    )
    return language_model.score_documents(
        docs, language_model.fit_class_model(docs, clustering, cached_words=10)
    )


@pytest.mark.parametrize("operator", [mixed, packed, deduplicated, searched, scored])
def test_results_are_unchanged_after_shuffle_output_loss(spark, as_if_large, operator):
    rows = [
        (n % 50, generate_text(n, 20), "web" if n % 3 else "books") for n in range(120)
    ]
    result = operator(
        create_local_df(spark, rows, "doc_id bigint, text string, source string")
    )
    expected = result.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert len(expected) >= len(rows)
    assert_same_rows(result.collect(), expected)
