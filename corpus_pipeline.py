"""Pipeline that turns raw documents into packed training sequences using the ``tallyloom.llm`` operators.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Its result is materialized
as Parquet to truncate lineage between stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from tallyloom.llm import jaccard, mixing, packing, personal_data, quality
from tallyloom.llm.queries import END_ID, TOKENIZER
from tallyloom.llm.tables import read_corpus_table, read_documents, tokenizer_path
from tallyloom.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus labels and drop the documents it rejects.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    model = quality.fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Documents with no words are always kept."""
    return jaccard.deduplicate_by_similarity(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``. Null text is left unchanged."""
    return personal_data.redact_personal_data(docs).withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select the largest mix, without replacement, that matches the sources' temperature weights, in mixing order."""
    return mixing.select_mixed_documents(docs, mixing.temperature_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Return one row per segment, with its token ids and their checksum."""
    return packing.pack_documents(docs, tokenizer_path(TOKENIZER), END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir`` and return the materialized sequence segments."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
