"""Predefined queries over a corpus directory. Each runs one operator on a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    array_union,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tallyloom.llm import (
    hamming,
    jaccard,
    language_id,
    language_model,
    licenses,
    mixing,
    packing,
    personal_data,
    quality,
)
from tallyloom.llm.tables import (
    in_fold,
    read_corpus_table,
    read_documents,
    tokenizer_path,
)

TOKENIZER, END_ID = "byte_bpe_50k.json", 1

# License phrases (exact matches only) and PII kinds included in the count columns.
CORE_PHRASES = ("mit license", "apache license", "general public license")
CORE_KINDS = ("email", "ip", "card", "phone")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and notices, plus exact matches of the three most common licenses."""
    core_matches = F.filter(
        "notices",
        lambda notice: notice["phrase"].isin(*CORE_PHRASES) & (notice["edits"] == 0),
    )
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(core_matches).cast("bigint").alias("n_base"),
        array_min(core_matches["word"]).alias("first_word"),
        array_max(core_matches["word"]).alias("last_word"),
        array_join(array_sort(array_distinct(core_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join(array_sort(array_union("labels", core_matches["label"])), ",").alias(
            "labels"
        ),
        "score",
        _format_structs(col("notices"), "label", "start", "end", "edits").alias(
            "notices"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on all but the ``held_out`` fold (one of five)."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = quality.fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and scores, plus counts and a SHA-256 digest for the four core kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return personal_data.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in CORE_KINDS
        ],
        sha2(
            _format_structs(filter_spans(*CORE_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_structs(col("spans"), "kind", "start", "end").alias("spans"),
        _format_structs(col("spans"), "score").alias("scores"),
    )


def hamming_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find its ten nearest neighbors in the full table by sign-bit Hamming distance."""
    codes = hamming.add_sign_codes(read_corpus_table(spark, data_dir, "embeddings"))
    return hamming.find_nearest_codes(codes.filter(col("vec_id") % 50 == 0), codes)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return jaccard.find_similar_groups(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a source-balanced training order and whether it is included in the mix."""
    docs = read_documents(spark, data_dir).select("doc_id", "source")
    return mixing.mix_sources(docs, mixing.temperature_weights(docs))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.pack_documents(
        read_documents(spark, data_dir), tokenizer_path(TOKENIZER), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with unigram and class models trained on all but the ``held_out`` fold (one of seven)."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = language_model.fit_class_model(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with automata trained on all but the ``held_out`` fold (one of five)."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    automata = language_id.fit_languages(docs.filter(~held_out))
    return language_id.identify_languages(docs, automata).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
        "match_length",
    )


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, joining the given fields with colons and the structs with commas."""
    parts = transform(
        structs,
        lambda struct: concat_ws(
            ":", *[struct[name].cast("string") for name in fields]
        ),
    )
    return array_join(parts, ",")
