"""Text scoring with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Classes are learned by exchange
clustering, with each frequent word as its own clustering unit. Rare words have too little context to be clustered
individually, so they are bucketed by suffix, which also assigns a class to unseen words. Exact counts are kept for
every word.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tallyloom.llm.batches import (
    add_columns,
    split_batch_by_bytes,
    sizes_to_offsets,
    chunk_by_size,
    flatten_bytes,
    whole_text,
)
from tallyloom.llm.word_classes import count_contexts, exchange_classes
from tallyloom.llm.words import TokenizedBatch, mix64, split_words
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.workspace import materialize

# The end token's key in the counts table. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

_SUFFIX_BYTES = 3

# Number of partial word counts a task pre-aggregates before emitting them to Spark.
_WORDS_PER_MERGE = 250_000


@dataclass(frozen=True)
class ClusteringParams:
    """Exchange clustering parameters.

    Words seen at least ``min_count`` times are clustered individually, up to ``own_words`` of them if set. All other
    words are bucketed by suffix.
    """

    classes: int = 64
    own_words: int | None = None
    min_count: int = 10
    endings: int = 2048
    sweeps: int = 3


@dataclass(frozen=True)
class Lexicon:
    """The end token followed by the most frequent words, with counts. The first ``own`` are clustered individually."""

    words: pa.Array
    counts: np.ndarray
    own: int
    endings: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's lexicon index (-1 if absent) and its clustering unit."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        suffix_bytes, offsets = flatten_bytes(
            pc.binary_slice(words.cast(pa.large_binary()), -_SUFFIX_BYTES)
        )
        suffix_bytes = np.append(suffix_bytes, np.uint8(0))
        codes = np.zeros(len(words), np.uint64)
        for i in range(_SUFFIX_BYTES):
            byte_idx = offsets[:-1] + i
            codes = (codes << np.uint64(8)) | suffix_bytes[
                np.where(byte_idx < offsets[1:], byte_idx, -1)
            ]
        suffix_units = self.own + (mix64(codes) % np.uint64(self.endings)).astype(
            np.int64
        )
        return indices, np.where(
            (indices >= 0) & (indices < self.own), indices, suffix_units
        )

    def units_of(self, texts: pa.Array) -> np.ndarray:
        tokens = _tokenize(texts)
        return self.look_up(tokens.vocabulary)[1][tokens.codes]


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    ``counts`` is a materialized table of every ``word`` and its ``count``. Individually clustered words are held in
    memory.
    """

    counts: DataFrame
    lexicon: Lexicon
    unit_classes: np.ndarray
    transitions: np.ndarray
    words_per_class: np.ndarray

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.transitions.sum())

    def word_classes(self) -> DataFrame:
        """Return every ``word`` with its ``count`` and ``word_class``."""
        return _with_classes(self.counts, self.lexicon, self.unit_classes)


def fit_class_model(
    docs: DataFrame,
    params: ClusteringParams = ClusteringParams(),
    cached_words: int = 150_000,
) -> ClassModel:
    """Count words and bigrams across all texts, then cluster the words. Duplicate rows are counted each time.

    Counts for the ``cached_words`` most frequent words are shipped with the scoring tasks, which keeps hot keys out
    of the join that looks up the remaining words. This setting does not affect the results.
    """
    if params.classes < 2 or params.endings < 1:
        raise ValueError("there must be at least two classes and one group of endings")
    texts = docs.select(whole_text().alias("text"))
    counts = materialize(
        texts.mapInArrow(_count_words, "word string, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    n_eligible = counts.filter(
        (col("word") != END_TOKEN) & (col("count") >= params.min_count)
    ).count()
    n_word_units = 1 + (
        n_eligible if params.own_words is None else min(n_eligible, params.own_words)
    )
    top_words = _most_frequent(counts, max(1 + cached_words, n_word_units))
    words = top_words["word"].combine_chunks()
    frequencies = top_words["count"].to_numpy()
    lexicon = Lexicon(words, frequencies, n_word_units, params.endings)
    n_units = n_word_units + params.endings
    clustering_lexicon = replace(
        lexicon,
        words=words.take(np.arange(n_word_units)),
        counts=frequencies[:n_word_units],
    )

    (n_tokens,) = counts.select(zeroifnull(F.sum("count"))).first()
    contexts = count_contexts(texts, clustering_lexicon.units_of, n_units, n_tokens)
    unit_classes, transitions = exchange_classes(
        contexts, n_units, params.classes, params.sweeps
    )
    class_sizes = dict(
        _with_classes(counts, clustering_lexicon, unit_classes)
        .groupBy("word_class")
        .count()
        .collect()
    )
    words_per_class = np.array(
        [class_sizes.get(class_id, 0) for class_id in range(params.classes)]
    )
    return ClassModel(counts, lexicon, unit_classes, transitions, words_per_class)


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` for each row.

    ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the text under the class
    model: transitions are interpolated with the class frequencies (Witten and Bell, 1991), and emissions use add-one
    smoothing, allowing for one unseen word per class. ``unigram_score`` is the same score with a single class.

    A null or empty text is scored as just the end token. Duplicate rows are preserved, and other columns are dropped.
    """
    keyed_docs = docs.select("doc_id", whole_text().alias("text")).withColumn(
        "text_key", xxhash64("text")
    )
    schema = (
        f"doc_id {keyed_docs.schema['doc_id'].dataType.simpleString()}, text_key bigint, word string, times bigint, "
        "whole struct<tokens: bigint, known: bigint, log_counts: double, log_classes: double>"
    )
    # Document summary rows have a null word. To avoid skew, give them a salted join key that cannot match any word.
    terms = (
        keyed_docs.mapInArrow(_Scorer(model).terms, schema)
        .withColumn(
            "word",
            coalesce(
                "word", concat(lit(" "), xxhash64("doc_id", "text_key").cast("string"))
            ),
        )
        .join(broadcast_if_small(model.counts), "word", "left")
    )
    doc_totals = terms.groupBy("doc_id", "text_key").agg(
        count("whole").alias("copies"),
        *[
            F.max(f"whole.{name}").alias(name)
            for name in ("tokens", "known", "log_counts", "log_classes")
        ],
        F.sum(when(col("count") > 0, col("times")).otherwise(0)).alias("rare_known"),
        F.sum(zeroifnull(col("times") * log10(col("count") + 1))).alias(
            "rare_log_counts"
        ),
    )
    log_counts = col("log_counts") + col("rare_log_counts") / col("copies")
    score = log_counts + col("log_classes")
    log_total = float(np.log10(model.tokens + model.words_per_class.sum() + 1))
    return doc_totals.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "doc_id",
        col("tokens").alias("n_tokens"),
        (col("known") + expr("rare_known div copies")).alias("n_known"),
        (log_counts - col("tokens") * log_total).alias("unigram_score"),
        score.alias("score"),
        F.pow(10, -score / col("tokens")).alias("perplexity"),
    )


class _Scorer:
    """The map-side stage of scoring, which needs no shuffle."""

    def __init__(self, model: ClassModel):
        self.lexicon = model.lexicon
        self.unit_classes = model.unit_classes
        class_counts = model.transitions.sum(axis=1)
        n_successors = np.maximum((model.transitions > 0).sum(axis=1), 1)
        pseudocounts = np.outer(
            n_successors, (class_counts + 1) / (class_counts + 1).sum()
        )
        transition_probs = (model.transitions + pseudocounts) / (
            class_counts + n_successors
        )[:, None]
        # Transition probability over the emission denominator: a token's probability without the (count + 1) factor.
        self.log_steps = np.log10(
            transition_probs / (class_counts + model.words_per_class + 1)
        )

    def terms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each document, yield a summary row (``whole``) and one row per ``word`` missing from the lexicon."""
        for batch in batches:
            for sub_batch in split_batch_by_bytes(batch):
                yield from self._terms(
                    sub_batch.select(["doc_id", "text_key"]),
                    _tokenize(sub_batch["text"]),
                )

    def _terms(
        self, keys: pa.RecordBatch, tokens: TokenizedBatch
    ) -> Iterator[pa.RecordBatch]:
        indices, units = self.lexicon.look_up(tokens.vocabulary)
        counts = np.where(indices >= 0, self.lexicon.counts[indices], 0)
        classes = self.unit_classes[units][tokens.codes]
        doc_starts = sizes_to_offsets(tokens.sizes)[:-1]
        doc_totals = {
            "tokens": tokens.sizes,
            "known": np.add.reduceat(
                (counts > 0)[tokens.codes], doc_starts, dtype=np.int64
            ),
            "log_counts": np.add.reduceat(
                np.log10(counts + 1)[tokens.codes], doc_starts
            ),
            "log_classes": np.add.reduceat(
                self.log_steps[np.roll(classes, 1), classes], doc_starts
            ),
        }
        summary = pa.record_batch(doc_totals).to_struct_array()
        names = [*keys.column_names, "word", "times", "whole"]
        null_word_columns = pa.nulls(len(summary), "string"), pa.nulls(
            len(summary), "int64"
        )
        yield pa.record_batch([*keys.columns, *null_word_columns, summary], names)

        is_rare = (indices < 0)[tokens.codes]
        pairs, freqs = np.unique(
            tokens.owners()[is_rare] * len(indices) + tokens.codes[is_rare],
            return_counts=True,
        )
        doc_idx, codes = np.divmod(pairs, len(indices))
        words = tokens.vocabulary.take(codes)
        yield pa.record_batch(
            [
                *keys.take(doc_idx).columns,
                words,
                freqs,
                pa.nulls(len(freqs), summary.type),
            ],
            names,
        )


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    """Split each text into words and append the end token."""
    words = split_words(texts)
    codes = np.insert(
        words.codes, sizes_to_offsets(words.sizes)[1:], len(words.vocabulary)
    )
    return TokenizedBatch(
        pa.concat_arrays([words.vocabulary.cast(pa.string()), pa.array([END_TOKEN])]),
        codes,
        words.sizes + 1,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_tokens(texts: pa.Array) -> pa.Table:
        tokens = _tokenize(texts)
        counts = np.bincount(tokens.codes)
        return pa.table({"word": tokens.vocabulary, "count": counts}).filter(counts > 0)

    partial_counts = (
        count_tokens(sub_batch["text"])
        for batch in batches
        for sub_batch in split_batch_by_bytes(batch)
    )
    for chunk in chunk_by_size(partial_counts, len, _WORDS_PER_MERGE):
        totals = (
            pa.concat_tables(chunk)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.select(["word", "count_sum"]).rename_columns(
            ["word", "count"]
        ).to_batches()


def _most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Return the end token, then the most frequent words. A count histogram prunes the long tail before sorting."""
    bins = counts.groupBy(floor(8 * log2("count"))).agg(
        F.min("count").alias("least"), count("*").alias("words")
    )
    min_count, n_candidates = 0, 0
    for min_count, n_words in sorted(
        bins.select("least", "words").collect(), reverse=True
    ):
        n_candidates += n_words
        if n_candidates >= limit:
            break
    is_end = col("word") == END_TOKEN
    candidates = counts.filter(is_end | (col("count") >= min_count))
    top_words = (
        candidates.orderBy(~is_end, desc("count"), "word").limit(limit).toArrow()
    )
    return (
        top_words
        if top_words.num_rows
        else pa.table({"word": [END_TOKEN], "count": [0]})
    )


def _with_classes(
    counts: DataFrame, lexicon: Lexicon, unit_classes: np.ndarray
) -> DataFrame:
    def classify(words: pa.Array) -> list[np.ndarray]:
        return [unit_classes[lexicon.look_up(words)[1]]]

    return add_columns(counts, classify, "word_class bigint", col("word"))
