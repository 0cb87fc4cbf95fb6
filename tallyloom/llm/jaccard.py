"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning (Rong et al., 2017).

1. Deduplicate identical texts, and prune those with too many unshared shingles to match any other text.
2. Sort the remaining shingles globally, rarest first, and range-partition that order into balanced fragments.
   This splits each set into one segment per fragment without replicating any shingle.
3. Apply prefix filtering: two sets are candidates if they share a shingle early enough to still meet the threshold.
4. Compute each candidate pair's overlap within each fragment, then sum the partial overlaps per pair.

A large cluster of near-duplicates turns its shingles and its most central text into hot keys. Both are spread across
many tasks to avoid skew.

Shingles, and in step 1 the texts that contain them, are identified by 64-bit hashes. The global order keeps 56 bits.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    octet_length,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyloom.llm.batches import temp_column_name, whole_text
from tallyloom.llm.components import (
    connected_components,
    contract_edges,
    merge_components,
)
from tallyloom.llm.shingles import add_shingles, count_unshared_shingles
from tallyloom.operators.joins import (
    broadcast_if_small,
    join_lookup,
    join_salted,
    join_skewed,
)
from tallyloom.session import shuffle_partitions
from tallyloom.workspace import materialize

# A rank packs a shingle's hash into the low _HASH_BITS bits and its frequency above them, at _STEPS per doubling.
_HASH_BITS, _STEPS = 56, 4

# Target shard size for the texts that share a shingle. The shard count is capped at the shuffle partition count.
_SHARD_TEXTS = 4096


@dataclass(frozen=True)
class SimilarityParams:
    """Join parameters. Texts match if their ``words``-word shingle sets have Jaccard similarity >= ``threshold``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than ``words`` words forms a
    single shingle. A null text, or one without words, has an empty set and matches nothing, including other empty sets.
    """

    words: int = 5
    threshold: float = 0.75
    fragments: int = 8

    def __post_init__(self) -> None:
        if self.words < 1 or self.fragments < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "words and fragments must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that all comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def is_reached(self, overlap: Column, total: Column) -> Column:
        return overlap * self.ratio.denominator >= total * self.ratio.numerator


def find_similar_groups(
    docs: DataFrame, params: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component. Duplicate rows are preserved. Rows with a
    null id are matched as usual, but ``component_id`` is null only if the component has no other id.
    """
    return _assign_components(_Index.build(docs, params)).select(
        "doc_id", "n_shingles", "component_id"
    )


def deduplicate_by_similarity(
    docs: DataFrame, params: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_similar_groups`, with all its columns.

    Each text without words forms its own group. Rows with the same id and text are deduplicated to one.
    """
    key_column = temp_column_name()
    min_doc = F.min(struct("doc_id", "digest"))
    members = _assign_components(_Index.build(docs, params))
    canonical_keys = materialize(
        members.filter(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("group", "component_id")
        .agg(_row_key(min_doc["doc_id"], min_doc["digest"]).alias(key_column))
        .select(key_column)
    )
    keyed_docs = docs.withColumn(
        key_column, _row_key(col("doc_id"), _digest(whole_text()))
    )
    return (
        keyed_docs.dropDuplicates([key_column])
        .join(canonical_keys, key_column, "left_semi")
        .drop(key_column)
    )


def find_similar_pairs(
    docs: DataFrame, params: SimilarityParams = SimilarityParams()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from each input row to its text.

    A text is identified by the smallest ``doc_id`` among its exact duplicates. The pairs have ``left_id``,
    ``right_id``, ``overlap`` and ``jaccard``; the mapping has ``doc_id``, ``n_shingles`` and ``text_id``. A group of m
    near-duplicates produces about m * m / 2 pairs, so use :func:`find_similar_groups` if only the groups are needed.
    """
    index = _Index.build(docs, params)
    pairs = index.links(
        _cross_component_candidates(
            index.prefixes().withColumn("component", col("node"))
        )
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            index.texts.select(
                col("node").alias(side), col("text_id").alias(f"{side}_text")
            ),
            side,
        )
    id_columns = "left_text", "right_text"
    return (
        pairs.select(
            least(*id_columns).alias("left_id"),
            greatest(*id_columns).alias("right_id"),
            "overlap",
            "jaccard",
        ),
        join_lookup(index.members, index.texts, ["digest"], "copies").select(
            "doc_id", "n_shingles", "text_id"
        ),
    )


@dataclass(frozen=True)
class _Index:
    """Materialized intermediate tables for the similarity join.

    ``members`` holds each row's ``doc_id`` and text ``digest``. ``texts`` holds each distinct ``digest`` with a
    surrogate key (``node``), its smallest id (``text_id``), ``copies`` and ``n_shingles``. ``sets`` holds each ``node``
    that could have a match, with its ``size`` and the sorted ``ranks`` of its shared shingles. ``segments`` holds
    those ranks split by fragment.
    """

    similarity: SimilarityParams
    members: DataFrame
    texts: DataFrame
    sets: DataFrame
    segments: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, params: SimilarityParams) -> "_Index":
        df = docs.select("doc_id", whole_text().alias("text"))
        df = df.withColumns(
            {"digest": _digest(col("text")), "text_key": xxhash64("text")}
        )
        members = materialize(df.withColumn("bytes", octet_length("text")).drop("text"))
        flagged = _flag_singletons(df, members, params)

        candidates = flagged.filter(~col("alone")).select("digest", "text_id", "node")
        join_condition = (df["digest"] == candidates["digest"]) & df[
            "doc_id"
        ].eqNullSafe(candidates["text_id"])
        candidate_texts = df.join(
            broadcast_if_small(candidates), join_condition
        ).select("node", "text")
        shingled = materialize(
            add_shingles(candidate_texts.dropDuplicates(["node"]), params.words).select(
                "node", F.size("shingles").cast("bigint").alias("size"), "shingles"
            )
        )
        sets = materialize(
            _rank_shingles(shingled).filter(
                params.is_reached(_length("ranks"), col("size"))
            )
        )
        texts = flagged.join(
            shingled.select("node", col("size").alias("counted")), "node", "left"
        ).select(
            "digest",
            "node",
            "text_id",
            "copies",
            coalesce("counted", "size").alias("n_shingles"),
        )
        segments = materialize(_split_into_segments(sets, params.fragments))
        return cls(params, members.select("doc_id", "digest"), texts, sets, segments)

    def prefixes(self) -> DataFrame:
        """Return the prefix of each ``node``: every ``rank`` that could be the first it shares with a matching set.

        The overlap is bounded by the number of ranks from that position onward. ``reach`` is the size of the largest
        set that could still match under this bound. The nodes of a frequent rank are salted by ``shard``.
        """
        ratio, size = self.similarity.ratio, col("size")
        min_overlap = call_function(
            "div",
            size * ratio.numerator + ratio.denominator - 1,
            lit(ratio.denominator),
        )
        prefix = F.slice("ranks", 1, (_length("ranks") - min_overlap + 1).cast("int"))
        scaled_max_overlap = (col("shared") - col("place")) * (
            ratio.numerator + ratio.denominator
        )
        max_other_size = (
            call_function("div", scaled_max_overlap, lit(ratio.numerator)) - size
        )
        shard = pmod(F.hash("node"), _shard_count_for_rank(self.sets.sparkSession))
        return self.sets.select(
            "node",
            "size",
            _length("ranks").alias("shared"),
            posexplode(prefix).alias("place", "rank"),
        ).select(
            "rank", shard.alias("shard"), "node", "size", max_other_size.alias("reach")
        )

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their ``overlap`` and ``jaccard``.

        ``candidates`` has the columns ``left``, ``right`` and ``sizes``, the sum of the two set sizes.
        """
        left, right = (
            self.segments.toDF(side, "fragment", f"{side}_ranks")
            for side in ("left", "right")
        )
        partial_overlap = F.size(array_intersect("left_ranks", "right_ranks"))
        union_size = col("sizes") - col("overlap")
        candidates = materialize(candidates)
        degrees = materialize(
            candidates.unpivot([], ["left", "right"], "end", "node")
            .groupBy("end", "node")
            .count()
        )
        left_counts, right_counts = (
            degrees.filter(col("end") == side).select(col("node").alias(side), "count")
            for side in ("left", "right")
        )
        with_left = join_skewed(candidates, left, ["left"], left_counts)
        return materialize(
            join_skewed(with_left, right, ["right", "fragment"], right_counts)
            .groupBy("left", "right", "sizes")
            .agg(F.sum(partial_overlap).alias("overlap"))
            .filter(self.similarity.is_reached(col("overlap"), union_size))
            .select(
                "left",
                "right",
                "overlap",
                (col("overlap") / union_size).alias("jaccard"),
            )
        )


def _assign_components(index: _Index) -> DataFrame:
    """Return the index members with ``n_shingles``, a numeric ``group`` label and ``component_id``.

    The first pass compares sets with one hub per shingle, which connects a cluster of near-duplicates in linear time.
    The second pass verifies all candidate pairs still in different components, so no connecting edge is missed.
    """
    prefixes = index.prefixes()
    group = coalesce("component", "node")
    hub_components = connected_components(index.links(_hub_candidates(prefixes)))
    labels = materialize(
        index.sets.join(hub_components, "node", "left").select(
            "node", group.alias("component")
        )
    )
    cross_edges = index.links(
        _cross_component_candidates(prefixes.join(broadcast_if_small(labels), "node"))
    )
    components = merge_components(
        labels, connected_components(materialize(contract_edges(cross_edges, labels)))
    )

    texts = materialize(
        index.texts.join(components, "node", "left").withColumn("group", group)
    )
    min_ids = materialize(
        texts.groupBy("group").agg(
            F.min("text_id").alias("least_id"), count("*").alias("texts")
        )
    )
    labelled_texts = materialize(join_lookup(texts, min_ids, ["group"], "texts"))
    component_id = when(col("n_shingles") > 0, col("least_id")).otherwise(col("doc_id"))
    return join_lookup(index.members, labelled_texts, ["digest"], "copies").withColumn(
        "component_id", component_id
    )


def _flag_singletons(
    docs: DataFrame, members: DataFrame, params: SimilarityParams
) -> DataFrame:
    """Assign each distinct text a ``node`` id and flag it as ``alone`` if it provably matches no other text.

    The shingle set ``size`` is known for every flagged text.
    """
    text_bytes = members.agg(F.sum("bytes")).first()[0] or 0
    texts = members.groupBy("digest", "text_key").agg(
        F.min("doc_id").alias("text_id"), count("*").alias("copies")
    )
    can_match = params.is_reached(col("size") - col("private"), col("size"))
    return materialize(
        texts.join(
            count_unshared_shingles(docs, params.words, text_bytes), "text_key", "left"
        )
        .withColumn("size", col("size").cast("bigint"))
        .withColumns(
            {
                "node": monotonically_increasing_id(),
                "alone": coalesce(~can_match, lit(False)),
            }
        )
        .drop("text_key", "private")
    )


def _rank_shingles(shingled: DataFrame) -> DataFrame:
    """Encode each set's shared shingles as sorted ``ranks``: log-scaled frequency in the top byte, then the hash."""
    postings = shingled.select("node", "size", explode("shingles").alias("shingle"))
    frequencies = materialize(
        postings.groupBy("shingle")
        .agg(count("*").alias("texts"))
        .filter(col("texts") > 1)
    )
    frequency_bucket = least(floor(_STEPS * log2("texts")), lit(127))
    rank = shiftleft(frequency_bucket, _HASH_BITS) + shiftrightunsigned(
        "shingle", 64 - _HASH_BITS
    )
    return (
        join_salted(postings, frequencies, ["shingle"], "texts")
        .groupBy("node", "size")
        .agg(sort_array(collect_list(rank)).alias("ranks"))
    )


def _split_into_segments(sets: DataFrame, fragments: int) -> DataFrame:
    """Range-partition each set's ranks into rows of ``node``, ``fragment`` and ``ranks``.

    The pivots do not affect correctness. Using quantiles of one sampled rank per set balances the load.
    """
    sampled_rank = get("ranks", pmod(F.hash("node"), F.size("ranks")))
    quantiles = [i / fragments for i in range(fragments)]
    pivots = sorted(
        {
            0,
            *(sets.agg(percentile_approx(sampled_rank, quantiles)).first()[0] or [])[
                1:
            ],
        }
    )
    upper_bounds = [pivot - 1 for pivot in pivots[1:]] + [2**63 - 1]

    def filter_ranks(lower: int, upper: int) -> Column:
        return F.filter("ranks", lambda rank: rank.between(lower, upper))

    segments = posexplode(array(*map(filter_ranks, pivots, upper_bounds))).alias(
        "fragment", "ranks"
    )
    return sets.select("node", segments).filter(F.size("ranks") > 0)


def _hub_candidates(prefixes: DataFrame) -> DataFrame:
    """Pair each set with the hub of each rank in its prefix: the set with the most slack (``reach`` - ``size``)."""
    slack = least(col("reach") - col("size"), lit(2**30))
    priority = shiftleft(slack, 32) + F.hash("node")
    hubs = (
        _indexing_prefixes(prefixes)
        .groupBy("rank")
        .agg(
            *[
                max_by(name, priority).alias(f"other_{name}")
                for name in ("node", "size", "reach")
            ]
        )
    )
    return _filter_candidate_pairs(_join_by_rank(prefixes, hubs))


def _cross_component_candidates(prefixes: DataFrame) -> DataFrame:
    """Return all candidate pairs whose sets are in different components.

    Each set is first joined to one summary row per rank and component, so pairs within a component are never generated.
    """
    postings = _indexing_prefixes(prefixes).select(
        "rank",
        *[
            col(name).alias(f"other_{name}")
            for name in ("component", "shard", "node", "size", "reach")
        ],
    )
    summaries = postings.groupBy("rank", "other_component").agg(
        F.min("other_size").alias("least_size"),
        F.max("other_reach").alias("most_reach"),
        collect_set("other_shard").alias("other_shards"),
    )
    probes = (
        _join_by_rank(prefixes, summaries)
        .filter(col("component") != col("other_component"))
        .filter(
            (col("least_size") <= least("size", "reach"))
            & (col("size") <= col("most_reach"))
        )
        .withColumn("other_shard", explode("other_shards"))
    )
    pairs = probes.join(postings, ["rank", "other_component", "other_shard"])
    return _filter_candidate_pairs(pairs.filter(col("other_size") <= col("size")))


def _join_by_rank(prefixes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Perform a salted join on ``rank``, replicating each summary row to every shard of its rank."""
    shards = sequence(lit(0), _shard_count_for_rank(prefixes.sparkSession) - 1)
    return prefixes.join(
        summaries.withColumn("shard", explode(shards)), ["rank", "shard"]
    )


def _shard_count_for_rank(spark: SparkSession) -> Column:
    """Derive the shard count from the frequency encoded in ``rank``, so both join sides agree without a lookup."""
    frequency = F.pow(2, shiftright("rank", _HASH_BITS) / _STEPS)
    return least(ceil(frequency / _SHARD_TEXTS), lit(shuffle_partitions(spark))).cast(
        "int"
    )


def _indexing_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return the shorter prefixes used for the smaller set of a pair, whose ``reach`` must be at least its ``size``."""
    return prefixes.filter(col("reach") >= col("size"))


def _filter_candidate_pairs(pairs: DataFrame) -> DataFrame:
    within_size_bounds = (col("other_size") <= col("reach")) & (
        col("size") <= col("other_reach")
    )
    return (
        pairs.filter(within_size_bounds & (col("node") != col("other_node")))
        .select(
            least("node", "other_node").alias("left"),
            greatest("node", "other_node").alias("right"),
            (col("size") + col("other_size")).alias("sizes"),
        )
        .distinct()
    )


def _length(array_column: str) -> Column:
    return F.size(array_column).cast("bigint")


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _row_key(doc_id: Column, digest: Column) -> Column:
    return concat(digest, coalesce(doc_id.cast("string"), lit("")).cast("binary"))
