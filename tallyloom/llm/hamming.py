"""Exact nearest neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into m segments, each with its own hash table. Step t of a search probes table t mod m at radius
t div m. Any code not found in steps 0 to t differs from the query in more than t bits, so the search can stop as
soon as the k-th smallest verified distance is at most t.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, length, lit, pmod, sequence, xxhash64

from tallyloom.llm.batches import (
    add_columns,
    slices_by_size,
    sizes_to_offsets,
    expand_ranges,
    split_bytes,
    unpack,
)
from tallyloom.operators.ordering import top_k_per_group
from tallyloom.workspace import materialize

# Maximum number of probes or candidates that a task holds in memory at once.
_WORKING_SET_SIZE = 1 << 20

# Each match is packed into one integer, with the code's index in these low bits and its distance in the high bits.
_INDEX_BITS = 32
_NO_NEIGHBOR = np.iinfo(np.int64).max


def add_sign_codes(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Add a binary ``code`` column with one bit per element, set if it is positive, zero-padded to whole bytes.

    Null and NaN elements are encoded as 0. A null or empty vector produces an empty code.
    """

    def encode_batch(embeddings: pa.Array) -> list[pa.Array]:
        sizes = embeddings.value_lengths().fill_null(0).to_numpy()
        byte_offsets = sizes_to_offsets(-(-sizes // 8))
        bits = np.zeros(8 * byte_offsets[-1], bool)
        bits[expand_ranges(8 * byte_offsets[:-1], sizes)] = (
            embeddings.flatten().to_numpy(zero_copy_only=False) > 0
        )
        return [split_bytes(np.packbits(bits), byte_offsets)]

    return add_columns(vectors, encode_batch, "code binary", col(column))


def find_nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    block_rows: int = 1_000_000,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours: ``query_id``, ``rank`` (from 1), ``neighbor_id`` and ``distance``.

    Both inputs need an integer id and a binary ``code``. Neighbours are ranked by Hamming distance, with ties broken
    by the smaller id. A query that is also in the corpus matches itself. Only codes of equal length are compared.
    Rows with a null id or a null or empty code are dropped, and duplicate rows count once. An id with several codes
    is ranked, or queried, once per code.

    The corpus is hash-partitioned into shards and the queries into blocks, each of at most roughly ``block_rows``
    rows. Each task indexes one shard and searches it for one block, and the per-shard top-k results are then merged.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(_distinct_valid_codes(queries, id_column))
    # Only the k smallest ids per code can appear in a result, and identical queries need only one search.
    corpus = materialize(
        top_k_per_group(
            _distinct_valid_codes(corpus, id_column), ["code"], ["id"], k
        ).drop("place")
    )
    min_splits = math.ceil(
        math.sqrt(corpus.sparkSession.sparkContext.defaultParallelism)
    )
    num_shards, num_blocks = (
        max(min_splits, math.ceil(df.count() / block_rows)) for df in (corpus, queries)
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    group_keys = ["width", "shard", "block"]
    shard_results = (
        _partition_and_replicate(
            queries.select("code").distinct(), "block", num_blocks, "shard", num_shards
        )
        .groupBy(*group_keys)
        .cogroup(
            _partition_and_replicate(
                corpus, "shard", num_shards, "block", num_blocks
            ).groupBy(*group_keys)
        )
        .applyInArrow(search, "code binary, neighbor_id bigint, distance int")
    )
    nearest = top_k_per_group(shard_results, ["code"], ["distance", "neighbor_id"], k)
    return queries.join(materialize(nearest), "code").select(
        col("id").alias("query_id"),
        col("place").alias("rank"),
        "neighbor_id",
        "distance",
    )


def _distinct_valid_codes(df: DataFrame, id_column: str) -> DataFrame:
    codes = df.select(col(id_column).cast("bigint").alias("id"), "code")
    return codes.filter(col("id").isNotNull() & (length("code") > 0)).distinct()


def _partition_and_replicate(
    codes: DataFrame,
    partition_column: str,
    num_partitions: int,
    replica_column: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each code to a hash partition and replicate it once per partition on the other side of the cogroup."""
    return codes.select(
        "*",
        length("code").alias("width"),
        pmod(xxhash64("code"), lit(num_partitions)).cast("int").alias(partition_column),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_column),
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard, k = shard.sort_by("id"), min(k, shard.num_rows)
    neighbor_idx = distances = np.zeros(0, np.int64)
    if block.num_rows and shard.num_rows:
        queries, codes = (
            unpack(table["code"], np.uint8).reshape(table.num_rows, -1)
            for table in (block, shard)
        )
        neighbor_idx, distances = MultiIndex(codes).search(queries, k)
    return pa.table(
        {
            "code": block["code"].take(np.repeat(np.arange(block.num_rows), k)),
            "neighbor_id": shard["id"].take(neighbor_idx.ravel()),
            "distance": distances.ravel().astype(np.int32),
        }
    )


class MultiIndex:
    """An index of codes, given as rows of bytes, with one hash table per segment of about log2(len(codes)) bits."""

    def __init__(self, codes: np.ndarray):
        num_bits = 8 * codes.shape[1]
        self.words = _as_words(codes)
        self.segments = np.array_split(
            np.arange(num_bits), math.ceil(num_bits / len(codes).bit_length())
        )
        self.tables = []
        for segment in self.segments:
            keys = _segment_keys(codes, segment)
            self.tables.append(
                (
                    np.argsort(keys),
                    sizes_to_offsets(np.bincount(keys, minlength=1 << len(segment))),
                )
            )
        self.verified = 0

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of each query's ``k`` nearest codes, breaking ties by the lower index."""
        words = _as_words(queries)
        top_k = np.full((len(queries), k), _NO_NEIGHBOR)
        active, step = np.arange(len(queries)), 0
        while len(active):
            radius, table_idx = divmod(step, len(self.tables))
            for query_idx, candidates in self._probe(
                table_idx, radius, queries[active]
            ):
                query_idx = active[query_idx]
                distances = np.bitwise_count(
                    words[query_idx] ^ self.words[candidates]
                ).sum(axis=1, dtype=np.int64)
                _merge_top_k(top_k, query_idx, (distances << _INDEX_BITS) | candidates)
                self.verified += len(candidates)
            active = active[top_k[active, -1] >> _INDEX_BITS > step]
            step += 1
        return top_k & ((1 << _INDEX_BITS) - 1), top_k >> _INDEX_BITS

    def _probe(
        self, table_idx: int, radius: int, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and code indices for all pairs whose segments differ in exactly ``radius`` bits."""
        segment, (code_idx, bucket_offsets) = (
            self.segments[table_idx],
            self.tables[table_idx],
        )
        keys = _segment_keys(queries, segment)
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(1 << len(segment))) == radius
        )
        for query_slice in slices_by_size(
            np.full(len(keys), len(flip_masks)), _WORKING_SET_SIZE
        ):
            probes = (keys[query_slice, None] ^ flip_masks).ravel()
            query_idx = np.repeat(
                np.arange(query_slice.start, query_slice.stop), len(flip_masks)
            )
            starts = bucket_offsets[probes]
            sizes = bucket_offsets[probes + 1] - bucket_offsets[probes]
            for chunk in slices_by_size(sizes, _WORKING_SET_SIZE):
                yield np.repeat(query_idx[chunk], sizes[chunk]), code_idx[
                    expand_ranges(starts[chunk], sizes[chunk])
                ]


def _merge_top_k(top_k: np.ndarray, query_idx: np.ndarray, matches: np.ndarray) -> None:
    """Merge matches into each query's sorted row of ``top_k``, deduplicating codes found through several tables."""
    k = top_k.shape[1]
    is_better = matches < top_k[query_idx, -1]
    changed_idx = np.unique(query_idx[is_better])
    query_idx = np.concatenate([query_idx[is_better], np.repeat(changed_idx, k)])
    matches = np.concatenate([matches[is_better], top_k[changed_idx].ravel()])
    order = np.lexsort((matches, query_idx))
    query_idx = query_idx[order]
    matches = matches[order]
    is_distinct = (np.diff(query_idx, prepend=-1) != 0) | (
        np.diff(matches, prepend=0) != 0
    )
    query_idx = query_idx[is_distinct]
    matches = matches[is_distinct]
    ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    top_k[query_idx[ranks < k], ranks[ranks < k]] = matches[ranks < k]


def _as_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)


def _segment_keys(codes: np.ndarray, segment: np.ndarray) -> np.ndarray:
    keys = np.zeros(len(codes), np.int64)
    for bit in segment.tolist():
        keys = (keys << 1) | ((codes[:, bit // 8] >> (bit % 8)) & 1)
    return keys
