"""Build shingle sets and count the shingles that are unique to each text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tallyloom.llm.batches import (
    add_columns,
    split_batch_by_bytes,
    sizes_to_offsets,
    run_starts,
    split_bytes,
    unpack,
    whole_text,
)
from tallyloom.llm.words import hash_ngrams, split_words
from tallyloom.session import shuffle_partitions

# Target bytes of input text per map-side combine batch and per hash bucket (``fragment``).
_TEXT_BYTES = 16 << 20

# A posting maps a shingle to a text and that text's shingle set size. Size 0 marks a shingle shared by several texts.
_POSTING_DTYPES = {"shingle": np.int64, "text_key": np.int64, "size": np.int32}
_COUNT_DTYPES = {"text_key": np.int64, "size": np.int32, "private": np.int32}

Columns = dict[str, np.ndarray]


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit word n-gram hashes in one flat array, and the number of hashes per text."""
    words = split_words(texts)
    hashes, counts = hash_ngrams(words.hashes(), words.sizes, n)
    offsets = sizes_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_run_start = np.zeros(len(hashes) + 1, bool)
    is_run_start[run_starts(hashes)] = is_run_start[offsets] = True
    distinct_indices = np.flatnonzero(is_run_start[:-1])
    return hashes[distinct_indices].view(np.int64), np.diff(
        np.searchsorted(distinct_indices, offsets)
    )


def add_shingles(docs: DataFrame, n: int) -> DataFrame:
    """Add a ``shingles`` array column with each document's hashes from :func:`shingle_sets`."""

    def compute_shingles(texts: pa.Array) -> list[pa.Array]:
        hashes, sizes = shingle_sets(texts, n)
        return [pa.ListArray.from_arrays(sizes_to_offsets(sizes), hashes)]

    return add_columns(docs, compute_shingles, "shingles array<bigint>", whole_text())


def count_unshared_shingles(texts: DataFrame, n: int, text_bytes: int) -> DataFrame:
    """Return, per ``text_key``, the shingle set ``size`` and ``private``, a lower bound on its unshared shingles.

    ``texts`` has a ``text`` column totalling ``text_bytes`` bytes, and its hash ``text_key``. Texts whose lower
    bound is 0 are omitted. Only the upper half of the hash range is counted, which halves the shuffle and still
    proves most texts unique; the range is partitioned into buckets that each fit in a task. Postings are combined
    map-side, so even a shingle that occurs in every text shuffles only one posting per batch.
    """
    num_partitions = shuffle_partitions(texts.sparkSession)
    num_buckets = max(num_partitions, text_bytes // _TEXT_BYTES)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_bytes(batch, _TEXT_BYTES):
                yield _pack(
                    _combine_postings(_build_postings(chunk, n)), "shingle", num_buckets
                )

    def count_unshared(bucket: pa.Table) -> pa.Table:
        postings = _combine_postings(_unpack(bucket, _POSTING_DTYPES))
        unshared = {
            name: postings[name][postings["size"] > 0] for name in ("text_key", "size")
        }
        counts = _sum_by_text(unshared | {"private": np.ones_like(unshared["size"])})
        return pa.table(_pack(counts, "text_key", num_buckets))

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        return pa.table(_sum_by_text(_unpack(partial_counts, _COUNT_DTYPES)))

    def group_by_bucket(packed: DataFrame) -> GroupedData:
        return packed.repartitionById(num_partitions, "fragment").groupBy("fragment")

    postings = texts.select("text_key", "text").mapInArrow(
        emit_postings, _packed_schema(_POSTING_DTYPES)
    )
    partial_counts = group_by_bucket(postings).applyInArrow(
        count_unshared, _packed_schema(_COUNT_DTYPES)
    )
    return group_by_bucket(partial_counts).applyInArrow(
        merge_counts, "text_key bigint, size int, private int"
    )


def _build_postings(batch: pa.RecordBatch, n: int) -> Columns:
    chunk_postings = []
    for chunk in split_batch_by_bytes(batch):
        shingles, sizes = shingle_sets(chunk["text"], n)
        text_indices = np.repeat(np.arange(len(sizes)), sizes)[shingles >= 0]
        chunk_postings.append(
            (
                shingles[shingles >= 0],
                chunk["text_key"].to_numpy()[text_indices],
                sizes.astype(np.int32)[text_indices],
            )
        )
    return dict(zip(_POSTING_DTYPES, map(np.concatenate, zip(*chunk_postings))))


def _combine_postings(postings: Columns) -> Columns:
    """Deduplicate postings by shingle, marking shared shingles with size 0.

    Input order is preserved so that each text's postings stay contiguous and compress well.
    """
    order = np.argsort(postings["shingle"])
    starts = run_starts(postings["shingle"][order])
    keys = postings["text_key"][order]
    is_shared = np.minimum.reduceat(keys, starts) != np.maximum.reduceat(keys, starts)
    # A posting already marked as shared retains only one text key, so comparing keys is not enough.
    is_shared |= np.minimum.reduceat(postings["size"][order], starts) == 0
    sizes = postings["size"].copy()
    sizes[order[starts[is_shared]]] = 0
    distinct_indices = np.sort(order[starts])
    return {
        name: values[distinct_indices]
        for name, values in (postings | {"size": sizes}).items()
    }


def _sum_by_text(counts: Columns) -> Columns:
    keys, first_indices, text_indices = np.unique(
        counts["text_key"], return_index=True, return_inverse=True
    )
    unshared_counts = np.bincount(text_indices, counts["private"], len(keys)).astype(
        np.int32
    )
    return {
        "text_key": keys,
        "size": counts["size"][first_indices],
        "private": unshared_counts,
    }


def _pack(columns: Columns, hash_col: str, num_buckets: int) -> pa.RecordBatch:
    """Bucket entries by ``hash_col`` and pack each bucket into one row to avoid Spark's per-row overhead."""
    bucket_ids = ((columns[hash_col] >> 31 & 0xFFFFFFFF) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = run_starts(bucket_ids[order])
    packed = {
        name: split_bytes(values[order], np.append(starts, len(order)))
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"fragment": bucket_ids[order[starts]].astype(np.int32), **packed}
    )


def _unpack(packed: pa.Table, dtypes: dict[str, type]) -> Columns:
    return {name: unpack(packed[name], dtype) for name, dtype in dtypes.items()}


def _packed_schema(dtypes: dict[str, type]) -> str:
    return ", ".join(["fragment int", *(f"{name} binary" for name in dtypes)])
