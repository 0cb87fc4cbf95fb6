"""Sequence packing for training, keeping similar documents adjacent.

Each document gets a Hilbert curve key computed from a projection of its token counts. Documents are range-partitioned
and sorted by that key, concatenated, and split into fixed-length sequences.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tallyloom.llm.batches import (
    add_columns,
    split_batch_by_bytes,
    sizes_to_offsets,
    expand_ranges,
    flatten_bytes,
    split_bytes,
    unpack,
    whole_text,
)
from tallyloom.llm.hilbert import hilbert_keys
from tallyloom.llm.tokens import Encoder
from tallyloom.operators.scans import with_running_totals
from tallyloom.workspace import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PASSTHROUGH_COLUMNS = ["doc_id", "doc_tokens", "curve_key"]

# Computing a Hilbert key takes tens of kilobytes of memory per document, regardless of its length.
_DOCUMENT_BATCH_SIZE = 1000


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    sequence_length: int = 2048,
    dimensions: int = 6,
) -> DataFrame:
    """Split documents into segments that fill sequences of ``sequence_length`` tokens (the last may be shorter).

    Each document is its token ids followed by ``eos_id``, so a null or empty text has one token. Each segment has:

    * ``doc_id``, ``doc_tokens``, ``curve_key``: the document's id, token count and Hilbert key;
    * ``start``, ``length``: the segment's token offset within the document, and its token count;
    * ``sequence_id``, ``offset``: the zero-based sequence index, and the segment's token offset within the sequence;
    * ``ids``: the token ids, as little-endian unsigned 32-bit integers.

    Documents with equal keys, such as duplicates, are ordered by id. Duplicate rows and rows with a null id are
    packed like any other. Other columns are dropped. Each text is tokenized once, and only keys and lengths are
    sorted.
    """
    if sequence_length < 1 or not 1 <= dimensions <= 31:
        raise ValueError(
            "the sequence length must be positive, and there must be 1 to 31 dimensions"
        )
    encoder = Encoder(tokenizer_file)
    # Until documents are split, store and shuffle token ids in the smallest dtype that fits the vocabulary.
    storage_dtype = np.min_scalar_type(max(encoder.greatest_id, eos_id))
    tokenized = _tokenize(docs, encoder, eos_id, storage_dtype, dimensions)
    tokenized = materialize(tokenized.withColumn("row", monotonically_increasing_id()))
    sort_cols = ["curve_key", "doc_id", "doc_tokens", "row"]
    doc_ends = with_running_totals(
        tokenized.select(*sort_cols), [], sort_cols, end=col("doc_tokens")
    ).select("row", "end")

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_batch_by_bytes(batch):
                yield _split_at_sequence_boundaries(
                    sub_batch, storage_dtype, sequence_length
                )

    positioned = tokenized.join(doc_ends.hint("shuffle_hash"), "row").drop("row")
    position_ddl = "start bigint, length bigint, sequence_id bigint, offset bigint"
    return positioned.mapInArrow(
        split_documents,
        f"{positioned.select(*_PASSTHROUGH_COLUMNS).schema.toDDL()}, {position_ddl}, ids binary",
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one training row per sequence: ``sequence_id``, segment ``doc_ids`` and ``lengths``, and ``input_ids``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """

    def pad_sequences(packed: pa.Array) -> Sequence:
        data, offsets = flatten_bytes(packed)
        sequences = np.split(
            data.view(_TOKEN_ID_DTYPE).astype(np.int32),
            offsets[1:-1] // _TOKEN_ID_DTYPE.itemsize,
        )
        pad_sizes = [
            0 if len(ids).bit_count() == 1 else sequence_length - len(ids)
            for ids in sequences
        ]
        return [
            [
                np.pad(ids, (0, pad_size), constant_values=pad_id)
                for ids, pad_size in zip(sequences, pad_sizes)
            ]
        ]

    sorted_segments = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return add_columns(
        segments.groupBy("sequence_id").agg(sorted_segments),
        pad_sequences,
        "input_ids array<int>",
        ids,
    ).select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        "input_ids",
    )


def _tokenize(
    docs: DataFrame,
    encoder: Encoder,
    eos_id: int,
    storage_dtype: np.dtype,
    dimensions: int,
) -> DataFrame:
    def tokenize_batch(texts: pa.Array) -> Sequence:
        ids, offsets = encoder.encode(texts)
        offset_groups = [
            offsets[start : start + _DOCUMENT_BATCH_SIZE + 1]
            for start in range(0, len(texts), _DOCUMENT_BATCH_SIZE)
        ]
        keys = [
            hilbert_keys(ids[group[0] : group[-1]], np.diff(group), dimensions)
            for group in offset_groups
        ]
        documents = split_bytes(
            np.insert(ids.astype(storage_dtype), offsets[1:], eos_id),
            offsets + np.arange(len(offsets)),
        )
        return documents, np.diff(offsets) + 1, np.concatenate(keys)

    schema = "document binary, doc_tokens bigint, curve_key bigint"
    return add_columns(
        docs.select("doc_id", "text"), tokenize_batch, schema, whole_text()
    ).drop("text")


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, storage_dtype: np.dtype, sequence_length: int
) -> pa.RecordBatch:
    """Split each ``document`` at sequence boundaries, using its ``end`` offset in the global token stream."""
    doc_ends = batch["end"].to_numpy()
    doc_starts = doc_ends - batch["doc_tokens"].to_numpy()
    n_segments = (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    doc_idx = np.repeat(np.arange(len(doc_ends)), n_segments)
    sequence_ids = expand_ranges(doc_starts // sequence_length, n_segments)
    segment_starts = np.maximum(doc_starts[doc_idx], sequence_ids * sequence_length)
    lengths = (
        np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * sequence_length)
        - segment_starts
    )
    return pa.record_batch(
        {
            **{name: batch[name].take(doc_idx) for name in _PASSTHROUGH_COLUMNS},
            "start": segment_starts - doc_starts[doc_idx],
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": segment_starts % sequence_length,
            "ids": split_bytes(
                unpack(batch["document"], storage_dtype).astype(_TOKEN_ID_DTYPE),
                sizes_to_offsets(lengths),
            ),
        }
    )
