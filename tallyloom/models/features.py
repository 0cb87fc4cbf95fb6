"""Feature hashing of survey answers into sparse binary vectors.

The vectors match the output of Spark's ``HashingTF`` on ``question=answer`` tokens, so a saved pipeline can also score
tokens. However, building and hashing a token for every answer in every row costs more than training itself, so this
module splits a whole Arrow batch at a time and hashes each distinct answer only once.
"""

import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from tallyloom.layout import LIST_SEPARATOR, MISSING

_PADDING = "".join(map(chr, range(0x21)))
_SEED, _MASK = 42, 0xFFFFFFFF


def hash_answers(
    df: DataFrame,
    scalar_cols: Sequence[str],
    list_cols: Sequence[str],
    num_features: int,
) -> DataFrame:
    """Replace ``scalar_cols`` (strings) and ``list_cols`` (delimited strings) with a sparse ``features`` vector."""
    input_cols = [*scalar_cols, *list_cols]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_indices = [
                np.arange(len(batch)) * num_features
                + _feature_indices(name, batch[name], num_features)
                for name in scalar_cols
            ]
            flat_indices += [
                _item_flat_indices(name, batch[name], num_features)
                for name in list_cols
            ]
            vectors = _to_sparse_vectors(
                np.concatenate(flat_indices), len(batch), num_features
            )
            yield batch.append_column("features", vectors).drop_columns(input_cols)

    schema = StructType(
        [*df.drop(*input_cols).schema, StructField("features", VectorUDT())]
    )
    sanitized_cols = {
        name: make_valid_utf8(coalesce(name, lit(""))) for name in list_cols
    }
    return df.withColumns(sanitized_cols).mapInArrow(encode_batches, schema)


def _item_flat_indices(
    question: str, answers: pa.Array, num_features: int
) -> np.ndarray:
    """Return ``row * num_features + feature_index`` for each trimmed list item other than ``''`` and ``NA``."""
    item_lists = pc.split_pattern(answers, LIST_SEPARATOR)
    encoded = item_lists.flatten().dictionary_encode()
    items = pc.ascii_trim(encoded.dictionary, _PADDING)
    codes = encoded.indices.to_numpy()
    is_missing = pc.is_in(items, pa.array(["", MISSING], items.type)).to_numpy(
        zero_copy_only=False
    )
    flat_indices = (
        pc.list_parent_indices(item_lists).to_numpy() * num_features
        + _feature_indices(question, items, num_features)[codes]
    )
    return flat_indices[~is_missing[codes]]


def _feature_indices(question: str, answers: pa.Array, num_features: int) -> np.ndarray:
    """Return the feature index of each answer. A null hashes to the seed."""
    encoded = answers.dictionary_encode()
    hashes = [
        _murmur3(f"{question}={answer}") for answer in encoded.dictionary.to_pylist()
    ]
    return (np.array([*hashes, _SEED], np.int64) % num_features)[
        encoded.indices.fill_null(-1).to_numpy()
    ]


def _to_sparse_vectors(
    flat_indices: np.ndarray, num_rows: int, num_features: int
) -> pa.Array:
    """Build the sparse row vectors of a binary matrix with ones at ``flat_indices``."""
    flat_indices = np.sort(flat_indices)
    flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
    offsets = np.searchsorted(
        flat_indices, np.arange(num_rows + 1) * num_features
    ).astype(np.int32)
    vector_type = to_arrow_type(VectorUDT.sqlType())
    indices = pa.ListArray.from_arrays(
        offsets,
        (flat_indices % num_features).astype(np.int32),
        vector_type["indices"].type,
    )
    values = pa.ListArray.from_arrays(
        offsets, np.ones(len(flat_indices)), vector_type["values"].type
    )
    is_dense = np.zeros(num_rows, np.int8)
    sizes = np.full(num_rows, num_features, np.int32)
    return pa.StructArray.from_arrays(
        [is_dense, sizes, indices, values], fields=list(vector_type)
    )


@lru_cache(maxsize=2**16)
def _murmur3(token: str) -> int:
    """Return the signed 32-bit MurmurHash3 of ``token``."""

    def rotate_left(value: int, bits: int) -> int:
        value &= _MASK
        return (value << bits | value >> 32 - bits) & _MASK

    data, state = token.encode(), _SEED
    for block_index, (block,) in enumerate(
        struct.iter_unpack("<I", data + bytes(-len(data) % 4))
    ):
        state ^= rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593 & _MASK
        if block_index < len(data) // 4:
            state = rotate_left(state, 13) * 5 + 0xE6546B64 & _MASK
    state ^= len(data)
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * multiplier & _MASK
    return state - (state >> 31 << 32)
