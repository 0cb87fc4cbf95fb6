"""Run NumPy kernels over text columns in size-limited Arrow batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Kernels need tens of bytes of working memory per byte of text.
BATCH_BYTES = 2 << 20


def whole_text(column: str = "text") -> Column:
    """Prepare text for kernels by replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def add_columns(
    df: DataFrame, kernel: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` without a shuffle, replacing existing columns of the same name.

    ``kernel`` takes one Arrow array per input and returns one array or list per output column. Only the input
    columns are serialized to the Python workers.
    """
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(fields))

    def apply_kernel(rows: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(arrow_fields))]
        for batch in split_batch_by_bytes(pa.RecordBatch.from_struct_array(rows)):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(kernel(*batch.columns), arrow_fields)
            ]
            results.append(pa.StructArray.from_arrays(columns, fields=arrow_fields))
        return pa.concat_arrays(results)

    result_col = temp_column_name()
    input_struct = struct(
        *[column.alias(f"input_{i}") for i, column in enumerate(inputs)]
    )
    computed = df.withColumn(
        result_col, arrow_udf(apply_kernel, fields)(input_struct)
    ).drop(*fields.names)
    # The generator blocks predicate pushdown on the new columns, which would otherwise run the kernel twice.
    return computed.select("*", inline(array(result_col))).drop(result_col)


def split_batch_by_bytes(
    batch: pa.RecordBatch, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of string or binary data. An oversized row gets its own slice."""
    row_sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    for row_slice in slices_by_size(row_sizes, max_bytes):
        yield batch[row_slice]


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    end_offsets, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + max_size, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def chunk_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into chunks that reach ``target_size``. The last chunk may be smaller."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the items between each pair of consecutive offsets into one binary value."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(values: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode binary values packed by :func:`split_bytes` into a flat NumPy array."""
    chunks = values.chunks if isinstance(values, pa.ChunkedArray) else [values]
    return np.concatenate([flatten_bytes(chunk)[0] for chunk in chunks]).view(dtype)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
