"""Multi-hot encoding for the NumPy kernels that score one Arrow batch at a time."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def multi_hot_encode(sets: pa.ListArray, vocabulary: list[str]) -> np.ndarray:
    """Return a binary matrix with one row per set and one column per vocabulary term, ignoring unknown items."""
    col_indices = (
        pc.index_in(sets.flatten(), pa.array(vocabulary, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    row_indices = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    matrix = np.zeros((len(sets), len(vocabulary)))
    matrix[row_indices[col_indices >= 0], col_indices[col_indices >= 0]] = 1
    return matrix
