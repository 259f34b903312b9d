"""Convert between Arrow columns of equal-length arrays and NumPy matrices without going through Python objects."""

import numpy as np
import pyarrow as pa


def as_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow list column to a matrix with one row per array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
