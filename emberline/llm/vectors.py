"""Embedding columns as matrices of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LARGEST = 1 << 28  # products of two such components still add up in 64 bits


def whole_vectors(column: pa.Array, scale: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """The positions of usable vectors and ``floor(scale * component)`` of each, one row a vector.

    Vectors that are null or empty, hold a null or a component that is not finite,
    or one of ``2 ** 28 / scale`` or more in size, are not usable. Shorter vectors
    count as ending in zeros.
    """
    sizes = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    with np.errstate(invalid="ignore", over="ignore"):
        values = np.floor(values * scale)
        usable = (sizes > 0) & (np.bincount(owner[~(np.abs(values) < _LARGEST)], minlength=len(sizes)) == 0)
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))))
    matrix[owner, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    rows = np.flatnonzero(usable)
    return rows, matrix[rows]


def of_width(matrix: np.ndarray, width: int) -> np.ndarray:
    """``matrix`` with columns of zeros added up to ``width``."""
    return np.pad(matrix, ((0, 0), (0, max(0, width - matrix.shape[1]))))
