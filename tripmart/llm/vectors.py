"""Reading vector columns in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def usable_rows(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions and values (as doubles) of the vectors that can be compared.

    Left out are null and empty vectors and those with a null or non-finite component.
    """
    rows, values = [], []
    for i, vector in enumerate(column):
        if not vector.is_valid or not len(vector.values) or vector.values.null_count:
            continue
        found = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
        if np.isfinite(found).all():
            rows.append(i)
            values.append(found)
    return np.array(rows, dtype=np.int64), values


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column without nulls as a matrix; shorter vectors are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 1))
    flat = column.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(column.offsets.to_numpy())
    width = int(lengths.max())
    if (lengths == width).all():
        return flat.reshape(len(column), width)
    out = np.zeros((len(column), width), dtype=flat.dtype)
    out[np.arange(width) < lengths[:, None]] = flat
    return out
