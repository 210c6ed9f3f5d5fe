"""Embedding columns as numpy matrices inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

COMPONENTS_AT_ONCE = 1 << 20


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and their vectors as a matrix, about a million components at a time.

    Vectors of different lengths come in different matrices. Rows that are NULL, empty or hold
    NULL, NaN or infinite components are left out.
    """
    offsets = column.offsets.to_numpy().astype(np.int64)
    values = column.values.to_numpy(zero_copy_only=False)
    lengths = np.where(column.is_null().to_numpy(zero_copy_only=False), 0, np.diff(offsets))
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        step = max(1, COMPONENTS_AT_ONCE // int(length))
        for a in range(0, len(rows), step):
            part = rows[a:a + step]
            matrix = values[offsets[part][:, None] + np.arange(length)]
            finite = np.isfinite(matrix).all(axis=1)
            if finite.any():
                yield part[finite], matrix[finite]
