"""Vectors of an Arrow batch as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def usable_matrices(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per vector length, the row ids and the matrix of the usable vectors.

    Left out: rows with a null id, null vectors, and vectors holding null or
    non-finite components.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    lengths = np.where(ids.is_valid().to_numpy(zero_copy_only=False), lengths, -1)
    for length in np.unique(lengths[lengths > 0]):
        rows = pa.array(np.flatnonzero(lengths == length))
        matrix = vectors.take(rows).flatten().cast(pa.float64()).to_numpy(
            zero_copy_only=False).reshape(len(rows), length)
        finite = np.isfinite(matrix).all(1)
        yield ids.take(rows).to_numpy(zero_copy_only=False)[finite], matrix[finite]
