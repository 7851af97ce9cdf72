"""Steps shared by the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str | Column) -> Column:
    """Whether a vector is there, has only finite entries and a length below 2^24.

    The last bound keeps every inner product of vectors in 1/64 steps within
    64 bits. A missing or non-finite entry makes the length missing or too
    large, so one comparison covers all cases.
    """
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return F.coalesce(squares < float(1 << 48), F.lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector; shorter vectors are followed by zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), entries.dtype)
    out[np.arange(width) < sizes[:, None]] = entries
    return out
