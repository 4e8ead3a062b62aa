"""Vector columns of Arrow batches as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there and all of its components are numbers; not-a-number counts as above infinity."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False))


def by_length(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Length -> (row numbers, matrix in double precision) of a column whose vectors are all finite."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.array(vectors.value_lengths(), dtype=np.int64)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    begins = np.cumsum(sizes) - sizes
    found = {n: np.flatnonzero(sizes == n) for n in np.unique(sizes).tolist()}
    return {n: (rows, flat[begins[rows][:, None] + np.arange(n)]) for n, rows in found.items()}
