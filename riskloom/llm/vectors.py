"""Embedding columns as numpy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(embedding: Column) -> Column:
    """Whether a vector is present and holds only finite numbers."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(embedding.isNotNull() & ~bad, F.lit(False))


def dimensions(vectors: DataFrame) -> int:
    """Length of the longest vector; shorter ones count as ending in zeros."""
    return max(1, vectors.agg(F.max(F.size("embedding"))).first()[0] or 1)


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """One float64 row of ``width`` numbers for each vector."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(flat) == len(sizes) * width:
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out
