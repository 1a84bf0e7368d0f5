"""Embedding vectors as exact integers, in columns and in matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_vectors(vector: Column, scale: int) -> Column:
    """Every component as ``floor(scale * component)``; null for vectors with null or non-finite components."""
    wide = F.transform(vector, lambda c: c.cast("double"))
    bad = F.exists(wide, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~bad, F.transform(wide, lambda c: F.floor(c * float(scale)).cast("bigint")))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    lengths, flat = vectors.value_lengths().to_numpy(zero_copy_only=False), vectors.flatten().to_numpy()
    out = np.zeros((len(vectors), lengths.max(initial=0)), dtype=flat.dtype)
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return out
