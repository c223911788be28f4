"""Helpers for validating embedding columns and converting them to matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(vector: Column | str, scale: float = 1.0) -> Column:
    """Return whether the vector is non-null and every component is finite after scaling."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double") * scale) < math.inf),
        F.lit(False),
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width))
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
