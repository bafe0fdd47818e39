"""Vectors as whole numbers, in the form that numeric code inside tasks reads."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Inner products and squared distances of smaller components fit into 64 bits.
LARGEST = 1 << 28


def scale_vectors(rows: DataFrame, vector_col: str, scale: int = 256) -> DataFrame:
    """Keep rows whose vector has only finite components, and turn each component x into ``floor(scale * x)``.

    A null vector, a null, infinite or not-a-number component, and a scaled
    component of 2**28 or more drop the row. An empty vector stays.
    """
    vector = F.col(f"`{vector_col}`")
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return rows.where(usable).withColumn(vector_col, whole)


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    flat = np.asarray(vectors.flatten(), dtype=np.int32)
    lengths = np.diff(np.asarray(vectors.offsets))
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(vectors), width), np.int32)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64  # floating point is faster, and exact up to 2**53
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
