"""Embedding vectors as matrices of integers.

The vector operators compute with scaled integers, so that sums and comparisons come out the same
however Spark divides the rows. Scaled components may be up to ``LIMIT`` in size; with that bound
no sum over a vector of a few thousand components leaves 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMIT = 1 << 24


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """``id, vector`` and the ``others`` of rows whose vector is complete.

    Left out are missing and empty vectors, and those with a component that is missing, infinite
    or not a number. ``vector`` is an array of doubles.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return rows.where(finite & (F.size(vector) > 0)).select(
        F.col(f"`{id_col}`").alias("id"), vector.alias("vector"), *[F.col(f"`{c}`") for c in others]
    )


def scaled(vectors: pa.Array | np.ndarray, scale: int) -> np.ndarray:
    """One row of integers ``floor(scale * component)`` per vector.

    Vectors of different lengths, or components beyond ``LIMIT`` after scaling, raise ValueError.
    """
    if isinstance(vectors, np.ndarray):
        values = vectors
    else:
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
        lengths = np.asarray(vectors.value_lengths())
        if len(lengths) and (lengths != lengths[0]).any():
            raise ValueError("vectors of different lengths cannot be compared")
        values = flat.reshape(len(lengths), -1) if len(lengths) else np.zeros((0, 0))
    values = np.floor(values * scale)
    if values.size and np.abs(values).max() > LIMIT:
        raise ValueError(f"a component times {scale} is beyond {LIMIT}")
    return values.astype(np.int64)


def collected(vectors: DataFrame, scale: int) -> np.ndarray:
    """The scaled vectors of a small frame on the driver, in the frame's order."""
    return scaled(np.array([row["vector"] for row in vectors.select("vector").collect()]), scale)
