"""Whitened embeddings: principal components scaled to unit variance and free of correlation.

The covariance comes from exact sums of integer products. The values of each dimension are shifted
to start at zero and cut into bit planes, and 64 rows of a plane fit one machine word. The product
sum of two dimensions is then a weighted count of the bits that their planes have in common. The
sums of all tasks are added up and centred as integers, so that large means cost no precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiwarehouse.llm.vectors import scaled, usable_vectors

SCALE = 64
BLOCK_ROWS = 8192
EXACT = "decimal(38,0)"


def bit_planes(values: np.ndarray) -> np.ndarray:
    """The planes of non-negative ``values`` (rows, dimensions), as words of 64 rows each.

    The result has the shape (planes, dimensions, words), the lowest bits first.
    """
    rows, dims = values.shape
    filled = np.zeros((dims, -(-rows // 64) * 64), dtype=np.int64)
    filled[:, :rows] = values.T
    planes = int(values.max(initial=0)).bit_length()
    bits = [np.packbits(((filled >> bit) & 1).astype(np.uint8), axis=1) for bit in range(planes)]
    return np.array(bits, dtype=np.uint8).reshape(planes, dims, filled.shape[1] // 8).view(np.uint64)


def product_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums over the rows of ``values`` (integers): of each dimension, and of the products of
    every two dimensions."""
    rows, dims = values.shape
    low = values.min(axis=0)
    planes = bit_planes(values - low)
    sums = np.zeros(dims, dtype=np.int64)
    products = np.zeros((dims, dims), dtype=np.int64)
    for a, upper in enumerate(planes):
        sums += np.bitwise_count(upper).sum(axis=1, dtype=np.int64) << a
        for b in range(a + 1):
            common = np.array(
                [np.bitwise_count(row & planes[b]).sum(axis=1, dtype=np.int64) for row in upper]
            )
            products += (common if a == b else common + common.T) << (a + b)
    products += np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
    return sums + rows * low, products


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per number to add up: the rows, the sums, and the upper half of the products."""
    total = None
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            values = scaled(batch.column("vector").slice(start, BLOCK_ROWS), SCALE)
            sums, products = product_sums(values)
            upper = products[np.triu_indices(len(sums))]
            # Python's own integers hold sums beyond 64 bits.
            block = np.concatenate([[len(values)], sums, upper]).astype(object)
            total = block if total is None else total + block
    if total is not None:
        numbers = pa.array([Decimal(v) for v in total], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total))), numbers], names=["place", "value"]
        )


def _added_up(parts: DataFrame) -> list:
    """The total of every place of ``parts(place, value)``, in order."""
    totals = parts.groupBy("place").agg(F.sum("value").alias("value")).collect()
    return [row["value"] for row in sorted(totals)]


@dataclass(frozen=True)
class Whitening:
    """What turns a scaled vector into whitened components.

    ``rows`` and ``sums`` belong to all vectors of the fit. ``directions`` has one unit vector per
    column, ``variances`` the variance along each and ``explained`` its share of the whole.
    """

    rows: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whitened components, and the exact squared distance from the mean times ``rows`` ** 2.

        Values are split into their difference from the whole part of the mean and the rest, which
        keeps both results as exact as the integers are.
        """
        whole = np.array([total // self.rows for total in self.sums])
        rest = np.array([total % self.rows for total in self.sums])
        near = values - whole
        white = (near - rest / self.rows) @ self.directions / np.sqrt(self.variances)
        squares = (near * near).sum(axis=1).astype(object)
        # With very many rows these products leave 64 bits; Python's own integers hold them.
        large = self.rows * len(whole) > 1 << 37
        mixed = near.astype(object) @ rest.astype(object) if large else near @ rest
        fixed = sum(int(r) ** 2 for r in rest)
        return white, squares * self.rows**2 - 2 * self.rows * mixed.astype(object) + fixed


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """The whitening of ``vectors(vector)`` with up to ``components`` directions, largest first.

    The driver gets one number per pair of dimensions. Directions without any variance are left
    out, since nothing can be scaled along them. Without vectors there is no whitening.
    """
    totals = [int(v) for v in _added_up(
        vectors.select("vector").mapInArrow(_scatter, f"place bigint, value {EXACT}")
    )]
    if not totals:
        return None
    # 1 + d + d * (d + 1) / 2 numbers belong to d dimensions.
    rows, dims = totals[0], int((np.sqrt(8 * len(totals) + 1) - 3) / 2)
    sums, products = totals[1 : dims + 1], totals[dims + 1 :]
    covariance = np.zeros((dims, dims))
    for i, j, product in zip(*np.triu_indices(dims), products, strict=True):
        covariance[i, j] = covariance[j, i] = (rows * product - sums[i] * sums[j]) / rows**2
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    real = variances > max(variances[0], 0) * dims * np.finfo(float).eps
    whole = np.trace(covariance)
    return Whitening(
        rows, sums, directions[:, real], variances[real], variances[real] / (whole or 1.0)
    )


def _whiten(model: Whitening):
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white, deviation = model.apply(scaled(batch.column("vector"), SCALE))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(list(white), pa.list_(pa.float64())),
                    pa.array([Decimal(v) for v in deviation], pa.decimal128(38, 0)),
                ],
                names=["id", "whitened", "deviation"],
            )

    return whiten


def _white_products(model: Whitening):
    """Sums of whitened components and of their products, for the check of the result."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(model.variances)
        sums, products = np.zeros(count), np.zeros((count, count))
        for batch in batches:
            white, _ = model.apply(scaled(batch.column("vector"), SCALE))
            sums += white.sum(axis=0)
            products += white.T @ white
        values = np.concatenate([sums, products.ravel()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(values))), pa.array(values)], names=["place", "value"]
        )

    return add_up


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, at its worst entry."""
    count = len(model.variances)
    totals = np.array(
        _added_up(vectors.select("vector").mapInArrow(_white_products(model), "place bigint, value double"))
    ) / model.rows
    if not count:
        return 0.0
    mean, products = totals[:count], totals[count:].reshape(count, count)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(count)).max())


def whiten_vectors(
    rows: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per complete vector: ``id``, ``whitened`` and more about the fit.

    ``whitened`` has one number per component, the one with the largest variance first.
    ``deviation`` is the squared distance from the mean, with components in 64ths, times the
    squared number of rows, which makes it a whole number. The same for all rows are ``rows``,
    ``explained`` (each component's share of the variance) and ``identity_error`` (see the function
    of that name).

    Rows whose vector is missing, empty or has a missing or non-finite component are left out;
    repeated rows count each. Components without variance are left out, so equal vectors have none.
    An empty table gives an empty result.
    """
    vectors = usable_vectors(rows, id_col, vector_col)
    schema = T.StructType(
        [vectors.schema["id"], T.StructField("whitened", T.ArrayType(T.DoubleType())),
         T.StructField("deviation", T.DecimalType(38, 0))]
    )
    model = fit_whitening(vectors, components)
    if model is None:
        white = rows.sparkSession.createDataFrame([], schema)
        about = 0, F.array().cast("array<double>"), 0.0
    else:
        white = vectors.mapInArrow(_whiten(model), schema)
        about = model.rows, F.lit(model.explained.tolist()), identity_error(vectors, model)
    return white.select(
        "*", F.lit(about[0]).cast("long").alias("rows"), about[1].cast("array<double>").alias("explained"),
        F.lit(about[2]).alias("identity_error"),
    )
