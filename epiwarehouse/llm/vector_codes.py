"""Vectors compressed to one byte per part, with a small codebook for each part.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry of
its codebook. The codebooks start from stored vectors and are refined by a few rounds of moving
every entry to the mean of the parts assigned to it.

The nearest entry is found by walking lists of neighbours. Every entry has a list of all entries
by their distance from it. A search walks down the list of its best entry so far and jumps to the
list of a better one when it meets it. An entry more than twice as far from the best one as the
searched part is cannot be nearer to the part, and neither can any behind it in the list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiwarehouse.llm.vectors import collected, scaled, usable_vectors
from epiwarehouse.operators import materialize

SCALE = 256
BLOCK_ROWS = 4096


class Codebooks:
    """One codebook per part: ``entries`` has the shape (parts, entries, components of a part)."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = entries[:, :, None, :] - entries[:, None, :, :]
        self.apart = (gaps * gaps).sum(axis=-1)
        self.neighbours = np.argsort(self.apart, axis=-1, kind="stable")
        # Entries by their first component, to start a search near its end.
        self.by_first = np.argsort(entries[:, :, 0], axis=1, kind="stable")

    def _starts(self, parts: np.ndarray) -> np.ndarray:
        """For each vector's parts, the entry next to it by the first component alone."""
        size = self.entries.shape[1]
        starts = np.empty(parts.shape[:2], dtype=np.int64)
        for number, order in enumerate(self.by_first):
            place = np.searchsorted(self.entries[number, order, 0], parts[:, number, 0])
            starts[:, number] = order[np.minimum(place, size - 1)]
        return starts

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry for every part of every vector.

        Of equally near entries the one with the lowest number counts.
        """
        books, size, width = self.entries.shape
        parts = vectors.reshape(len(vectors), books, width)
        best = self._starts(parts).ravel()
        parts = parts.reshape(-1, width)
        book = np.tile(np.arange(books), len(vectors))
        gap = parts - self.entries[book, best]
        distance = (gap * gap).sum(axis=1)
        visited = np.zeros((len(parts), size), dtype=bool)
        visited[np.arange(len(parts)), best] = True
        place = np.zeros(len(parts), dtype=np.int64)
        going = np.arange(len(parts))
        while len(going):
            here, own = best[going], book[going]
            other = self.neighbours[own, here, place[going]]
            within = self.apart[own, here, other] <= 4 * distance[going]
            going, other = going[within], other[within]
            place[going] += 1
            new = ~visited[going, other]
            at, other = going[new], other[new]
            visited[at, other] = True
            gap = parts[at] - self.entries[book[at], other]
            reached = (gap * gap).sum(axis=1)
            better = (reached < distance[at]) | ((reached == distance[at]) & (other < best[at]))
            at = at[better]
            best[at], distance[at], place[at] = other[better], reached[better], 0
            going = going[place[going] < size]
        return best.reshape(-1, books), distance.reshape(-1, books)

    def digest(self) -> str:
        """SHA-256 of all entries' components, written in decimal and joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel())).encode()).hexdigest()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            yield block, scaled(block.column("vector"), SCALE)


def _part_sums(books: Codebooks):
    """For every entry of every codebook, the number and the sums of the parts nearest to it."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, width = books.entries.shape
        counts = np.zeros(parts * size, dtype=np.int64)
        sums = np.zeros((parts * size, width), dtype=np.int64)
        for _, vectors in _blocks(batches):
            entry = (books.nearest(vectors)[0] + np.arange(parts) * size).ravel()
            counts += np.bincount(entry, minlength=len(counts))
            np.add.at(sums, entry, vectors.reshape(-1, width))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            names=["entry", "rows", "sums"],
        )

    return add_up


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> Codebooks:
    """Codebooks for ``vectors(id, vector)``, refined over all of them.

    They start as the parts of the vectors with the ``entries`` smallest ids; rows without an id
    come last. In every round each task returns one row per entry, so the driver gets as
    many numbers as the codebooks have, whatever the number of vectors. An entry becomes the mean of
    its parts, rounded down; one without parts stays.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries)
    seeds = collected(first, SCALE)
    if seeds.shape[1] % parts:
        raise ValueError(f"vectors of {seeds.shape[1]} components cannot be cut into {parts} parts")
    width = seeds.shape[1] // parts
    books = Codebooks(np.ascontiguousarray(seeds.reshape(-1, parts, width).swapaxes(0, 1)))
    for _ in range(rounds):
        sums = vectors.select("vector").mapInArrow(
            _part_sums(books), "entry bigint, rows bigint, sums array<bigint>"
        )
        exact = [F.sum(F.col("sums")[i].cast("decimal(20,0)")).alias(f"s{i}") for i in range(width)]
        moved = books.entries.copy().reshape(-1, width)
        for row in sums.groupBy("entry").agg(F.sum("rows").alias("rows"), *exact).collect():
            moved[row["entry"]] = [int(row[f"s{i}"]) // row["rows"] for i in range(width)]
        books = Codebooks(moved.reshape(books.entries.shape))
    return books


def _encode(books: Codebooks):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = 2 * len(books.entries)
        for block, vectors in _blocks(batches):
            codes, distances = books.nearest(vectors)
            text = codes.astype(np.uint8).tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("id"), block.column("label"),
                    pa.array([text[i : i + digits] for i in range(0, len(text), digits)], pa.string()),
                    pa.array(distances.sum(axis=1)),
                ],
                names=["id", "label", "code", "error"],
            )

    return encode


def compress_vectors(
    rows: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per complete vector: ``id``, ``label``, ``code``, ``error``, ``label_error``.

    ``code`` holds two hexadecimal digits per part, the number of its codebook entry (at most 256
    entries). ``error`` is the squared distance between the vector and what the code stands for, in
    256ths; ``label_error`` adds it up over the rows with the same label, those without one
    together. ``codebooks_sha256`` identifies the codebooks that the codes belong to.

    Rows whose vector is missing, empty or has a missing or non-finite component are left out.
    Repeated rows are coded each by itself. An empty table gives an empty result.
    """
    vectors = usable_vectors(rows, id_col, vector_col, label_col).withColumnRenamed(label_col, "label")
    schema = T.StructType(
        [vectors.schema["id"], vectors.schema["label"], T.StructField("code", T.StringType()),
         T.StructField("error", T.LongType())]
    )
    digest = F.lit(None).cast("string")
    if vectors.isEmpty():
        coded = rows.sparkSession.createDataFrame([], schema)
    else:
        books = fit_codebooks(vectors, parts, entries, rounds)
        digest = F.lit(books.digest())
        coded = materialize(vectors.mapInArrow(_encode(books), schema), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(materialize(totals, "label-errors"), coded["label"].eqNullSafe(F.col("_label")))
    return joined.select("id", "label", "code", "error", "label_error", digest.alias("codebooks_sha256"))
