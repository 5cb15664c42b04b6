"""Exact nearest vectors by inner product, found without sorting or keeping all scores.

For every query the search locates its k-th best score. All scores are computed and counted in a
histogram per query; the bin that holds the k-th best is then counted again in finer bins, until a
bin is one score wide. A last pass returns the scores above it and, of equal scores at the border,
the smallest ids.

Queries are taken in blocks of bounded size, which every task gets whole. The vectors they are
compared with are never moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiwarehouse.llm.vectors import scaled, usable_vectors
from epiwarehouse.operators import materialize
from epiwarehouse.session import scratch_path

SCALE = 256
BLOCK_QUERIES = 4096
BIN_BITS = 8
SCORES_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class Search:
    """A block of queries and how far each has been narrowed down.

    The score looked for lies in the ``2 ** BIN_BITS`` bins of ``2 ** shift`` scores that start at
    ``low``; it is the ``wanted``-th from the top of that range. In the end it is ``low`` itself.
    """

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    shift: int
    wanted: np.ndarray

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of a few vectors in order, with their scores for every query (one row each).

        A query's own row scores below every range.
        """
        step = max(1, SCORES_AT_ONCE // len(self.ids))
        order = np.argsort(self.ids)
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            vectors = scaled(batch.column("vector"), SCALE)
            for start in range(0, len(ids), step):
                by_id = start + np.argsort(ids[start : start + step], kind="stable")
                own, some = ids[by_id], vectors[by_id]
                largest = np.abs(self.vectors).max() * np.abs(some).max() * some.shape[1]
                if largest < 1 << 53:  # doubles multiply faster and are exact up to here
                    found = (self.vectors.astype(float) @ some.T.astype(float)).astype(np.int64)
                else:
                    found = self.vectors @ some.T
                at = np.minimum(np.searchsorted(self.ids, own, sorter=order), len(order) - 1)
                same = self.ids[order[at]] == own
                found[order[at[same]], np.flatnonzero(same)] = np.iinfo(np.int64).min // 2
                yield own, found


def _histograms(search: Search):
    """Counts per query and bin. Bins below a task's own k best scores are left out, since the k-th
    best of all rows cannot lie there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = 1 << BIN_BITS
        counts = np.zeros((len(search.ids), bins), dtype=np.int64)
        least = np.zeros(len(search.ids), dtype=np.int64)
        for _, scores in search.scores(batches):
            place = (scores - search.low[:, None]) >> search.shift
            query, column = np.nonzero((place >= least[:, None]) & (place < bins))
            flat = query * bins + place[query, column]
            counts += np.bincount(flat, minlength=counts.size).reshape(counts.shape)
            from_top = np.cumsum(counts[:, ::-1], axis=1)
            enough = from_top >= search.wanted[:, None]
            least = np.where(enough.any(axis=1), bins - 1 - enough.argmax(axis=1), 0)
        query, place = np.nonzero(counts * (np.arange(bins) >= least[:, None]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(place), pa.array(counts[query, place])],
            names=["query", "bin", "rows"],
        )

    return count


def _narrowed(search: Search, counts: DataFrame) -> Search:
    """``search`` with the range of each query cut to the bin that holds its k-th best score.

    A query with fewer rows than wanted takes the lowest bin, and with it every row.
    """
    bins = 1 << BIN_BITS
    total = np.zeros((len(search.ids), bins), dtype=np.int64)
    for row in counts.groupBy("query", "bin").agg(F.sum("rows").alias("rows")).collect():
        total[row["query"], row["bin"]] = row["rows"]
    from_top = np.cumsum(total[:, ::-1], axis=1)
    enough = from_top >= search.wanted[:, None]
    back = np.where(enough.any(axis=1), enough.argmax(axis=1), bins - 1)
    above = from_top[np.arange(len(back)), back] - total[np.arange(len(back)), bins - 1 - back]
    low = search.low + ((bins - 1 - back) << search.shift)
    if search.shift == 0:
        return replace(search, low=low, wanted=search.wanted - above)
    # The new range ends where the bin does. It may start lower, when bins cannot get any finer.
    shift = max(0, search.shift - BIN_BITS)
    low = low + (1 << search.shift) - (bins << shift)
    return replace(search, low=low, shift=shift, wanted=search.wanted - above)


def _best(search: Search):
    """Rows scoring above each query's k-th best score, and of equal ones those with the smallest
    ids, as many as may be needed."""

    def smallest(query: np.ndarray, ids: np.ndarray) -> np.ndarray:
        order = np.lexsort((ids, query))
        first = np.searchsorted(query[order], query[order])
        return order[np.arange(len(order)) - first < search.wanted[query[order]]]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(search.ids[query]), pa.array(ids), pa.array(scores)],
                names=["query_id", "vec_id", "score"],
            )

        tied = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for ids, scores in search.scores(batches):
            query, column = np.nonzero(scores > search.low[:, None])
            yield out(query, ids[column], scores[query, column])
            query, column = np.nonzero(scores == search.low[:, None])
            tied = np.concatenate([tied[0], query]), np.concatenate([tied[1], ids[column]])
            kept = smallest(*tied)
            tied = tied[0][kept], tied[1][kept]
        yield out(*tied, search.low[tied[0]])

    return pick


def top_matches(
    rows: DataFrame,
    is_query: Callable[[Column], Column],
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, all if there are fewer.

    Queries are the rows for whose id the condition ``is_query(id)`` holds; every other row is
    compared with them, a query's own row is not. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the inner product in 256ths squared. Equal scores go by the smaller id.

    Rows without an id take no part, nor do those whose vector is missing, empty or has a missing or
    non-finite component. An id that repeats is one query, with the largest of its vectors, and as
    many matches as it has rows. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    vectors = usable_vectors(rows, id_col, vector_col).where("id IS NOT NULL")
    vectors = vectors.withColumn("id", F.col("id").cast("long"))
    queries = vectors.where(is_query(F.col("id"))).groupBy("id").agg(F.max("vector").alias("vector"))
    queries = materialize(queries, "search-queries")
    size = F.aggregate("vector", F.lit(0.0), lambda most, x: F.greatest(most, F.abs(x)))
    count, largest = queries.count(), vectors.agg(F.max(size)).first()[0]
    blocks = -(-count // BLOCK_QUERIES)
    folder = scratch_path(spark, "search-matches")
    matches = "query_id bigint, vec_id bigint, score bigint"
    spark.createDataFrame([], matches).write.parquet(folder)
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if not len(own):
            continue
        own = own.combine_chunks()
        wanted = scaled(own.column("vector").chunk(0), SCALE)
        # No score is beyond the query's components times the largest component of any row.
        reach = int(np.abs(wanted).sum(axis=1).max()) * (int(largest * SCALE) + 1)
        search = Search(
            own.column("id").to_numpy(), wanted, np.full(len(own), -reach),
            max(0, (2 * reach).bit_length() - BIN_BITS), np.full(len(own), k),
        )
        exact = False
        while not exact:
            exact = search.shift == 0
            counts = vectors.mapInArrow(_histograms(search), "query bigint, bin bigint, rows bigint")
            search = _narrowed(search, counts)
        vectors.mapInArrow(_best(search), matches).write.mode("append").parquet(folder)
    found = spark.read.schema(matches).parquet(folder)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
