"""Choosing the labelled documents that a text classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    usable: Column,
    max_rows: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Texts with their 0/1 label, for at most ``max_rows`` labelled documents.

    ``usable`` is a condition on the id that keeps held-out documents away from training. When
    more labels are usable, those with the smallest id hashes are taken, so the choice is random
    but repeatable. The chosen ids, bounded by ``max_rows``, go to every task, so no text is
    moved. Rows without an id or a label are left out; an id labelled more than once keeps its
    highest label. The result is ``label, text`` plus ``place``, the order to learn in.
    """
    chosen = (
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
        .where(F.col("_id").isNotNull() & F.col("label").isNotNull())
        .groupBy("_id")
        .agg(F.max("label").alias("label"))
        .withColumn("place", F.xxhash64("_id"))
        .where(usable(F.col("_id")) if callable(usable) else usable)
        .orderBy("place")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select("place", "label", "text")


def one_per_document(rows: DataFrame) -> DataFrame:
    """One row of ``place, label, features`` for each place.

    Rows may repeat an id any number of times; they are reduced before they move, so what a
    learner gets never exceeds the number of chosen documents. Of rows that share an id but not
    their text, the one with the smallest features is taken.
    """
    least = F.min(F.struct("label", "features")).alias("row")
    return rows.groupBy("place").agg(least).select("place", "row.*")
