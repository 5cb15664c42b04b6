"""Exact duplicates: one document stays of each set of identical texts.

Documents are grouped by a 128-bit hash of their text, which is all that most of them ever move.
Only where a hash occurs more than once are the texts themselves compared, byte by byte, so two
different texts that share a hash are never taken for copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiwarehouse.llm.documents import whole_text
from epiwarehouse.llm.membership import possible_members
from epiwarehouse.operators import materialize


def content_hash(text: Column) -> Column:
    """The first 128 bits of the text's SHA-256."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    hash_text: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep_id`` is the ``smallest`` or ``largest`` id among the documents with the same text;
    ``kept`` marks the document that carries it. A missing text counts as an empty one. Repeated
    rows count in the group size and share their fate. A missing id never wins against another;
    documents without any id among their copies all stay. An empty table gives an empty result.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]("doc_id").alias("keep_id")
    size = F.count(F.lit(1)).alias("group_size")
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    texts = texts.withColumn("hash", hash_text(F.col("text")))
    prints = materialize(
        texts.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256")), "content-hashes"
    )
    groups = materialize(prints.groupBy("hash").agg(size, best), "content-groups")

    repeated = groups.where("group_size > 1").select(F.xxhash64("hash").alias("member"))
    collided = materialize(
        possible_members(texts.select("hash", "text"), F.xxhash64("hash"), repeated)
        .groupBy("hash")
        .agg(F.size(F.collect_set("text")).alias("texts"))
        .where("texts > 1")
        .select("hash"),
        "hash-collisions",
    )
    result = prints.join(groups, "hash")
    if not collided.isEmpty():
        apart = texts.join(collided, "hash", "left_semi")
        exact = apart.join(apart.groupBy("text").agg(size, best), "text")
        result = result.join(collided, "hash", "left_anti").unionByName(
            exact.withColumn("text_sha256", F.sha2("text", 256)).drop("text")
        )
    return result.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """``docs`` with one document of each set of identical texts, all columns kept.

    Rows that repeat both id and text are one document and come back once. The list of dropped
    documents is written first, so Spark knows its size and moves texts only when it is long.
    """
    groups = duplicate_groups(docs, id_col, text_col, keep)
    columns = docs.columns
    own = docs[f"`{id_col}`"], F.sha2(whole_text(docs[f"`{text_col}`"]), 256)

    def listed(rows: DataFrame) -> DataFrame:
        pairs = rows.select(F.col("doc_id").alias("_listed_id"), F.col("text_sha256").alias("_listed"))
        return materialize(pairs.distinct(), "listed-documents")

    same = own[0].eqNullSafe(F.col("_listed_id")) & (own[1] == F.col("_listed"))
    rest = docs.join(listed(groups.where("NOT kept")), same, "left_anti")
    repeated = listed(
        groups.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1")
    )
    if repeated.isEmpty():
        return rest
    once = rest.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col])
    return rest.join(repeated, same, "left_anti").union(once).select(*columns)
