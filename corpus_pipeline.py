"""From raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, root)`` and works on everything its predecessor kept. ``root`` is
the folder of stored tables, for stages that learn from labels. All stages but the last return
documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwarehouse.llm import (
    exact_dedup,
    sequence_packing,
    simhash_dedup,
    source_mixing,
    toxicity,
)
from epiwarehouse.llm.documents import read_corpus_table
from epiwarehouse.operators import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that a model learnt from the labelled ones finds more likely toxic than not."""
    labels = read_corpus_table(spark, root, "labels")
    model = toxicity.fit_toxicity(docs, labels, lambda doc_id: doc_id.isNotNull())
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the largest id of each set of identical texts."""
    return exact_dedup.drop_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints link within four bits."""
    return simhash_dedup.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats documents of small sources, up to twice, so that no source dominates.

    The documents come in training order, in which all sources are spread evenly.
    """
    plan = source_mixing.mixing_plan(docs, max_repeats=2.0)
    whole = docs.select("doc_id", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"))
    return source_mixing.mix_sources(whole, plan).orderBy("mix_order", "doc_id").select("whole.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lays the documents' tokens into sequences of 1024."""
    return sequence_packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the stored documents, each written and read again before the next."""
    docs = read_corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
