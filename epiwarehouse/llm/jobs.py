"""Runnable corpus jobs: each reads stored tables from a folder and returns its result.

Every job takes ``(spark, root)``, reads ``documents`` (and ``labels`` where it learns) or
``embeddings``, and covers every row and the whole of every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwarehouse.llm import (
    exact_dedup,
    host_quality,
    line_dedup,
    personal_data,
    quality_model,
    secret_scan,
    sequence_packing,
    simhash_dedup,
    source_mixing,
    toxicity,
    vector_codes,
    vector_search,
    whitening,
)
from epiwarehouse.llm.documents import id_bucket, read_corpus_table
from epiwarehouse.llm.text_spans import listed


def host_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures, own check and host verdict of every document; its source is its host."""
    judged = host_quality.judge_hosts(read_corpus_table(spark, root, "documents"))
    return judged.select(
        "doc_id", *host_quality.MEASURES, "base_failed", "kept", "host", "host_failure_rate"
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicate_groups(read_corpus_table(spark, root, "documents"))


def _count(found: str, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts of known formats, a digest of their places, and all spans."""
    found = secret_scan.scan_secrets(read_corpus_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        *[_count("known", kind) for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.concat("known", "random")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts of known formats, a digest of their places, all spans."""
    found = personal_data.find_personal_data(read_corpus_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        *[_count("known", kind) for kind in personal_data.KINDS],
        F.sha2(listed(F.col("known"), by_kind=True), 256).alias("base_sha256"),
        listed(F.concat("known", "labelled"), by_kind=True).alias("spans"),
    )


def _scored(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ones."""
    docs = read_corpus_table(spark, root, "documents")
    model = quality_model.fit_quality(
        docs, read_corpus_table(spark, root, "labels"), lambda doc_id: id_bucket(doc_id, 3) != 1
    )
    return _scored(docs, model.score(F.col("text")), id_bucket("doc_id", 3) == 1)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labelled ones."""
    docs = read_corpus_table(spark, root, "documents")
    model = toxicity.fit_toxicity(
        docs, read_corpus_table(spark, root, "labels"), lambda doc_id: id_bucket(doc_id, 5) != 0
    )
    return _scored(docs, model.score(F.col("text")), id_bucket("doc_id", 5) == 0)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document as often as the mix of sources takes it, with its place in the mix."""
    docs = read_corpus_table(spark, root, "documents")
    mixed = source_mixing.mix_sources(docs, source_mixing.mixing_plan(docs))
    return mixed.select("doc_id", "source", "mix_pass", "mix_order")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of the documents with the same text stays: the largest id."""
    docs = read_corpus_table(spark, root, "documents")
    return exact_dedup.duplicate_groups(docs, keep="largest")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of up to 1024 tokens."""
    pieces = sequence_packing.pack_documents(read_corpus_table(spark, root, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset",
    )


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of what remains."""
    cleaned = line_dedup.drop_shared_lines(read_corpus_table(spark, root, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as 16 one-byte codes, with its error and that of its label."""
    coded = vector_codes.compress_vectors(read_corpus_table(spark, root, "embeddings"))
    return coded.select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", "codebooks_sha256"
    )


def whitened_components(spark: SparkSession, root: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, one row each.

    ``deviation`` is missing where it is beyond 64 bits; ``exact_deviation`` holds it in any case.
    """
    white = whitening.whiten_vectors(read_corpus_table(spark, root, "embeddings"), components=32)
    return white.select("*", F.posexplode("whitened").alias("place", "value")).select(
        F.col("id").alias("vec_id"),
        (F.col("place") + 1).alias("component"),
        F.col("rows").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get("explained", "place").alias("explained"),
        "identity_error",
        F.col("deviation").alias("exact_deviation"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches by inner product of every fiftieth embedding."""
    return vector_search.top_matches(
        read_corpus_table(spark, root, "embeddings"), lambda vec_id: vec_id % 50 == 0, k=5
    )
