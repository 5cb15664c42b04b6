"""Quality verdicts on whole hosts from the documents they serve.

A page can look fine while the site it comes from is mostly junk. Each document is measured and
checked against rules of its own; failures are then added up per host, each host's failure rate
is pulled towards the corpus-wide rate by a beta prior fitted to all hosts (so a host with three
documents is not judged like one with three million), and the verdict goes back to every
document of the host.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiwarehouse.llm.byte_text import blocks, word_line_counts
from epiwarehouse.operators import materialize

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def text_measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Words, their code points, symbols, duplicate lines and words in repeated 3-word windows."""
    for texts in batches:
        parts = [word_line_counts(block)[:5] for block in blocks(texts)]
        columns = [np.concatenate([p[i] for p in parts]) if parts else [] for i in range(5)]
        yield pa.StructArray.from_arrays(
            [pa.array(c, type=pa.int64()) for c in columns], names=list(MEASURES)
        )


@dataclass(frozen=True)
class HostRules:
    """Limits of the document rules and of the host verdict.

    A document fails with fewer than ``min_words`` words or with more than
    ``max_repeated_percent`` of its words in repeated 3-word windows. A host is rejected when its
    shrunken failure rate exceeds ``max_failure_rate``.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_failure_rate: float = 0.6

    def failed(self) -> Column:
        return (F.col("n_words") < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeated_percent * F.col("n_words")
        )


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Pseudo-counts (failed, passed) of the beta distribution that host failure rates follow.

    Fitted by moments over all hosts: the variance between hosts beyond what their sample sizes
    explain sets the prior's weight. Hosts that all behave alike give a heavy prior, at most a
    million documents; a corpus of one host leaves that host's own rate nearly unchanged.
    """
    row = hosts.agg(
        F.sum("failures").alias("failures"),
        F.sum("documents").alias("documents"),
        F.count(F.lit(1)).alias("hosts"),
        F.sum(F.pow(F.col("failures") / F.col("documents"), 2)).alias("squares"),
        F.sum(F.col("failures") / F.col("documents")).alias("rates"),
        F.sum(1 / F.col("documents")).alias("inverse_sizes"),
    ).first()
    if not row["documents"]:
        return 1.0, 1.0
    mean = min(max(row["failures"] / row["documents"], 1e-6), 1 - 1e-6)
    if row["hosts"] < 2:
        return mean, 1 - mean
    average = row["rates"] / row["hosts"]
    between = row["squares"] / row["hosts"] - average**2
    between -= mean * (1 - mean) * row["inverse_sizes"] / row["hosts"]
    weight = mean * (1 - mean) / max(between, 1e-9) - 1
    weight = min(max(weight, 1.0), 1e6)
    return mean * weight, (1 - mean) * weight


def judge_hosts(
    docs: DataFrame,
    rules: HostRules | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """One row per document with its measures, its own check and the verdict on its host.

    Columns: the id, ``host``, the measures, ``base_failed`` (the document breaks a rule),
    ``host_documents``, ``host_failure_rate`` (shrunken), ``host_rejected`` and ``kept``.

    A missing text has no words and fails; an unnamed host is never rejected and has no rate.
    Repeated rows are judged, counted and returned each; an empty table gives an empty result.
    Texts are read once: the measures are written to the checkpoint folder, and the verdicts,
    one row per host, are joined to that narrow copy.
    """
    rules = rules or HostRules()
    measured = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(host_col).cast("string").alias("host"),
            text_measures(F.col(text_col)).alias("m"),
        )
        .select("doc_id", "host", *[F.coalesce(f"m.{m}", F.lit(0)).alias(m) for m in MEASURES])
        .withColumn("base_failed", rules.failed()),
        "host-measures",
    )
    hosts = (
        measured.where("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.sum(F.col("base_failed").cast("long")).alias("failures"),
        )
    )
    failed, passed = beta_prior(hosts)
    verdicts = hosts.select(
        "host",
        F.col("documents").alias("host_documents"),
        ((F.col("failures") + failed) / (F.col("documents") + failed + passed)).alias(
            "host_failure_rate"
        ),
    )
    rejected = F.coalesce(F.col("host_failure_rate") > rules.max_failure_rate, F.lit(False))
    return (
        measured.join(verdicts, "host", "left")
        .withColumn("host_rejected", rejected)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
        .select(
            "doc_id", "host", *MEASURES, "base_failed", "host_documents", "host_failure_rate",
            "host_rejected", "kept",
        )
    )
