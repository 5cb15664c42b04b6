"""The raw zone: an unchanged Parquet copy of each input, replaced on every run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwarehouse.session import run_concurrently
from epiwarehouse.sources.loads import current_load, write_load


def raw_copy_path(root: str, feed: str) -> str:
    return f"{root.rstrip('/')}/{feed}"


def stage_raw_copy(df: DataFrame, root: str, feed: str) -> str:
    """Replace the raw copy of ``feed`` under ``root`` with every row of ``df``, values and
    column names unchanged; return the copy's path.

    The new copy is written beside the old one and takes its place when it is complete, so a run
    that fails leaves the old copy readable.
    """
    return write_load(df, raw_copy_path(root, feed))


def read_raw_copy(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """The newest complete raw copy of ``feed``."""
    path = raw_copy_path(root, feed)
    return spark.read.parquet(current_load(spark, path) or path)


def raw_zone_load(spark: SparkSession, inputs: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Stage a raw copy of every input and report (feed, row_count) read back from the copies.

    Loading twice leaves one copy of each input. The copies are independent jobs and are
    written concurrently. The counts are lazy aggregates over the copies, joined by
    ``unionByName``.
    """
    run_concurrently(
        [lambda feed=feed, df=df: stage_raw_copy(df, root, feed) for feed, df in inputs.items()]
    )
    counts = []
    for feed in inputs:
        counts.append(
            read_raw_copy(spark, root, feed)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(feed).alias("feed"), "row_count")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
