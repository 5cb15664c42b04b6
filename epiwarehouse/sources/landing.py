"""The landing area: what has arrived, per feed folder and snapshot day.

A listing has one row per file: ``path``, ``feed`` (the folder name), ``snapshot_date``,
``bytes`` and ``landed_at``. ``list_landing_area`` builds it from storage with a Spark scan;
the reports below take any listing, so they run the same on a stored listing table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def list_landing_area(spark: SparkSession, root: str) -> DataFrame:
    """Listing of ``root/<feed>/<yyyy-MM-dd>/...`` files, built by a distributed file scan.

    The ``binaryFile`` source lists and stats the files on the executors; file contents are
    never read because only path, length and modification time are selected. Zero-byte files
    are not returned by this source, which the reports treat the same as empty files.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    # Paths come back fully qualified (``file:/...``, ``s3a://...``); drop all up to the root.
    base = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    rel = F.regexp_replace(F.col("path"), r"^.*?\Q" + base + r"\E/", "")
    parts = F.split(rel, "/")
    return files.select(
        "path",
        F.get(parts, 0).alias("feed"),
        F.try_to_date(F.get(parts, 1), "yyyy-MM-dd").alias("snapshot_date"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("landed_at"),
    )


def feed_manifest(listing: DataFrame, expected_feeds: Sequence[str]) -> DataFrame:
    """Whether each expected feed has landed, with its non-empty files, bytes and newest snapshot.

    A file belongs to a feed when its folder name equals the feed exactly; stray folders are
    ignored and empty files do not count. Every expected feed gets a row, landed or not.
    """
    spark = listing.sparkSession
    expected = spark.range(1).select(
        F.explode(F.array(*[F.lit(f) for f in expected_feeds])).alias("feed")
    )
    landed = (
        listing.where(F.col("bytes") > 0)
        .groupBy("feed")
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.sum("bytes").alias("total_bytes"),
            F.max("snapshot_date").alias("newest_snapshot_date"),
        )
    )
    joined = expected.join(landed, on="feed", how="left")
    file_count = F.coalesce(F.col("file_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "feed",
        (file_count > 0).alias("landed"),
        file_count.alias("file_count"),
        F.coalesce(F.col("total_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.col("newest_snapshot_date").cast("date").alias("newest_snapshot_date"),
    )


def newest_snapshot_per_feed(listing: DataFrame) -> DataFrame:
    """Each folder's newest snapshot holding a non-empty file: the one a refresh builds from.

    Files are first summed per (feed, snapshot) with partial aggregation; the newest snapshot
    per feed is then picked with ``max_by`` over that small result, so no group of raw file
    rows is gathered in one place.
    """
    per_snapshot = (
        listing.where(F.col("bytes") > 0)
        .groupBy("feed", "snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("bytes").alias("bytes"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    newest = per_snapshot.groupBy("feed").agg(
        F.max("snapshot_date").alias("newest_snapshot_date"),
        F.max_by(
            F.struct("files", "bytes", "last_landed_at"), F.col("snapshot_date")
        ).alias("n"),
    )
    return newest.select(
        "feed",
        "newest_snapshot_date",
        F.col("n.files").alias("files_in_newest"),
        F.col("n.bytes").alias("bytes_in_newest"),
        F.col("n.last_landed_at").alias("last_landed_at"),
    )


def arrival_counts(listing: DataFrame) -> DataFrame:
    """Files, bytes, empty files and last arrival per feed folder and snapshot day."""
    return listing.groupBy("feed", "snapshot_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").alias("bytes"),
        F.count(F.when(F.col("bytes") == 0, 1)).alias("empty_files"),
        F.max("landed_at").alias("last_landed_at"),
    )
