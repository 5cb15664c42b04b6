"""Refreshing the warehouse whenever a new snapshot lands.

The stream only watches which files arrive (their contents are never read by it); each trigger
that sees new files runs the daily refresh, which rebuilds every table from all that has landed. A
replayed trigger therefore changes nothing, a late snapshot adds its rows, no pivot group is ever
split across triggers, and no state or watermark is needed beyond the list of files seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from epiwarehouse.plans.loads import WAREHOUSE_DB
from epiwarehouse.plans.refresh import refresh_from_landing

# Columns of Spark's binaryFile source; a stream must name its schema up front.
LANDED_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landed_file_stream(
    spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The paths and sizes of files as they land anywhere under ``landing_root``."""
    reader = (
        spark.readStream.schema(LANDED_FILE_SCHEMA)
        .format("binaryFile")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_root).select("path", "length")


class SnapshotRefresh:
    """A ``foreachBatch`` function running the daily refresh when new files have landed."""

    def __init__(self, landing_root: str, raw_root: str, database: str, year: int):
        self.landing_root = landing_root
        self.raw_root = raw_root
        self.database = database
        self.year = year

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        refresh_from_landing(
            batch.sparkSession, self.landing_root, self.raw_root, self.database, self.year
        )


def start_snapshot_refresh(
    spark: SparkSession,
    landing_root: str,
    raw_root: str,
    checkpoint: str,
    database: str = WAREHOUSE_DB,
    year: int = 2019,
    available_now: bool = True,
    processing_time: str = "10 minutes",
) -> StreamingQuery:
    """Start the query that refreshes the warehouse each time new snapshot files land."""
    writer = (
        landed_file_stream(spark, landing_root)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(SnapshotRefresh(landing_root, raw_root, database, year))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start()
