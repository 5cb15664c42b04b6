"""Monitoring the landing area as files arrive.

The listing stream is aggregated per (feed folder, snapshot day). The result is small (folders
times days), so each trigger writes it whole in complete mode, replacing the table's content:
replaying a trigger after a restart rewrites the same totals, and the state store, restored
from the checkpoint, never counts a listing row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from epiwarehouse import schemas
from epiwarehouse.sources.landing import arrival_counts
from epiwarehouse.sources.warehouse import reload_table
from epiwarehouse.streaming.sources import read_feed_stream


def arrival_counts_stream(listing_stream: DataFrame) -> DataFrame:
    """Streaming files, bytes, empty files and last arrival per feed folder and snapshot day."""
    return arrival_counts(listing_stream)


def start_arrival_counts(
    counts: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the query that keeps ``table`` equal to the counts over everything landed."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        reload_table(batch, table)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def track_arrivals(
    spark: SparkSession,
    listing_path: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``table`` equal to the arrival counts over the listing files landing under
    ``listing_path``."""
    stream = read_feed_stream(
        spark, listing_path, schemas.LANDED_FILES, "parquet", max_files_per_trigger
    )
    return start_arrival_counts(arrival_counts_stream(stream), table, checkpoint, available_now)
