"""Appending conformed feed rows to a table as feed files land, each row exactly once.

The weekly testing product has no aggregation, so each landed row that passes the product's
rules maps to one table row. The query writes through Spark's file sink into the table's
folder; the sink's commit log there, together with the query checkpoint, makes every input
file's rows appear exactly once even when a trigger is retried or the query restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from epiwarehouse import schemas
from epiwarehouse.plans.testing import weekly_testing
from epiwarehouse.streaming.sources import read_feed_stream


def testing_rows(stream: DataFrame, lookup: DataFrame, weeks: DataFrame) -> DataFrame:
    """Streaming testing product: landed rows conformed exactly as the batch product does."""
    return weekly_testing(stream, lookup, weeks)


def start_append(
    rows: DataFrame, location: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start appending ``rows`` as Parquet files under ``location`` (a table's folder)."""
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", location)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def append_weekly_testing(
    spark: SparkSession,
    landing: str,
    lookup: DataFrame,
    weeks: DataFrame,
    location: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append the conformed rows of every testing file landing under ``landing`` (Parquet, or
    CSV with a header) to the table stored at ``location``."""
    stream = read_feed_stream(spark, landing, schemas.TESTING, fmt, max_files_per_trigger)
    return start_append(testing_rows(stream, lookup, weeks), location, checkpoint, available_now)
