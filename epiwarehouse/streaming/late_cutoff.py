"""Daily cases and deaths per country that ignore rows landing too late after their day.

A row counts when it has a date, its indicator is exactly ``confirmed cases`` or ``deaths``,
and its snapshot is at most ``lateness_days`` after its date. Once the stream has carried a
snapshot more than ``lateness_days`` after a day, no counted row for that day can still
arrive, and the day's row is emitted once, in append mode, and its state dropped.

The watermark runs on ``event_time``, the earlier of a row's date and its snapshot: for
ordinary rows that is the day itself, so a group is one (country, day); a row dated after its
own snapshot keeps the watermark from running ahead of the snapshots seen and forms a group of
its own, which ``late_cutoff_counts`` adds back into its day. Files must land in snapshot order,
give or take ``disorder_days``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiwarehouse import schemas
from epiwarehouse.operators import label_sums
from epiwarehouse.streaming.sources import read_feed_stream

COUNTED_LABELS = {"confirmed cases": "cases", "deaths": "deaths"}


def counted_rows(feed: DataFrame, lateness_days: int) -> DataFrame:
    """Rows that count: dated, labelled, and landed at most ``lateness_days`` after their day."""
    return feed.where(
        F.col("date").isNotNull()
        & F.col("indicator").isin(list(COUNTED_LABELS))
        & (F.col("snapshot_date") <= F.date_add("date", lateness_days))
    ).withColumn("event_time", F.least("date", "snapshot_date").cast("timestamp"))


def late_cutoff_stream(
    stream: DataFrame, lateness_days: int = 14, disorder_days: int = 0
) -> DataFrame:
    """Streaming (country, date, event_time) sums, each emitted once its day has closed.

    Spark takes a row exactly at the watermark for late, so the delay is one day more than the
    lateness: the rows of one snapshot may then arrive over any number of triggers.
    """
    rows = counted_rows(stream, lateness_days).withWatermark(
        "event_time", f"{lateness_days + disorder_days + 1} days"
    )
    return rows.groupBy("country", "date", "event_time").agg(
        *label_sums("indicator", "daily_count", COUNTED_LABELS)
    )


def start_late_cutoff(
    sums: DataFrame, location: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the closed days' rows as Parquet files under ``location``."""
    writer = (
        sums.writeStream.outputMode("append")
        .format("parquet")
        .option("path", location)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def late_cutoff_counts(
    closed: DataFrame,
    feed: DataFrame | None = None,
    watermark: str | None = None,
    lateness_days: int = 14,
) -> DataFrame:
    """One row per (country, date): the closed days' rows, plus, when ``feed`` is given, the
    days still open at ``watermark`` computed from the landed rows.

    Open days are the groups not yet emitted; only rows from a day before the watermark on are
    scanned for them, and an anti-join on the emitted keys keeps any group from counting twice.
    """
    parts = closed.select("country", "date", "event_time", "cases", "deaths")
    if feed is not None:
        rows = feed
        if watermark:
            # event_time >= since implies both dates are on or after its day; those two tests
            # reach the Parquet scan and skip the files and row groups of closed days.
            since = F.to_timestamp(F.lit(watermark)) - F.expr("INTERVAL 1 DAY")
            rows = rows.where(
                (F.col("snapshot_date") >= F.to_date(since)) & (F.col("date") >= F.to_date(since))
            )
            rows = counted_rows(rows, lateness_days).where(F.col("event_time") >= since)
        else:
            rows = counted_rows(rows, lateness_days)
        open_groups = rows.groupBy("country", "date", "event_time").agg(
            *label_sums("indicator", "daily_count", COUNTED_LABELS)
        )
        emitted = parts.select("country", "date", "event_time")
        same = (
            open_groups["country"].eqNullSafe(emitted["country"])
            & (open_groups["date"] == emitted["date"])
            & (open_groups["event_time"] == emitted["event_time"])
        )
        parts = parts.unionByName(open_groups.join(emitted, same, "left_anti"))
    return parts.groupBy("country", "date").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths")
    )


def run_late_cutoff_counts(
    spark: SparkSession,
    landing: str,
    location: str,
    checkpoint: str,
    lateness_days: int = 14,
    disorder_days: int = 0,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the cutoff query over the notification files landing under ``landing``, writing
    closed days under ``location``."""
    stream = read_feed_stream(
        spark, landing, schemas.CASES_DEATHS, "parquet", max_files_per_trigger
    )
    sums = late_cutoff_stream(stream, lateness_days, disorder_days)
    return start_late_cutoff(sums, location, checkpoint, available_now)


def current_watermark(query: StreamingQuery) -> str | None:
    """The event-time watermark the query reached in its last trigger, if any."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    return None if mark in (None, "1970-01-01T00:00:00.000Z") else mark
