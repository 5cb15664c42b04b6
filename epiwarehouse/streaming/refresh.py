"""Keeping aggregated warehouse tables current as feed files land.

Every trigger adds the sums of its new rows to the totals kept with the query's checkpoint, and the
months it touched are replaced in the table (see ``streaming.deltas``). Rows landing months after
their day therefore update that day's row, corrections lower it, and a restart resumes from the
checkpoint without loss or double counting. A late row may arrive at any time; since the query
holds no state, that costs no memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from epiwarehouse import schemas
from epiwarehouse.plans.cases import cases_and_deaths
from epiwarehouse.plans.hospital import daily_hospital_admissions
from epiwarehouse.sources.warehouse import declare_table
from epiwarehouse.streaming.deltas import DeltaRefresh
from epiwarehouse.streaming.sources import read_feed_stream

# Partition column of stream-maintained tables: the first day of the reported month, so a
# trigger rewrites a few months, not the whole table.
MONTH_COLUMN = "reported_month"


def _schema_with_month(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(MONTH_COLUMN, schemas.DATE)])


def declare_stream_table(
    spark: SparkSession, table: str, schema: T.StructType, location: str, database: str
) -> str:
    """Declare a month-partitioned table for a stream-maintained product if absent."""
    return declare_table(
        spark,
        table,
        _schema_with_month(schema),
        location=location,
        partition_by=(MONTH_COLUMN,),
        database=database,
    )


def start_table_refresh(
    stream: DataFrame,
    product: Callable[[DataFrame], DataFrame],
    table: str,
    keys: Sequence[str],
    measures: Sequence[str],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the query that keeps the month-partitioned ``table`` equal to ``product`` over all
    rows of ``stream``.

    ``available_now`` processes what has landed and stops; otherwise the query triggers every
    ``processing_time``.
    """
    refresh = DeltaRefresh(
        product, table, keys, measures, "reported_date", MONTH_COLUMN, f"{checkpoint}/totals"
    )
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()


CASES_TABLE_KEYS = ["country", "country_code_3_digit", "population", "reported_date", "source"]
DAILY_HOSPITAL_KEYS = ["country", "reported_date", "source"]
CASES_MEASURES = list(schemas.CASES_LABELS.values())
DAILY_HOSPITAL_MEASURES = list(schemas.DAILY_HOSPITAL_LABELS.values())


def refresh_cases_and_deaths(
    spark: SparkSession,
    landing: str,
    lookup: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Keep the month-partitioned ``table`` equal to the cases product over every landed
    notification file under ``landing`` (Parquet, or CSV with a header for ``fmt="csv"``)."""
    stream = read_feed_stream(spark, landing, schemas.CASES_DEATHS, fmt, max_files_per_trigger)
    return start_table_refresh(
        stream, lambda rows: cases_and_deaths(rows, lookup), table, CASES_TABLE_KEYS,
        CASES_MEASURES, checkpoint, available_now,
    )


def refresh_daily_hospital_admissions(
    spark: SparkSession,
    landing: str,
    lookup: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Keep the month-partitioned ``table`` equal to the daily hospital product over every
    landed hospital file under ``landing`` (Parquet, or CSV with a header)."""
    stream = read_feed_stream(
        spark, landing, schemas.HOSPITAL_ADMISSIONS, fmt, max_files_per_trigger
    )
    return start_table_refresh(
        stream, lambda rows: daily_hospital_admissions(rows, lookup), table, DAILY_HOSPITAL_KEYS,
        DAILY_HOSPITAL_MEASURES, checkpoint, available_now,
    )
