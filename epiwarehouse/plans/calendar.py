"""The ISO week calendar: generating days and reducing them to one row per week label."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwarehouse.functions import year_week_label


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with ISO week-year and ISO week.

    ``year`` is the ISO week-year, not the calendar year, so 2021-01-03 falls in 2020-W53.
    """
    return calendar_between(
        spark.range(1).select(F.lit(start).alias("start"), F.lit(end).alias("end"))
    )


def calendar_between(bounds: DataFrame) -> DataFrame:
    """The ISO calendar of every day from ``start`` to ``end`` of each row of ``bounds``.

    The bounds stay in Spark (for example the span of a stored calendar or of a feed), so no
    value passes through the driver.
    """
    days = bounds.select(F.explode(F.sequence("start", "end")).alias("date"))
    return days.select(
        "date",
        F.extract(F.lit("YEAROFWEEK"), F.col("date")).cast("int").alias("year"),
        F.weekofyear("date").cast("int").alias("week_of_year"),
    )


def day_labels(dim_date: DataFrame) -> DataFrame:
    """Every calendar day with its week label ``year-Www``."""
    return dim_date.withColumn("year_week", year_week_label("year", "week_of_year"))


def week_calendar(dim_date: DataFrame) -> DataFrame:
    """One row per week label with the first and last day that carries it.

    A week cut by the calendar's ends keeps only the days present, so a calendar starting on
    2020-01-01 gives 2020-W01 from 2020-01-01 to 2020-01-05. One aggregation gives both bounds,
    and joining facts to this one row per label never multiplies them by the days of a week.
    """
    return (
        day_labels(dim_date)
        .groupBy("year_week")
        .agg(F.min("date").alias("week_start_date"), F.max("date").alias("week_end_date"))
    )


def days_with_week_bounds(dim_date: DataFrame) -> DataFrame:
    """Every calendar day with its week label and that week's first and last day."""
    days = day_labels(dim_date)
    weeks = week_calendar(dim_date)
    return days.join(weeks, on="year_week", how="inner").select(
        "date", "year", "week_of_year", "year_week", "week_start_date", "week_end_date"
    )


def week_days(weeks: DataFrame) -> DataFrame:
    """Each week label with every day from its first to its last day, inclusive.

    Used to match facts dated inside a week's bounds with an equi-join on the day instead of
    a range join.
    """
    return weeks.select(
        "year_week",
        F.explode(F.sequence("week_start_date", "week_end_date")).alias("date"),
    )
