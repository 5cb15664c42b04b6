"""Daily hospital occupancy and weekly admission rates (tables ``daily_hospital_admissions``
and ``weekly_hospital_admissions``).

Rows are routed by indicator prefix: ``Daily...`` rows feed the daily table, ``Weekly...`` rows
the weekly one; other and NULL labels feed neither. Codes and population come from the
lookup. Weekly values are admission rates per 100k even though their columns are named
``new_*_occupancy_count``; they do not add up across countries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwarehouse import schemas
from epiwarehouse.operators import (
    join_lookup_by_name,
    join_week_calendar,
    label_sums,
    pivot_sum,
    route_by_prefix,
)

LOOKUP_ATTRS = ("country_code_2_digit", "country_code_3_digit", "population")
BRANCHES = {"daily": schemas.DAILY_PREFIX, "weekly": schemas.WEEKLY_PREFIX}
ALL_LABELS = {**schemas.DAILY_HOSPITAL_LABELS, **schemas.WEEKLY_HOSPITAL_LABELS}


def _daily_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "country",
        *LOOKUP_ATTRS,
        F.col("date").alias("reported_date"),
        *schemas.DAILY_HOSPITAL_LABELS.values(),
        "source",
    )


def _weekly_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "country",
        *LOOKUP_ATTRS,
        F.col("year_week").alias("reported_year_week"),
        F.col("week_start_date").alias("reported_week_start_date"),
        F.col("week_end_date").alias("reported_week_end_date"),
        *schemas.WEEKLY_HOSPITAL_LABELS.values(),
        "source",
    )


def daily_hospital_admissions(feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Daily hospital and ICU occupancy per country, day and source.

    Groups of only unlisted ``Daily`` labels still give a row, with NULL measures. Week labels
    and URLs play no part.
    """
    rows = feed.where(F.col("indicator").startswith(schemas.DAILY_PREFIX)).select(
        "country", "date", "source", "indicator", "value"
    )
    matched = join_lookup_by_name(rows, lookup, LOOKUP_ATTRS)
    wide = pivot_sum(
        matched,
        ("country", "date", "source", *LOOKUP_ATTRS),
        "indicator",
        "value",
        schemas.DAILY_HOSPITAL_LABELS,
    )
    return _daily_columns(wide)


def weekly_hospital_admissions(feed: DataFrame, lookup: DataFrame, weeks: DataFrame) -> DataFrame:
    """Weekly hospital and ICU admission rates per country, week and source, with week bounds.

    ``weeks`` has one row per label, so each feed row is counted once; malformed, NULL and
    out-of-calendar labels drop. The row's date plays no part.
    """
    rows = feed.where(F.col("indicator").startswith(schemas.WEEKLY_PREFIX)).select(
        "country", "year_week", "source", "indicator", "value"
    )
    matched = join_week_calendar(join_lookup_by_name(rows, lookup, LOOKUP_ATTRS), weeks)
    wide = pivot_sum(
        matched,
        ("country", "year_week", "source", *LOOKUP_ATTRS, "week_start_date", "week_end_date"),
        "indicator",
        "value",
        schemas.WEEKLY_HOSPITAL_LABELS,
    )
    return _weekly_columns(wide)


def hospital_measures(feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Routed hospital rows summed to (branch, country, day, week label, source).

    This one pass over the feed carries everything both hospital tables need, at a grain no
    coarser than either, so both can be finished from it without reading the feed again.
    """
    routed = route_by_prefix(
        feed.select("country", "indicator", "date", "year_week", "value", "source"),
        "indicator",
        BRANCHES,
        "branch",
    )
    matched = join_lookup_by_name(routed, lookup, LOOKUP_ATTRS)
    return matched.groupBy(
        "branch", "country", "date", "year_week", "source", *LOOKUP_ATTRS
    ).agg(*label_sums("indicator", "value", ALL_LABELS))


def daily_from_measures(measures: DataFrame) -> DataFrame:
    """The daily table from ``hospital_measures``: partial sums summed again."""
    daily = measures.where(F.col("branch") == "daily")
    wide = daily.groupBy("country", "date", "source", *LOOKUP_ATTRS).agg(
        *[F.sum(c).alias(c) for c in schemas.DAILY_HOSPITAL_LABELS.values()]
    )
    return _daily_columns(wide)


def weekly_from_measures(measures: DataFrame, weeks: DataFrame) -> DataFrame:
    """The weekly table from ``hospital_measures`` and the week calendar."""
    weekly = join_week_calendar(measures.where(F.col("branch") == "weekly"), weeks)
    wide = weekly.groupBy(
        "country", "year_week", "source", *LOOKUP_ATTRS, "week_start_date", "week_end_date"
    ).agg(*[F.sum(c).alias(c) for c in schemas.WEEKLY_HOSPITAL_LABELS.values()])
    return _weekly_columns(wide)
