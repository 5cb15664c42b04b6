"""Column-level jobs: projections, renames, derived columns and the scalar text, number and
date functions the products are built from, each run over a whole stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwarehouse import schemas
from epiwarehouse.functions import iso_week_label, parse_day, year_week_label
from epiwarehouse.tables import Inputs

KEY = schemas.CROSSTAB_KEY


def hospital_core_columns(spark: SparkSession, root: str) -> DataFrame:
    """The hospital feed reduced to the columns the products read, in a fixed order."""
    return Inputs(spark, root).hospital_admissions().select(
        "country", "date", "indicator", "value", "source"
    )


def hospital_rows_with_iso_week(spark: SparkSession, root: str) -> DataFrame:
    """Every hospital column, plus the ISO week label of the row's date."""
    feed = Inputs(spark, root).hospital_admissions()
    return feed.select("*", iso_week_label("date").alias("iso_week"))


def notifications_under_table_names(spark: SparkSession, root: str) -> DataFrame:
    """Notification columns projected under the warehouse's names."""
    feed = Inputs(spark, root).cases_deaths()
    return feed.select(
        "country",
        F.col("country_code").alias("country_code_3_digit"),
        "population",
        F.col("date").alias("reported_date"),
        "indicator",
        "daily_count",
        "source",
    )


def notifications_without_rates(spark: SparkSession, root: str) -> DataFrame:
    """The notification feed without the feed's own 14-day rate; unknown names are ignored."""
    return Inputs(spark, root).cases_deaths().drop("rate_14_day", "no_such_column")


def hospital_with_renamed_columns(spark: SparkSession, root: str) -> DataFrame:
    """The hospital feed with the day and label columns renamed; unknown names are ignored."""
    return Inputs(spark, root).hospital_admissions().withColumnsRenamed(
        {"date": "reported_date", "year_week": "reported_year_week", "no_such_column": "x"}
    )


def calendar_with_derived_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each calendar day with its week label and whether it opens its ISO week (a Monday)."""
    days = Inputs(spark, root).dim_date()
    return days.withColumns(
        {
            "year_week": year_week_label("year", "week_of_year"),
            "is_week_start": F.dayofweek("date") == 2,
        }
    )


def notification_labels(spark: SparkSession, root: str) -> DataFrame:
    """``country:daily_count`` per notification row; NULL when either part is NULL."""
    feed = Inputs(spark, root).cases_deaths()
    return feed.select(
        "country",
        "daily_count",
        F.concat(F.col("country"), F.lit(":"), F.col("daily_count").cast("string")).alias("label"),
    )


def padded_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Each calendar day's ISO week as two characters, zero-padded."""
    days = Inputs(spark, root).dim_date()
    return days.select("date", F.lpad(F.col("week_of_year").cast("string"), 2, "0").alias("week"))


def crosstab_key_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Each cross-tab key split at commas into an array."""
    crosstab = Inputs(spark, root).population_by_age()
    return crosstab.select(F.col(KEY).alias("key"), F.split(KEY, ",").alias("parts"))


def crosstab_key_second_parts(spark: SparkSession, root: str) -> DataFrame:
    """The second comma-separated part of each cross-tab key; NULL when there is none."""
    crosstab = Inputs(spark, root).population_by_age()
    return crosstab.select(F.col(KEY).alias("key"), F.get(F.split(KEY, ","), 1).alias("area"))


def crosstab_cleaned_text(spark: SparkSession, root: str) -> DataFrame:
    """Each cross-tab key without ``PC_`` and its 2019 cell without flag letters."""
    crosstab = Inputs(spark, root).population_by_age()
    return crosstab.select(
        F.col(KEY).alias("key"),
        F.regexp_replace(KEY, "PC_", "").alias("band_and_area"),
        F.regexp_replace("y2019", "[a-z]", "").alias("unflagged"),
    )


def country_name_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Each lookup country with the number of characters of its name."""
    lookup = Inputs(spark, root).country_lookup()
    return lookup.select("country", F.length("country").alias("name_length"))


def crosstab_cells_as_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Each 2019 cell, trimmed, read as decimal(4,2); flagged, missing or too large give NULL."""
    crosstab = Inputs(spark, root).population_by_age()
    return crosstab.select(
        F.col(KEY).alias("key"), F.trim("y2019").try_cast(schemas.SHARE).alias("share")
    )


def landing_days(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file's arrival day (from its timestamp) and folder day (from its path)."""
    listing = Inputs(spark, root).landed_files()
    return listing.select(
        "path",
        parse_day("landed_at").alias("landed_day"),
        parse_day(F.get(F.split("path", "/"), 2)).alias("folder_day"),
    )


def calendar_week_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each calendar day's week label ``yyyy-Www``."""
    days = Inputs(spark, root).dim_date()
    return days.select("date", year_week_label("year", "week_of_year").alias("year_week"))
