"""Jobs over the raw feeds: filters, routing, pivots, group bounds, joins and sorts.

These are the building blocks of the products, run on their own over whole feeds so each
can be checked and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwarehouse import schemas
from epiwarehouse.operators import (
    join_lookup_by_name,
    join_week_calendar,
    partition_bounds,
    pivot_discover_labels,
    pivot_sum,
    route_by_prefix,
    sort_ascending,
    sort_descending,
    sort_entity_latest_first,
)
from epiwarehouse.plans.calendar import week_calendar
from epiwarehouse.plans.cases import european_rows, pivot_cases
from epiwarehouse.plans.hospital import daily_hospital_admissions
from epiwarehouse.tables import Inputs

# Output columns of the all-label hospital pivot, by indicator label.
HOSPITAL_MEASURE_COLUMNS = {
    "Daily hospital occupancy": "daily_hospital_occupancy",
    "Daily ICU occupancy": "daily_icu_occupancy",
    "Weekly new hospital admissions per 100k": "weekly_hospital_admissions_per_100k",
    "Weekly new ICU admissions per 100k": "weekly_icu_admissions_per_100k",
}


def european_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Notification rows whose continent is exactly ``Europe`` (case and blanks matter)."""
    return Inputs(spark, root).cases_deaths().where(F.col("continent") == "Europe")


def notifications_with_country(spark: SparkSession, root: str) -> DataFrame:
    """Notification rows whose country is not NULL."""
    return Inputs(spark, root).cases_deaths().where(F.col("country").isNotNull())


def european_notifications_with_country(spark: SparkSession, root: str) -> DataFrame:
    """Notification rows in Europe with a country: both conditions must be true."""
    return european_rows(Inputs(spark, root).cases_deaths())


def routed_hospital_rows(spark: SparkSession, root: str) -> DataFrame:
    """Hospital rows routed to a ``daily`` or ``weekly`` branch by indicator prefix.

    One pass over the feed; rows with other or NULL indicators go to no branch.
    """
    feed = Inputs(spark, root).hospital_admissions()
    prefixes = {"daily": schemas.DAILY_PREFIX, "weekly": schemas.WEEKLY_PREFIX}
    routed = route_by_prefix(feed, "indicator", prefixes, "branch")
    return routed.select("branch", *feed.columns)


def first_date_per_week_label(spark: SparkSession, root: str) -> DataFrame:
    """Earliest reported date per week label of the hospital feed, labels exactly as written."""
    feed = Inputs(spark, root).hospital_admissions()
    return feed.groupBy("year_week").agg(F.min("date").alias("first_date"))


def last_date_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Latest reported date per reporting source of the notification feed."""
    feed = Inputs(spark, root).cases_deaths()
    return feed.groupBy("source").agg(F.max("date").alias("last_date"))


def cases_wide_all_continents(spark: SparkSession, root: str) -> DataFrame:
    """The whole notification feed as one row per country, code, population, day and source,
    with a cases and a deaths column; no filter and no lookup."""
    return pivot_cases(Inputs(spark, root).cases_deaths())


def hospital_wide_all_labels(spark: SparkSession, root: str) -> DataFrame:
    """The whole hospital feed as one row per country, day and source with one double column
    per listed indicator; no filter and no lookup."""
    feed = Inputs(spark, root).hospital_admissions()
    return pivot_sum(
        feed, ("country", "date", "source"), "indicator", "value", HOSPITAL_MEASURE_COLUMNS
    )


def hospital_wide_discovered_labels(spark: SparkSession, root: str) -> DataFrame:
    """The hospital feed pivoted with one column per indicator label found in the data."""
    feed = Inputs(spark, root).hospital_admissions()
    return pivot_discover_labels(feed, ("country", "date", "source"), "indicator", "value")


def notifications_with_country_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Every notification row with a country, plus that country's first and last date."""
    return partition_bounds(Inputs(spark, root).cases_deaths(), "country", "date")


def hospital_with_lookup_codes(spark: SparkSession, root: str) -> DataFrame:
    """Hospital rows whose country is a lookup name, with the lookup's codes and population."""
    inputs = Inputs(spark, root)
    return join_lookup_by_name(
        inputs.hospital_admissions(),
        inputs.country_lookup(),
        ("country_code_2_digit", "country_code_3_digit", "population"),
    )


def testing_with_week_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Testing rows whose week label is a calendar label, with the week's first and last day."""
    inputs = Inputs(spark, root)
    return join_week_calendar(inputs.testing(), week_calendar(inputs.dim_date()))


def testing_by_week_label(spark: SparkSession, root: str) -> DataFrame:
    """All testing rows in one global order: week label ascending, NULL labels first."""
    return sort_ascending(Inputs(spark, root).testing(), "year_week")


def hospital_newest_first(spark: SparkSession, root: str) -> DataFrame:
    """All hospital rows in one global order: date descending, NULL dates last."""
    return sort_descending(Inputs(spark, root).hospital_admissions(), "date")


def daily_hospital_for_display(spark: SparkSession, root: str) -> DataFrame:
    """The daily hospital product ordered by country, then newest day first."""
    inputs = Inputs(spark, root)
    product = daily_hospital_admissions(inputs.hospital_admissions(), inputs.country_lookup())
    return sort_entity_latest_first(product, "country", "reported_date")
