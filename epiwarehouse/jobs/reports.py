"""Jobs reporting data quality and dashboard figures over the whole feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from epiwarehouse.plans import analytics, curves, forecast, nowcast, positivity, quality, totals
from epiwarehouse.plans.calendar import week_calendar
from epiwarehouse.plans.loads import WAREHOUSE_DB, load_side_table
from epiwarehouse.plans.population import population_age_shares
from epiwarehouse.plans.testing import weekly_testing
from epiwarehouse.sources.warehouse import declare_table, qualified, reload_table
from epiwarehouse.session import external_location
from epiwarehouse.tables import Inputs

QUARANTINE_TABLE = "quarantined_week_labels"


def feed_row_losses(spark: SparkSession, root: str) -> DataFrame:
    """Rows per feed and reason, accounting for every row the products drop."""
    i = Inputs(spark, root)
    return quality.feed_row_losses(
        i.cases_deaths(),
        i.hospital_admissions(),
        i.testing(),
        i.country_lookup(),
        week_calendar(i.dim_date()),
    )


def unmatched_country_names(spark: SparkSession, root: str) -> DataFrame:
    """Feed country names that match no lookup country, with row counts and a likely match."""
    i = Inputs(spark, root)
    feeds = {
        "cases_deaths": i.cases_deaths(),
        "hospital_admissions": i.hospital_admissions(),
        "testing": i.testing(),
    }
    return quality.unmatched_country_names(feeds, i.country_lookup())


def duplicate_notification_rows(spark: SparkSession, root: str) -> DataFrame:
    """Notification rows delivered more than once, with their number of copies."""
    return quality.duplicate_rows(Inputs(spark, root).cases_deaths())


def lateness_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many days after their reported day the rows of the daily feeds landed."""
    i = Inputs(spark, root)
    return quality.lateness_distribution(
        {"cases_deaths": i.cases_deaths(), "hospital_admissions": i.hospital_admissions()}
    )


def quarantine_bad_week_labels(
    spark: SparkSession, root: str, database: str = WAREHOUSE_DB
) -> DataFrame:
    """Sets aside weekly feed rows whose week label is missing or not a calendar week in the
    side table ``quarantined_week_labels``, replacing its content; returns the table."""
    i = Inputs(spark, root)
    rows = quality.bad_week_label_rows(
        i.hospital_admissions(), i.testing(), week_calendar(i.dim_date())
    )
    table = declare_table(
        spark,
        QUARANTINE_TABLE,
        rows.schema,
        location=external_location(spark, database, QUARANTINE_TABLE),
        database=database,
    )
    reload_table(rows, table)
    return spark.table(qualified(database, QUARANTINE_TABLE))


def week_label_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Hospital week labels that differ from the ISO week of the row's date."""
    return quality.week_label_mismatches(Inputs(spark, root).hospital_admissions())


def weekly_cases_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cases, deaths and cases per 100k per European country."""
    i = Inputs(spark, root)
    return analytics.weekly_cases_deaths(i.cases_deaths(), i.country_lookup())


def country_cumulative_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total cases and deaths, deaths per 100k and case fatality per country."""
    i = Inputs(spark, root)
    return analytics.country_cumulative_totals(i.cases_deaths(), i.country_lookup())


def continent_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily cases, deaths and reporting countries per lookup continent."""
    i = Inputs(spark, root)
    return analytics.continent_daily_totals(i.cases_deaths(), i.country_lookup())


def recomputed_14_day_rate(spark: SparkSession, root: str) -> DataFrame:
    """Each country's 14-day notification rate per 100k for every day of its span."""
    i = Inputs(spark, root)
    return analytics.recomputed_14_day_rate(i.cases_deaths(), i.country_lookup())


def testing_vs_reported_cases(spark: SparkSession, root: str) -> DataFrame:
    """Weekly tests and positivity per country beside the cases notified that week."""
    i = Inputs(spark, root)
    lookup = i.country_lookup()
    weeks = week_calendar(i.dim_date())
    product = weekly_testing(i.testing(), lookup, weeks)
    return analytics.testing_vs_reported_cases(product, i.cases_deaths(), weeks)


def weekly_peak_hospital_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Peak daily hospital occupancy per country and ISO week, with the days reported."""
    i = Inputs(spark, root)
    return analytics.weekly_peak_hospital_occupancy(i.hospital_admissions(), i.country_lookup())


def age_structure_vs_mortality(spark: SparkSession, root: str) -> DataFrame:
    """Each country's share of people aged 65 and over beside its deaths per 100k."""
    i = Inputs(spark, root)
    shares = population_age_shares(i.population_by_age(), i.country_lookup())
    return analytics.age_structure_vs_mortality(shares, i.cases_deaths())


def approx_distinct_sources_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct reporting sources per country."""
    return analytics.approx_distinct_sources_per_country(Inputs(spark, root).cases_deaths())


def approx_positivity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of positivity per week label."""
    return analytics.approx_positivity_quantiles(Inputs(spark, root).testing())


def cases_revisions_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """How each country-day case count changed after the first snapshot that reported it."""
    return quality.cases_revisions(Inputs(spark, root).cases_deaths())


def testing_positivity_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Testing rows whose positivity or counts disagree, with the reason."""
    return quality.testing_inconsistencies(Inputs(spark, root).testing())


def surveillance_totals(spark: SparkSession, root: str) -> DataFrame:
    """Cases and deaths per source, country and continent with every subtotal."""
    i = Inputs(spark, root)
    return totals.surveillance_totals(i.cases_deaths(), i.country_lookup())


def nowcast_recent_cases(
    spark: SparkSession, root: str, as_of: dt.date = dt.date(2023, 12, 31)
) -> DataFrame:
    """Cases of the four weeks up to ``as_of``: as reported by then, as expected, and as they became."""
    return nowcast.nowcast_recent_cases(Inputs(spark, root).cases_deaths(), as_of)


def hospital_occupancy_forecast(
    spark: SparkSession, root: str, learn_until: dt.date = dt.date(2022, 12, 31)
) -> DataFrame:
    """Hospital occupancy two weeks ahead per country and day after ``learn_until``, and what it became."""
    i = Inputs(spark, root)
    return forecast.hospital_occupancy_forecast(
        i.hospital_admissions(), i.cases_deaths(), i.country_lookup(), learn_until
    )


def rolling_positivity_quantiles(
    spark: SparkSession, root: str, database: str = WAREHOUSE_DB
) -> DataFrame:
    """Median and 90th percentile of positivity per country over the quarter up to each week.

    The weekly summaries are loaded as table ``positivity_summaries``, and the answers come from it.
    """
    i = Inputs(spark, root)
    weeks = week_calendar(i.dim_date())
    summaries = positivity.positivity_summaries(weekly_testing(i.testing(), i.country_lookup(), weeks))
    table = load_side_table(summaries, "positivity_summaries", database)
    return positivity.rolling_positivity(spark.table(table), weeks)


def similar_epidemic_curves(spark: SparkSession, root: str) -> DataFrame:
    """The five countries with the most similar weekly case curve for each country."""
    i = Inputs(spark, root)
    return curves.similar_epidemic_curves(
        i.cases_deaths(), i.country_lookup(), week_calendar(i.dim_date())
    )
