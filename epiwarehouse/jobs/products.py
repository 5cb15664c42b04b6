"""Jobs that build the warehouse products and load them into their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwarehouse.plans.calendar import calendar_between, days_with_week_bounds, week_calendar
from epiwarehouse.plans.cases import CASES_AND_DEATHS_SQL, cases_and_deaths
from epiwarehouse.plans.hospital import daily_hospital_admissions, weekly_hospital_admissions
from epiwarehouse.plans.loads import WAREHOUSE_DB, hospital_admissions_load, load_product
from epiwarehouse.plans.population import population_age_shares
from epiwarehouse.plans.testing import weekly_testing
from epiwarehouse.tables import Inputs


def load_cases_and_deaths(
    spark: SparkSession, root: str, database: str = WAREHOUSE_DB
) -> DataFrame:
    """Daily cases and deaths per European country, day and source, loaded as
    ``cases_and_deaths``; returns the table's content."""
    inputs = Inputs(spark, root)
    product = cases_and_deaths(inputs.cases_deaths(), inputs.country_lookup())
    return spark.table(load_product(product, "cases_and_deaths", database))


def load_daily_hospital_admissions(
    spark: SparkSession, root: str, database: str = WAREHOUSE_DB
) -> DataFrame:
    """Daily hospital and ICU occupancy per country, day and source, loaded as
    ``daily_hospital_admissions``."""
    inputs = Inputs(spark, root)
    product = daily_hospital_admissions(inputs.hospital_admissions(), inputs.country_lookup())
    return spark.table(load_product(product, "daily_hospital_admissions", database))


def load_weekly_hospital_admissions(
    spark: SparkSession, root: str, database: str = WAREHOUSE_DB
) -> DataFrame:
    """Weekly hospital and ICU admission rates per country, week and source, loaded as
    ``weekly_hospital_admissions``."""
    inputs = Inputs(spark, root)
    product = weekly_hospital_admissions(
        inputs.hospital_admissions(), inputs.country_lookup(), week_calendar(inputs.dim_date())
    )
    return spark.table(load_product(product, "weekly_hospital_admissions", database))


def load_hospital_tables(
    spark: SparkSession, root: str, database: str = WAREHOUSE_DB
) -> DataFrame:
    """Both hospital tables from one pass over the hospital feed; rows per table loaded."""
    inputs = Inputs(spark, root)
    return hospital_admissions_load(
        inputs.hospital_admissions(),
        inputs.country_lookup(),
        week_calendar(inputs.dim_date()),
        database,
    )


def load_testing(spark: SparkSession, root: str, database: str = WAREHOUSE_DB) -> DataFrame:
    """Weekly testing rows with lookup codes and ISO week bounds, loaded as ``testing``."""
    inputs = Inputs(spark, root)
    product = weekly_testing(
        inputs.testing(), inputs.country_lookup(), week_calendar(inputs.dim_date())
    )
    return spark.table(load_product(product, "testing", database))


def load_population(
    spark: SparkSession, root: str, database: str = WAREHOUSE_DB, year: int = 2019
) -> DataFrame:
    """Each country's share of people in six age bands for one year, loaded as ``population``."""
    inputs = Inputs(spark, root)
    product = population_age_shares(inputs.population_by_age(), inputs.country_lookup(), year)
    return spark.table(load_product(product, "population", database))


def week_calendar_of_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """One row per ISO week label of the date dimension with its first and last day."""
    return week_calendar(Inputs(spark, root).dim_date())


def calendar_days_with_week_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day with its week label and the week's first and last day."""
    return days_with_week_bounds(Inputs(spark, root).dim_date())


def calendar_for_dim_date_span(spark: SparkSession, root: str) -> DataFrame:
    """A generated ISO calendar over the first to the last day of the stored date dimension."""
    days = Inputs(spark, root).dim_date()
    bounds = days.agg(F.min("date").alias("start"), F.max("date").alias("end"))
    return calendar_between(bounds)


def cases_and_deaths_in_sql(spark: SparkSession, root: str) -> DataFrame:
    """The cases product written as Spark SQL over the feed and the lookup bound as views."""
    inputs = Inputs(spark, root)
    return spark.sql(
        CASES_AND_DEATHS_SQL, feed=inputs.cases_deaths(), lookup=inputs.country_lookup()
    )
