"""Jobs on response measures, silent sources and past states of the cases product."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwarehouse.plans import history, measures
from epiwarehouse.plans.analytics import weekly_peak_hospital_occupancy
from epiwarehouse.plans.cases import cases_and_deaths
from epiwarehouse.plans.loads import WAREHOUSE_DB, load_side_table
from epiwarehouse.tables import Inputs


def cases_and_deaths_as_of(
    spark: SparkSession, root: str, as_of: dt.date = dt.date(2022, 6, 30)
) -> DataFrame:
    """The cases product as the daily load of ``as_of`` gave it, from the rows landed by then.

    The current table is left as it is.
    """
    inputs = Inputs(spark, root)
    landed = inputs.cases_deaths().where(F.col("snapshot_date") <= F.lit(as_of))
    return cases_and_deaths(landed, inputs.country_lookup())


def cases_and_deaths_history(
    spark: SparkSession, root: str, database: str = WAREHOUSE_DB
) -> DataFrame:
    """Every version of each row of the cases product with the snapshots it was valid for, loaded as
    table ``cases_and_deaths_history``."""
    inputs = Inputs(spark, root)
    versions = history.cases_and_deaths_history(inputs.cases_deaths(), inputs.country_lookup())
    return spark.table(load_side_table(versions, "cases_and_deaths_history", database))


def response_measures_active_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Government response measures in force per country and day."""
    inputs = Inputs(spark, root)
    return measures.measures_active_per_day(
        inputs.response_measures(), inputs.country_lookup(), inputs.dim_date()
    )


def cases_around_response_measures(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed cases in the two weeks before and after the start of each response measure."""
    inputs = Inputs(spark, root)
    return measures.cases_around_measures(inputs.response_measures(), inputs.cases_deaths())


def reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a reporting source fell silent between its reports."""
    inputs = Inputs(spark, root)
    return measures.reporting_gaps(inputs.cases_deaths(), inputs.hospital_admissions())


def load_response_measures(
    spark: SparkSession, root: str, database: str = WAREHOUSE_DB
) -> DataFrame:
    """Unbroken periods of each response measure per country, loaded as ``response_measures``."""
    inputs = Inputs(spark, root)
    periods = measures.measure_periods(inputs.response_measures(), inputs.country_lookup())
    return spark.table(load_side_table(periods, "response_measures", database))


def measures_during_high_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Response measures in force during each country's periods of high hospital occupancy."""
    inputs = Inputs(spark, root)
    lookup = inputs.country_lookup()
    return measures.measures_during_high_occupancy(
        weekly_peak_hospital_occupancy(inputs.hospital_admissions(), lookup),
        measures.measure_periods(inputs.response_measures(), lookup),
    )
