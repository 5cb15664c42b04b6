"""The weekly overview of a dashboard, read from the stored warehouse tables alone."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwarehouse.functions import iso_week_label

WEEKLY_FIGURES = (
    "cases", "deaths", "peak_occupancy", "highest_admission_rate", "tests", "test_positives"
)


def country_week_overview(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """One row per country and week that any of the weekly figures has, read by table name.

    ``tables`` maps the five warehouse tables to their qualified names, as ``open_warehouse`` returns
    them. Cases, deaths and tests are sums over sources, occupancy is the peak of the week's days,
    and the admission rate is the highest of any source, since rates do not add up. A figure is NULL
    where its table has nothing for that country and week.

    Every table is reduced to one row per country and week before the figures meet, and they meet
    in one aggregation instead of a chain of outer joins.
    """
    cases = spark.table(tables["cases_and_deaths"]).where("reported_date IS NOT NULL")
    beds = spark.table(tables["daily_hospital_admissions"]).where("reported_date IS NOT NULL")
    rates = spark.table(tables["weekly_hospital_admissions"])
    tests = spark.table(tables["testing"])
    week = iso_week_label("reported_date").alias("year_week")
    per_day = beds.groupBy("country", "reported_date").agg(
        F.sum("hospital_occupancy_count").alias("occupancy")
    )
    parts = [
        cases.groupBy("country", week).agg(
            F.sum("cases_count").alias("cases"), F.sum("deaths_count").alias("deaths")
        ),
        per_day.where("occupancy IS NOT NULL").groupBy("country", week).agg(
            F.max("occupancy").alias("peak_occupancy")
        ),
        rates.groupBy("country", F.col("reported_year_week").alias("year_week")).agg(
            F.max("new_hospital_occupancy_count").alias("highest_admission_rate")
        ),
        tests.groupBy("country", "year_week").agg(
            F.sum("tests_done").alias("tests"), F.sum("new_cases").alias("test_positives")
        ),
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    weekly = every.groupBy("country", "year_week").agg(*[F.max(c).alias(c) for c in WEEKLY_FIGURES])
    elderly = spark.table(tables["population"]).select(
        "country", (F.col("age_group_65_79") + F.col("age_group_80_max")).alias("share_65_plus")
    )
    return weekly.join(elderly, "country", "left").select(
        "country", "year_week", *WEEKLY_FIGURES, "share_65_plus"
    )
