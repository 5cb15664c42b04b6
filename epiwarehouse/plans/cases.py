"""Daily cases and deaths per country, day and source (table ``cases_and_deaths``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwarehouse import schemas
from epiwarehouse.operators import pivot_sum
from epiwarehouse.tables import require_columns

CASES_KEYS = ("country", "country_code", "population", "date", "source")


def european_rows(feed: DataFrame, continent: str = "Europe") -> DataFrame:
    """Rows whose continent equals ``continent`` exactly and whose country is not NULL.

    Both conditions must be true; NULL or differently spelt continents fail. The filter is a
    conjunction Spark pushes into the Parquet scan.
    """
    return feed.where((F.col("continent") == continent) & F.col("country").isNotNull())


def pivot_cases(feed: DataFrame) -> DataFrame:
    """The long notification feed as one row per country, code, population, day and source.

    ``cases_count`` and ``deaths_count`` sum ``daily_count`` over the rows labelled exactly
    ``confirmed cases`` and ``deaths``; corrections (negative counts) and repeated rows are
    added; a count is NULL when no such row has a non-NULL value.
    """
    return pivot_sum(feed, CASES_KEYS, "indicator", "daily_count", schemas.CASES_LABELS)


def cases_and_deaths(feed: DataFrame, lookup: DataFrame, continent: str = "Europe") -> DataFrame:
    """Daily cases and deaths of the countries of one continent, conformed to the lookup.

    The continent test uses the feed's own column. The three-letter code and the population
    are the feed's; the two-letter code comes from the lookup, whose exact country names
    decide which rows stay.

    The lookup join runs before the aggregation as a broadcast hash join, in the same stage as
    the scan, so unmatched rows are dropped before the only shuffle. Lookup names are unique,
    so adding the lookup code to the grouping keys changes no group.
    """
    require_columns(feed, list(CASES_KEYS) + ["continent", "indicator", "daily_count"], "feed")
    rows = european_rows(feed, continent).select(*CASES_KEYS, "indicator", "daily_count")
    codes = lookup.select("country", "country_code_2_digit")
    matched = rows.join(codes, on="country", how="inner")
    wide = pivot_sum(
        matched,
        (*CASES_KEYS, "country_code_2_digit"),
        "indicator",
        "daily_count",
        schemas.CASES_LABELS,
    )
    return wide.select(
        "country",
        "country_code_2_digit",
        F.col("country_code").alias("country_code_3_digit"),
        "population",
        F.col("date").alias("reported_date"),
        "cases_count",
        "deaths_count",
        "source",
    )


# The cases product as Spark SQL, over the feed and the lookup passed as ``feed`` and ``lookup``.
CASES_AND_DEATHS_SQL = """
SELECT f.country,
       l.country_code_2_digit,
       f.country_code AS country_code_3_digit,
       f.population,
       f.date AS reported_date,
       sum(CASE WHEN f.indicator = 'confirmed cases' THEN f.daily_count END) AS cases_count,
       sum(CASE WHEN f.indicator = 'deaths' THEN f.daily_count END) AS deaths_count,
       f.source
FROM {feed} AS f
JOIN {lookup} AS l ON f.country = l.country
WHERE f.continent = 'Europe' AND f.country IS NOT NULL
GROUP BY f.country, l.country_code_2_digit, f.country_code, f.population, f.date, f.source
"""
