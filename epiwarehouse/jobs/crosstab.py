"""Jobs over the statistical cross-tab of age shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwarehouse import schemas
from epiwarehouse.functions import age_band, area_after_first_comma, area_part, parse_flagged_share
from epiwarehouse.operators import join_lookup_by_code
from epiwarehouse.plans.population import age_shares_by_area, key_and_year, year_column
from epiwarehouse.sources.warehouse import quote_name
from epiwarehouse.tables import Inputs

KEY = schemas.CROSSTAB_KEY


def crosstab_year_cells(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """The cross-tab key and one year's cell, both unchanged."""
    return key_and_year(Inputs(spark, root).population_by_age(), year, KEY)


def crosstab_country_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cross-tab rows whose area, the text after the first comma, has exactly two characters."""
    crosstab = Inputs(spark, root).population_by_age()
    return crosstab.where(F.length(area_after_first_comma(KEY)) == 2)


def crosstab_rows_with_country(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Cross-tab rows whose area is a lookup two-letter code, with the lookup's name and
    three-letter code and one year's cell unchanged."""
    inputs = Inputs(spark, root)
    crosstab = inputs.population_by_age()
    rows = crosstab.select(
        F.col(KEY).alias("key"),
        area_after_first_comma(KEY).alias("area"),
        F.col(quote_name(year_column(crosstab, year))).alias("share_text"),
    )
    joined = join_lookup_by_code(
        rows, inputs.country_lookup(), "area", "country_code_2_digit",
        ("country", "country_code_3_digit"),
    )
    return joined.select("key", "area", "country", "country_code_3_digit", "share_text")


def crosstab_parsed_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of every year column as an exact decimal, the missing marker as NULL.

    The twelve year columns are unpivoted into one (key, year, cell) row each.
    """
    crosstab = Inputs(spark, root).population_by_age()
    year_cols = [schemas.crosstab_year_column(y) for y in schemas.CROSSTAB_YEARS]
    long = crosstab.unpivot([KEY], year_cols, "year_column", "cell")
    return long.select(
        F.col(KEY).alias("key"),
        F.substring("year_column", 2, 4).cast("int").alias("year"),
        "cell",
        parse_flagged_share("cell").alias("share"),
    )


def crosstab_key_parts(spark: SparkSession, root: str) -> DataFrame:
    """The composite key split into age group and area."""
    crosstab = Inputs(spark, root).population_by_age()
    return crosstab.select(
        F.col(KEY).alias("key"), age_band(KEY).alias("age_group"), area_part(KEY).alias("area")
    )


def age_shares_per_area(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """One year's age shares as one row per area, aggregates and unknown codes included."""
    return age_shares_by_area(Inputs(spark, root).population_by_age(), year)
