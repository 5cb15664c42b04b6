"""Schemas of the surveillance feeds, the dimension tables and the warehouse tables.

Feed schemas list the columns the products read; a feed may carry more columns, and the
readers check that these are present by name. Warehouse schemas fix the column order
and types of the five loaded tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
BIGINT = T.LongType()
DOUBLE = T.DoubleType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()
SHARE = T.DecimalType(4, 2)
SHARE_SUM = T.DecimalType(14, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Daily notifications, long form: one row per country, day, source and indicator.
CASES_DEATHS = _struct(
    ("country", STRING),
    ("country_code", STRING),
    ("continent", STRING),
    ("population", BIGINT),
    ("indicator", STRING),
    ("daily_count", BIGINT),
    ("date", DATE),
    ("rate_14_day", DOUBLE),
    ("source", STRING),
    ("snapshot_date", DATE),
)

# Hospital load, long form: daily occupancy and weekly admission rates.
HOSPITAL_ADMISSIONS = _struct(
    ("country", STRING),
    ("indicator", STRING),
    ("date", DATE),
    ("year_week", STRING),
    ("value", DOUBLE),
    ("source", STRING),
    ("url", STRING),
    ("snapshot_date", DATE),
)

# Weekly testing, one row per country, week and source.
TESTING = _struct(
    ("country", STRING),
    ("country_code", STRING),
    ("year_week", STRING),
    ("new_cases", INT),
    ("tests_done", INT),
    ("population", BIGINT),
    ("testing_rate", DOUBLE),
    ("positivity_rate", DOUBLE),
    ("testing_data_source", STRING),
    ("snapshot_date", DATE),
)

# Government response measures; staged raw, never transformed.
RESPONSE_MEASURES = _struct(
    ("country", STRING),
    ("response_measure", STRING),
    ("date_start", DATE),
    ("date_end", DATE),
)

# Country dimension: names and codes are unique.
COUNTRY_LOOKUP = _struct(
    ("country", STRING),
    ("country_code_2_digit", STRING),
    ("country_code_3_digit", STRING),
    ("continent", STRING),
    ("population", BIGINT),
)

# Calendar: one row per day with its ISO week-year and ISO week.
DIM_DATE = _struct(("date", DATE), ("year", INT), ("week_of_year", INT))

# Listing of the landing area.
LANDED_FILES = _struct(
    ("path", STRING),
    ("feed", STRING),
    ("snapshot_date", DATE),
    ("bytes", BIGINT),
    ("landed_at", TIMESTAMP),
)

# Statistical cross-tab of age shares: a composite key, then one text column per year.
CROSSTAB_KEY = "indic_geo"
CROSSTAB_YEARS = tuple(range(2008, 2020))


def crosstab_year_column(year: int) -> str:
    """Name of the cross-tab column holding one year's cells."""
    return f"y{year}"


POPULATION_BY_AGE = _struct(
    (CROSSTAB_KEY, STRING), *[(crosstab_year_column(y), STRING) for y in CROSSTAB_YEARS]
)

FEEDS = {
    "cases_deaths": CASES_DEATHS,
    "hospital_admissions": HOSPITAL_ADMISSIONS,
    "testing": TESTING,
    "response_measures": RESPONSE_MEASURES,
    "country_lookup": COUNTRY_LOOKUP,
    "dim_date": DIM_DATE,
    "population_by_age": POPULATION_BY_AGE,
    "landed_files": LANDED_FILES,
}

# ---------------------------------------------------------------------------
# Warehouse tables. Every table starts with the country name and both codes.

CASES_AND_DEATHS_TABLE = _struct(
    ("country", STRING),
    ("country_code_2_digit", STRING),
    ("country_code_3_digit", STRING),
    ("population", BIGINT),
    ("reported_date", DATE),
    ("cases_count", BIGINT),
    ("deaths_count", BIGINT),
    ("source", STRING),
)

DAILY_HOSPITAL_TABLE = _struct(
    ("country", STRING),
    ("country_code_2_digit", STRING),
    ("country_code_3_digit", STRING),
    ("population", BIGINT),
    ("reported_date", DATE),
    ("hospital_occupancy_count", DOUBLE),
    ("ICU_occupancy_count", DOUBLE),
    ("source", STRING),
)

WEEKLY_HOSPITAL_TABLE = _struct(
    ("country", STRING),
    ("country_code_2_digit", STRING),
    ("country_code_3_digit", STRING),
    ("population", BIGINT),
    ("reported_year_week", STRING),
    ("reported_week_start_date", DATE),
    ("reported_week_end_date", DATE),
    ("new_hospital_occupancy_count", DOUBLE),
    ("new_ICU_occupancy_count", DOUBLE),
    ("source", STRING),
)

TESTING_TABLE = _struct(
    ("country", STRING),
    ("country_code_2_digit", STRING),
    ("country_code_3_digit", STRING),
    ("new_cases", INT),
    ("tests_done", INT),
    ("population", BIGINT),
    ("testing_rate", DOUBLE),
    ("positivity_rate", DOUBLE),
    ("year_week", STRING),
    ("week_start_date", DATE),
    ("week_end_date", DATE),
    ("testing_data_source", STRING),
)

POPULATION_TABLE = _struct(
    ("country", STRING),
    ("country_code_2_digit", STRING),
    ("country_code_3_digit", STRING),
    ("population", BIGINT),
    ("age_group_0_14", SHARE_SUM),
    ("age_group_15_24", SHARE_SUM),
    ("age_group_25_49", SHARE_SUM),
    ("age_group_50_64", SHARE_SUM),
    ("age_group_65_79", SHARE_SUM),
    ("age_group_80_max", SHARE_SUM),
)

# Files, bytes, empty files and last arrival per landing folder and snapshot day.
ARRIVAL_COUNTS = _struct(
    ("feed", STRING),
    ("snapshot_date", DATE),
    ("files", BIGINT),
    ("bytes", BIGINT),
    ("empty_files", BIGINT),
    ("last_landed_at", TIMESTAMP),
)

WAREHOUSE_TABLES = {
    "cases_and_deaths": CASES_AND_DEATHS_TABLE,
    "weekly_hospital_admissions": WEEKLY_HOSPITAL_TABLE,
    "daily_hospital_admissions": DAILY_HOSPITAL_TABLE,
    "testing": TESTING_TABLE,
    "population": POPULATION_TABLE,
}

# ---------------------------------------------------------------------------
# Pivot labels: the feed's indicator value, then the output column it fills.

CASES_LABELS = {"confirmed cases": "cases_count", "deaths": "deaths_count"}

DAILY_HOSPITAL_LABELS = {
    "Daily hospital occupancy": "hospital_occupancy_count",
    "Daily ICU occupancy": "ICU_occupancy_count",
}

WEEKLY_HOSPITAL_LABELS = {
    "Weekly new hospital admissions per 100k": "new_hospital_occupancy_count",
    "Weekly new ICU admissions per 100k": "new_ICU_occupancy_count",
}

# Age bands of the cross-tab key, then the output column of each band's share.
AGE_BAND_LABELS = {
    "Y0_14": "age_group_0_14",
    "Y15_24": "age_group_15_24",
    "Y25_49": "age_group_25_49",
    "Y50_64": "age_group_50_64",
    "Y65_79": "age_group_65_79",
    "Y80_MAX": "age_group_80_max",
}

# Indicator prefixes that route hospital rows to the daily and the weekly product.
DAILY_PREFIX = "Daily"
WEEKLY_PREFIX = "Weekly"

# Feeds the daily run expects in the landing area; the first four are fetched remotely.
FETCHED_FEEDS = ("cases_deaths", "hospital_admissions", "testing", "country_response")
EXPECTED_FEEDS = FETCHED_FEEDS + ("country_lookup", "dim_date", "population_by_age")
