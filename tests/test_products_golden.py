"""Products on small invented rows whose results are worked out by hand.

All countries, codes, sources and figures below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from epiwarehouse import schemas
from epiwarehouse.plans.calendar import date_dimension, days_with_week_bounds, week_calendar
from epiwarehouse.plans.cases import cases_and_deaths, pivot_cases
from epiwarehouse.plans.hospital import (
    daily_from_measures,
    daily_hospital_admissions,
    hospital_measures,
    weekly_from_measures,
    weekly_hospital_admissions,
)
from epiwarehouse.plans.population import age_shares_by_area, population_age_shares
from epiwarehouse.plans.testing import weekly_testing

D = dt.date


@pytest.fixture()
def lookup(spark):
    return spark.createDataFrame(
        [("Alpha", "AA", "AAA", "Europe", 1000), ("Beta_Land", "BB", "BBB", "Asia", 2000)],
        schemas.COUNTRY_LOOKUP,
    )


@pytest.fixture()
def weeks(spark):
    return week_calendar(date_dimension(spark, D(2020, 1, 1), D(2021, 12, 31)))


def cases_rows(spark, rows):
    """rows: (country, continent, indicator, count, date, source); other fields fixed."""
    full = [
        (c, "ZZZ", cont, 999, ind, n, d, None, src, d) for c, cont, ind, n, d, src in rows
    ]
    return spark.createDataFrame(full, schemas.CASES_DEATHS)


def test_cases_are_summed_per_country_day_and_source(spark, lookup):
    feed = cases_rows(
        spark,
        [
            ("Alpha", "Europe", "confirmed cases", 3, D(2020, 3, 1), "s1"),
            ("Alpha", "Europe", "confirmed cases", 4, D(2020, 3, 1), "s1"),
            ("Alpha", "Europe", "deaths", 1, D(2020, 3, 1), "s1"),
            ("Alpha", "Europe", "confirmed cases", 5, D(2020, 3, 2), "s1"),
            ("Alpha", "Europe", "confirmed cases", -2, D(2020, 3, 2), "s1"),
            ("Alpha", "Europe", "confirmed cases", 1, D(2020, 3, 2), "s2"),
        ],
    )
    rows = {
        (r.reported_date, r.source): (r.cases_count, r.deaths_count)
        for r in cases_and_deaths(feed, lookup).collect()
    }
    assert rows == {
        (D(2020, 3, 1), "s1"): (7, 1),
        (D(2020, 3, 2), "s1"): (3, None),
        (D(2020, 3, 2), "s2"): (1, None),
    }


def test_cases_take_codes_and_population_from_the_right_side(spark, lookup):
    feed = cases_rows(spark, [("Alpha", "Europe", "deaths", 2, D(2020, 3, 1), "s1")])
    row = cases_and_deaths(feed, lookup).collect()[0]
    assert (row.country_code_2_digit, row.country_code_3_digit, row.population) == (
        "AA",
        "ZZZ",
        999,
    )
    assert cases_and_deaths(feed, lookup).columns == schemas.CASES_AND_DEATHS_TABLE.fieldNames()


def test_absent_label_still_gives_its_column(spark, lookup):
    feed = cases_rows(spark, [("Alpha", "Europe", "confirmed cases", 2, D(2020, 3, 1), "s1")])
    row = cases_and_deaths(feed, lookup).collect()[0]
    assert row.deaths_count is None and row.cases_count == 2


def test_only_unlisted_labels_still_give_a_row(spark, lookup):
    feed = cases_rows(spark, [("Alpha", "Europe", "Confirmed cases", 2, D(2020, 3, 1), "s1")])
    rows = cases_and_deaths(feed, lookup).collect()
    assert [(r.cases_count, r.deaths_count) for r in rows] == [(None, None)]


@pytest.mark.parametrize(
    "country,continent",
    [("Alpha", "Asia"), ("Alpha", "europe"), ("Alpha", "Europe "), ("Alpha", None), (None, "Europe"),
     ("Beta", "Europe"), ("Beta Land", "Europe")],
)
def test_rows_outside_europe_or_the_lookup_are_dropped(spark, lookup, country, continent):
    feed = cases_rows(spark, [(country, continent, "deaths", 1, D(2020, 3, 1), "s1")])
    assert cases_and_deaths(feed, lookup).count() == 0


def test_all_continent_pivot_keeps_label_totals(spark):
    feed = cases_rows(
        spark,
        [
            ("Alpha", "Asia", "confirmed cases", 3, D(2020, 3, 1), "s1"),
            (None, None, "deaths", 2, D(2020, 3, 1), "s1"),
            ("Gamma", "Africa", None, 9, D(2020, 3, 1), None),
            ("Gamma", "Africa", "deaths", 4, None, None),
        ],
    )
    out = pivot_cases(feed).collect()
    assert len(out) == 4
    assert sum(r.cases_count or 0 for r in out) == 3
    assert sum(r.deaths_count or 0 for r in out) == 6


def hospital_rows(spark, rows):
    """rows: (country, indicator, date, year_week, value)."""
    full = [(c, i, d, w, v, "h1", "https://example.invalid/x", d) for c, i, d, w, v in rows]
    return spark.createDataFrame(full, schemas.HOSPITAL_ADMISSIONS)


def test_daily_hospital_pivot_and_lookup_attributes(spark, lookup):
    feed = hospital_rows(
        spark,
        [
            ("Alpha", "Daily hospital occupancy", D(2020, 3, 1), "2020-W09", 10.0),
            ("Alpha", "Daily ICU occupancy", D(2020, 3, 1), "2020-W09", 2.0),
            ("Alpha", "Monthly hospital occupancy", D(2020, 3, 1), "2020-W09", 50.0),
            ("Alpha", "Daily other", D(2020, 3, 2), "2020-W10", 7.0),
        ],
    )
    rows = {r.reported_date: r for r in daily_hospital_admissions(feed, lookup).collect()}
    first = rows[D(2020, 3, 1)]
    assert (first.hospital_occupancy_count, first.ICU_occupancy_count, first.population) == (
        10.0,
        2.0,
        1000,
    )
    second = rows[D(2020, 3, 2)]
    assert (second.hospital_occupancy_count, second.ICU_occupancy_count) == (None, None)


def test_weekly_rate_counts_each_row_once(spark, lookup, weeks):
    feed = hospital_rows(
        spark,
        [
            ("Alpha", "Weekly new hospital admissions per 100k", D(2020, 3, 8), "2020-W10", 1.5),
            ("Alpha", "Weekly new ICU admissions per 100k", D(2020, 3, 8), "2020-W99", 9.0),
            ("Alpha", "Weekly new ICU admissions per 100k", D(2020, 3, 8), "2020-W5", 9.0),
        ],
    )
    rows = weekly_hospital_admissions(feed, lookup, weeks).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.new_hospital_occupancy_count == 1.5
    assert (r.reported_week_start_date, r.reported_week_end_date) == (D(2020, 3, 2), D(2020, 3, 8))
    assert r.new_ICU_occupancy_count is None


def test_one_pass_hospital_tables_equal_the_separate_products(spark, lookup, weeks):
    feed = hospital_rows(
        spark,
        [
            ("Alpha", "Daily hospital occupancy", D(2020, 3, 1), "2020-W09", 10.0),
            ("Alpha", "Daily hospital occupancy", D(2020, 3, 1), "2020-W09", 10.0),
            ("Alpha", "Daily hospital occupancy (estimated)", D(2020, 3, 3), "2020-W10", 1.0),
            ("Alpha", "Weekly new hospital admissions per 100k", D(2020, 3, 8), "2020-W10", 1.5),
            ("Alpha", "Weekly new hospital admissions per 100k", D(2020, 3, 7), "2020-W10", 0.5),
            ("Alpha", None, D(2020, 3, 7), "2020-W10", 0.5),
        ],
    )
    measures = hospital_measures(feed, lookup)
    assert Counter(daily_from_measures(measures).collect()) == Counter(
        daily_hospital_admissions(feed, lookup).collect()
    )
    assert Counter(weekly_from_measures(measures, weeks).collect()) == Counter(
        weekly_hospital_admissions(feed, lookup, weeks).collect()
    )


def test_weekly_testing_copies_no_row_and_has_date_bounds(spark, lookup, weeks):
    feed = spark.createDataFrame(
        [
            ("Alpha", "XX", "2020-W10", 5, 100, 1000, 10.0, 5.0, "lab", D(2020, 3, 9)),
            ("Alpha", "XX", "2020-W10", 5, 100, 1000, 10.0, 5.0, "lab", D(2020, 3, 9)),
            ("Alpha", "XX", "2020-W99", 5, 100, 1000, 10.0, 5.0, "lab", D(2020, 3, 9)),
            ("Alpha", "XX", "2020-W5", 5, 100, 1000, 10.0, 5.0, "lab", D(2020, 3, 9)),
        ],
        schemas.TESTING,
    )
    rows = weekly_testing(feed, lookup, weeks).collect()
    assert len(rows) == 2
    assert all(
        (r.week_start_date, r.week_end_date, r.country_code_2_digit) == (D(2020, 3, 2), D(2020, 3, 8), "AA")
        for r in rows
    )


def test_iso_weeks_across_year_ends(spark):
    days = date_dimension(spark, D(2019, 12, 30), D(2021, 1, 4))
    labelled = {
        r.date: r.year_week for r in days_with_week_bounds(days).collect()
        if r.date in {D(2019, 12, 30), D(2020, 12, 31), D(2021, 1, 3), D(2021, 1, 4)}
    }
    assert labelled == {
        D(2019, 12, 30): "2020-W01",
        D(2020, 12, 31): "2020-W53",
        D(2021, 1, 3): "2020-W53",
        D(2021, 1, 4): "2021-W01",
    }


def test_partial_first_week(spark, weeks):
    w = weeks.where("year_week = '2020-W01'").collect()[0]
    assert (w.week_start_date, w.week_end_date) == (D(2020, 1, 1), D(2020, 1, 5))
    assert weeks.count() == weeks.select("year_week").distinct().count()


def crosstab(spark, rows):
    """rows: (key, 2019 cell); other years are the missing marker."""
    cols = schemas.POPULATION_BY_AGE.fieldNames()
    full = [(k, *([": "] * 11), cell) for k, cell in rows]
    return spark.createDataFrame(full, cols)


def test_flagged_cells_and_dropped_keys(spark, lookup):
    tab = crosstab(
        spark,
        [
            ("PC_Y0_14,AA", "12.5 "),
            ("PC_Y15_24,AA", "12.5 p"),
            ("PC_Y25_49,AA", ": "),
            ("PC_Y50_64,AA", "100.0 "),
            ("PC_Y0_14,EU28", "15.0 "),
            ("PC_Y0_14,ZZ", "15.0 "),
            ("PC_Y0_14", "15.0 "),
        ],
    )
    rows = population_age_shares(tab, lookup).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.age_group_0_14, r.age_group_15_24, r.age_group_25_49, r.age_group_50_64) == (
        Decimal("12.50"),
        Decimal("12.50"),
        None,
        None,
    )
    assert population_age_shares(tab, lookup).schema == schemas.POPULATION_TABLE
    areas = {r.area for r in age_shares_by_area(tab).collect()}
    assert areas == {"AA", "EU28", "ZZ", None}


def test_country_with_only_missing_cells_gets_a_row_of_nulls(spark, lookup):
    tab = crosstab(spark, [(f"PC_{band},AA", ": ") for band in schemas.AGE_BAND_LABELS])
    rows = population_age_shares(tab, lookup).collect()
    assert len(rows) == 1
    assert all(rows[0][c] is None for c in schemas.AGE_BAND_LABELS.values())


def test_cases_product_fails_when_a_feed_column_is_missing(spark, lookup):
    from epiwarehouse.tables import MissingColumnsError

    feed = cases_rows(spark, [("Alpha", "Europe", "deaths", 1, D(2020, 3, 1), "s1")])
    with pytest.raises(MissingColumnsError, match="daily_count"):
        cases_and_deaths(feed.drop("daily_count"), lookup)
