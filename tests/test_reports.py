"""Reports whose answers are estimates, checked against exact brute-force answers, and
quality reports on invented rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from epiwarehouse import schemas
from epiwarehouse.jobs import feeds, reports
from epiwarehouse.plans.calendar import date_dimension, week_calendar
from epiwarehouse.plans.quality import feed_row_losses, unmatched_country_names
from epiwarehouse.tables import Inputs

D = dt.date


def test_distinct_source_estimates_within_five_percent(spark, data_root):
    root = f"{data_root}/sf0.01"
    feed = Inputs(spark, root).cases_deaths()
    exact = {
        r.country: r.n
        for r in feed.where("country IS NOT NULL")
        .groupBy("country")
        .agg(F.countDistinct("source").alias("n"))
        .collect()
    }
    got = {r.country: r.sources_estimate for r in reports.approx_distinct_sources_per_country(spark, root).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n


def test_positivity_quantiles_within_rank_tolerance(spark, data_root):
    root = f"{data_root}/sf0.01"
    values: dict[str, list[float]] = {}
    for r in (
        Inputs(spark, root)
        .testing()
        .where("year_week IS NOT NULL AND positivity_rate IS NOT NULL")
        .select("year_week", "positivity_rate")
        .collect()
    ):
        values.setdefault(r.year_week, []).append(r.positivity_rate)
    got = {r.year_week: r for r in reports.approx_positivity_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for week, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[week].rows == n
        for q, v in ((0.5, got[week].median_positivity), (0.9, got[week].p90_positivity)):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - rank) for k in ranks) <= max(0.01 * n, 0)


def test_loss_reasons_add_up_and_take_the_first_reason(spark):
    # Invented rows for each reason.
    lookup = spark.createDataFrame([("Alpha", "AA", "AAA", "Europe", 1000)], schemas.COUNTRY_LOOKUP)
    weeks = week_calendar(date_dimension(spark, D(2020, 1, 1), D(2020, 12, 31)))
    cases = spark.createDataFrame(
        [
            (c, None, cont, None, "deaths", 1, D(2020, 3, 1), None, "s", D(2020, 3, 1))
            for c, cont in [("Alpha", "Europe"), ("Alpha", "Asia"), (None, "Europe"), ("Beta", "Europe"), (None, None)]
        ],
        schemas.CASES_DEATHS,
    )
    hospital = spark.createDataFrame(
        [
            (c, ind, D(2020, 3, 1), w, 1.0, "s", "u", D(2020, 3, 1))
            for c, ind, w in [
                ("Alpha", "Daily hospital occupancy", None),
                ("Alpha", "Weekly new ICU admissions per 100k", "2020-W5"),
                ("Alpha", "Weekly new ICU admissions per 100k", "2020-W10"),
                ("Alpha", None, None),
                (None, None, None),
            ]
        ],
        schemas.HOSPITAL_ADMISSIONS,
    )
    testing = spark.createDataFrame(
        [("Alpha", "AA", "2020-W10", 1, 1, 1, 1.0, 1.0, "t", D(2020, 3, 1)),
         ("Alpha", "AA", None, 1, 1, 1, 1.0, 1.0, "t", D(2020, 3, 1))],
        schemas.TESTING,
    )
    out = {(r.feed, r.reason): r.rows for r in feed_row_losses(cases, hospital, testing, lookup, weeks).collect()}
    assert out == {
        ("cases_deaths", "kept"): 1,
        ("cases_deaths", "continent_not_europe"): 2,
        ("cases_deaths", "country_null"): 1,
        ("cases_deaths", "country_not_in_lookup"): 1,
        ("hospital_admissions", "kept"): 2,
        ("hospital_admissions", "week_not_in_calendar"): 1,
        ("hospital_admissions", "indicator_not_routed"): 1,
        ("hospital_admissions", "country_not_in_lookup"): 1,
        ("testing", "kept"): 1,
        ("testing", "week_not_in_calendar"): 1,
    }


def test_unmatched_names_get_the_smallest_normalized_match(spark):
    # Invented names.
    lookup = spark.createDataFrame(
        [("Saint_Elo", "SE", "SEL", "Europe", 1), ("saint Elo", "SF", "SFL", "Europe", 1)],
        schemas.COUNTRY_LOOKUP,
    )
    feed = spark.createDataFrame([("Saint Elo",), ("Saint Elo",), ("Nowhere",), ("Saint_Elo",), (None,)], "country string")
    out = {(r.feed, r.country): (r.rows, r.suggested_country) for r in unmatched_country_names({"f": feed}, lookup).collect()}
    assert out == {("f", "Saint Elo"): (2, "Saint_Elo"), ("f", "Nowhere"): (1, None)}


def test_discovered_label_pivot_equals_the_declared_one(spark, data_root):
    root = f"{data_root}/sf0.01"
    feed = Inputs(spark, root).hospital_admissions()
    found = feeds.hospital_wide_discovered_labels(spark, root)
    labels = sorted(r[0] for r in feed.select("indicator").distinct().collect() if r[0] is not None)
    assert found.columns[:3] == ["country", "date", "source"]
    assert sorted(c for c in found.columns[3:] if c != "null") == labels
    expected = (
        feed.groupBy("country", "date", "source")
        .agg(
            *[F.sum(F.when(F.col("indicator") == lab, F.col("value"))).alias(lab) for lab in labels],
            F.sum(F.when(F.col("indicator").isNull(), F.col("value"))).alias("null"),
        )
        .select(*found.columns)
    )
    assert _rounded_rows(found) == _rounded_rows(expected)


def _rounded_rows(df) -> Counter:
    return Counter(
        tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()
    )
