"""Plans that take a shortcut, against plain computations of the same result on invented rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiwarehouse import schemas
from epiwarehouse.jobs import reports
from epiwarehouse.operators import join_overlapping
from epiwarehouse.plans.calendar import week_calendar
from epiwarehouse.plans.curves import nearest_curves, similar_epidemic_curves, standardized
from epiwarehouse.plans.forecast import hospital_occupancy_forecast
from epiwarehouse.plans.measures import measure_periods
from epiwarehouse.plans.names import name_repairs
from epiwarehouse.plans.nowcast import nowcast_recent_cases
from epiwarehouse.plans.positivity import positivity_summaries, rolling_positivity
from epiwarehouse.tables import Inputs

D = dt.date


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_name_repairs_equal_a_comparison_with_every_country(spark):
    rng = random.Random(4)
    countries = ["Ab", "Oro", "Ora", "Alpha", "Alpho", "Nørd_Land", "Nord Sea", "Côte Élan", "x" * 70,
                 "Great_Union of Islands", "Great Union of Highlands"]
    names = {"", "a", "great union of islands", "y" * 70, "Elsewhere", "Great Union of Icelands"}
    for country in countries:
        for _ in range(25):
            name = list(country)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(name) + 1)
                name[at : at + rng.randint(0, 1)] = rng.choice(["", "e", "ø", "_"])
            names.add("".join(name))
    lookup = spark.createDataFrame(
        [(c, str(i), str(i), "Europe", 1) for i, c in enumerate(countries)], schemas.COUNTRY_LOOKUP
    )
    feed = spark.createDataFrame([(n,) for n in [*names, *names, None]], "country string")
    expected = set()
    for name in names - set(countries):
        near = sorted(
            (_edits(name.lower().replace("_", " "), c.lower().replace("_", " ")), c) for c in countries
        )
        alone = near[0][0] <= 2 and near[0][0] < near[1][0]
        expected.add((name, near[0][1], near[0][0], 2) if alone else (name, None, None, 2))
    assert {tuple(r) for r in name_repairs(feed, lookup).collect()} == expected
    assert sum(1 for e in expected if e[1]) > 50


def test_expected_cases_foresee_what_lands_later(spark):
    # Invented notifications: of each day's cases half land at once, the rest over two weeks.
    as_of, rows = D(2020, 6, 30), []
    for day in range(120):
        date = D(2020, 4, 1) + dt.timedelta(days=day)
        for country, size in (("Alpha", 40), ("Beta", 4)):
            rows += [(country, "confirmed cases", size * n, date, date + dt.timedelta(days=d))
                     for d, n in ((0, 10), (3, 6), (14, 4), (40, 9))]
            rows.append((country, "deaths", 7, date, date))
    feed = spark.createDataFrame(
        [(c, None, None, 1, i, n, d, None, None, s) for c, i, n, d, s in rows], schemas.CASES_DEATHS
    )
    found = nowcast_recent_cases(feed, as_of).collect()
    assert len(found) == 56
    assert all(r["final_cases"] == (800 if r["country"] == "Alpha" else 80) for r in found)
    assert all(abs(r["expected_cases"] - r["final_cases"]) < 1e-6 for r in found)
    assert sum(r["reported_cases"] for r in found) < 0.9 * sum(r["final_cases"] for r in found)


def test_rows_landing_later_change_no_estimate(spark, data_root):
    feed, as_of = Inputs(spark, f"{data_root}/sf0.01").cases_deaths(), D(2023, 6, 30)
    known = F.col("snapshot_date") <= F.lit(as_of)
    changed = feed.withColumn("daily_count", F.when(known, F.col("daily_count")).otherwise(999))

    def estimates(rows):
        return {(r["country"], r["date"]): r["expected_cases"] for r in nowcast_recent_cases(rows, as_of).collect()}

    assert estimates(feed) == estimates(changed)


@pytest.mark.parametrize("bin_days", [1, 28, 4000])
def test_overlapping_intervals_equal_a_nested_loop(spark, bin_days):
    rng = random.Random(9)

    def interval(longest):
        first = D(1969, 12, 1) + dt.timedelta(days=rng.randrange(90))
        return first, first + dt.timedelta(days=rng.randrange(longest))

    left = [(rng.choice("aaab"), i, *interval(20)) for i in range(60)] + [("a", 98, None, D(1970, 1, 1))]
    right = [(rng.choice("aaac"), i, *interval(60)) for i in range(60)]
    right += [("a", 60, D(1970, 1, 5), None), ("b", 61, D(1980, 1, 1), None), (None, 62, *interval(9))]
    expected = {
        (a[1], b[1]) for a in left for b in right
        if a[0] == b[0] and a[2] and b[2] <= a[3] and (b[3] is None or b[3] >= a[2])
    }
    pairs = join_overlapping(
        spark.createDataFrame(left, "k string, i int, a1 date, a2 date"),
        spark.createDataFrame(right, "k string, j int, b1 date, b2 date"),
        ["k"], ("a1", "a2"), ("b1", "b2"), bin_days,
    ).select("i", "j").collect()
    assert len(pairs) == len(expected) and {tuple(p) for p in pairs} == expected


def test_periods_hold_exactly_the_days_that_rows_cover(spark):
    rng = random.Random(2)
    rows = [(c, rng.choice([" Masks", "masks "]), D(2020, 1, 1 + s), D(2020, 1, 1 + s + rng.randrange(4)))
            for c in ("Alpha", "Beta") for s in rng.sample(range(27), 9)]
    rows += rows[:3] + [("Beta", "masks", D(2020, 1, 20), None), ("Beta", "masks", D(2020, 3, 1), D(2020, 3, 2)),
                        ("Alpha", " ", D(2020, 1, 1), None), ("Alpha", "masks", D(2020, 5, 2), D(2020, 5, 1))]
    lookup = spark.createDataFrame(
        [("Alpha", "AA", "AAA", "Europe", 1), ("Beta", "BB", "BBB", "Asia", 1)], schemas.COUNTRY_LOOKUP
    )
    found = measure_periods(spark.createDataFrame(rows, schemas.RESPONSE_MEASURES), lookup).collect()
    horizon = D(2020, 4, 1)

    def days(intervals):
        return {
            (c, first + dt.timedelta(days=n)) for c, first, last in intervals
            for n in range(((last or horizon) - first).days + 1)
        }

    counted = [r for r in rows if r[1].strip() and (r[3] is None or r[3] >= r[2])]
    covered = days((r[0], r[2], r[3]) for r in counted)
    periods = [(r["country"], r["date_start"], r["date_end"]) for r in found]
    assert days(periods) == covered
    # No two periods of a country touch, so there are as many as first days without a day before.
    assert len(periods) == sum((c, day - dt.timedelta(days=1)) not in covered for c, day in covered)
    assert sum(r["feed_rows"] for r in found) == len(counted)


def test_merged_summaries_keep_ranks_within_one_percent(spark):
    # Invented positivities: several thousand a week, so that summaries are no longer exact.
    rows = spark.range(60_000).select(
        F.lit("Alpha").alias("country"),
        F.format_string("2020-W%02d", (F.col("id") % 20 + 1).cast("int")).alias("year_week"),
        (F.pmod(F.xxhash64("id"), F.lit(100_000)) / 1000.0 + F.col("id") % 20).alias("positivity_rate"),
    )
    weeks = spark.createDataFrame(
        [(f"2020-W{w:02d}", D(2020, 1, 1) + dt.timedelta(days=7 * w)) for w in range(1, 21)],
        "year_week string, week_start_date date",
    )
    values = defaultdict(list)
    for r in rows.collect():
        values[int(r["year_week"][-2:])].append(r["positivity_rate"])
    for r in rolling_positivity(positivity_summaries(rows.repartition(7)), weeks).collect():
        week = int(r["year_week"][-2:])
        window = sorted(v for w in range(max(1, week - 12), week + 1) for v in values[w])
        assert r["rows"] == len(window)
        for q, answer in ((0.5, r["median_positivity"]), (0.9, r["p90_positivity"])):
            assert abs(window.index(answer) + 1 - ceil(q * len(window))) <= 0.01 * len(window)


def test_nearest_curves_equal_a_full_comparison():
    rng = np.random.default_rng(8)
    base = np.cumsum(rng.normal(0, 1, (4, 40)), axis=1)
    raw = np.array([np.roll(base[i % 4], i % 3) * (1 + i) + rng.normal(0, 0.3, 40) for i in range(40)])
    shapes = standardized(np.vstack([raw, raw[:2]]))

    def distance(a, b):
        best = {(-1, -1): 0.0}
        for i in range(40):
            for j in range(max(0, i - 4), min(40, i + 5)):
                before = min(best.get(p, float("inf")) for p in ((i - 1, j - 1), (i - 1, j), (i, j - 1)))
                best[i, j] = before + (a[i] - b[j]) ** 2
        return best[39, 39] ** 0.5

    for one in (0, 7, 41):
        every = sorted((distance(shapes[one], shapes[i]), i) for i in range(42) if i != one)
        found = nearest_curves(one, shapes, 5, 4)
        assert [i for _, i in found] == [i for _, i in every[:5]]
        assert np.allclose([d for d, _ in found], [d for d, _ in every[:5]])


def test_similar_curves_of_stored_countries(spark, data_root):
    rows = reports.similar_epidemic_curves(spark, f"{data_root}/sf0.01").collect()
    by_pair = {(r["country"], r["similar_country"]): r["distance"] for r in rows}
    assert len(by_pair) == len(rows) == 5 * len({r["country"] for r in rows}) > 50
    assert all(by_pair.get((b, a), d) == d for (a, b), d in by_pair.items())


def test_an_empty_feed_has_no_curves(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/sf0.001")
    weeks = week_calendar(inputs.dim_date())
    none = similar_epidemic_curves(inputs.cases_deaths().limit(0), inputs.country_lookup(), weeks)
    assert none.count() == 0


def test_forecasts_beat_the_last_known_occupancy(spark, data_root):
    rows = reports.hospital_occupancy_forecast(spark, f"{data_root}/sf0.01").collect()
    assert len({(r["country"], r["date"]) for r in rows}) == len(rows) > 1000
    assert min(r["date"] for r in rows) > D(2022, 12, 31)
    assert all(r["forecast"] >= 0 for r in rows)
    missed = sum(abs(r["forecast"] - r["occupancy"]) for r in rows)
    assert missed < sum(abs(r["last_known"] - r["occupancy"]) for r in rows)


def test_later_figures_change_no_forecast(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/sf0.01")
    hospital, cases, lookup = inputs.hospital_admissions(), inputs.cases_deaths(), inputs.country_lookup()
    until, day = D(2022, 12, 31), D(2023, 1, 5)
    later = F.col("date") > F.lit(day - dt.timedelta(days=14))

    def forecasts(hospital, cases):
        rows = hospital_occupancy_forecast(hospital, cases, lookup, until).where(F.col("date") <= F.lit(day))
        return {(r["country"], r["date"]): r["forecast"] for r in rows.collect()}

    found = forecasts(hospital, cases)
    changed = forecasts(
        hospital.withColumn("value", F.when(later, F.col("value") * 3 + 5).otherwise(F.col("value"))),
        cases.withColumn("daily_count", F.when(later, 7).otherwise(F.col("daily_count"))),
    )
    on_day = {k: v for k, v in found.items() if k[1] == day}
    assert len(on_day) > 3
    assert on_day == {k: v for k, v in changed.items() if k[1] == day}


def test_forecast_without_a_past_is_the_last_known_occupancy(spark):
    lookup = spark.createDataFrame([("Alpha", "AA", "AAA", "Europe", 9)], schemas.COUNTRY_LOOKUP)
    rows = [("Alpha", "Daily hospital occupancy", D(2023, 3, d), None, v, "s", None, D(2023, 4, 1))
            for d, v in ((1, 8.0), (15, 9.0), (16, 4.0), (29, None))]
    hospital = spark.createDataFrame(rows, schemas.FEEDS["hospital_admissions"])
    cases = spark.createDataFrame([], schemas.FEEDS["cases_deaths"])
    found = hospital_occupancy_forecast(hospital, cases, lookup, D(2022, 12, 31)).collect()
    assert [(r["date"], r["occupancy"], r["last_known"]) for r in found] == [(D(2023, 3, 15), 9.0, 8.0)]
    assert abs(found[0]["forecast"] - 8.0) < 1e-9
    assert hospital_occupancy_forecast(hospital.limit(0), cases, lookup, D(2022, 12, 31)).count() == 0
