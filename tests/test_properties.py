"""Properties checked on random small inputs against plain-Python brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epiwarehouse.functions import iso_week_label, parse_flagged_share
from epiwarehouse.operators import join_lookup_by_name, pivot_sum
from epiwarehouse.plans.calendar import date_dimension, days_with_week_bounds, week_calendar

SETTINGS = settings(
    max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)

keys = st.sampled_from(["a", "b", "c", None])
labels = st.sampled_from(["x", "y", "z", None])
values = st.one_of(st.none(), st.integers(min_value=-50, max_value=50))


@SETTINGS
@given(st.lists(st.tuples(keys, labels, values), min_size=1, max_size=30))
def test_pivot_sum_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, label string, v int")
    got = {r.k: (r.x, r.y) for r in pivot_sum(df, ["k"], "label", "v", {"x": "x", "y": "y"}).collect()}
    sums: dict = defaultdict(lambda: {"x": None, "y": None})
    for k, label, v in rows:
        entry = sums[k]
        if label in ("x", "y") and v is not None:
            entry[label] = (entry[label] or 0) + v
    assert got == {k: (s["x"], s["y"]) for k, s in sums.items()}


@SETTINGS
@given(st.lists(st.tuples(keys, values), min_size=1, max_size=30))
def test_dimension_join_adds_no_rows(spark, rows):
    fact = spark.createDataFrame(rows, "country string, v int")
    lookup = spark.createDataFrame([("a", "AA"), ("b", "BB")], "country string, code string")
    joined = join_lookup_by_name(fact, lookup, ["code"])
    assert joined.count() == sum(1 for k, _ in rows if k in ("a", "b"))


cells = st.one_of(
    st.decimals(min_value=0, max_value=120, places=1, allow_nan=False).map(str),
    st.sampled_from([": ", ":", "", " ", "12.5 p", "3.0 e", "7 b", "100.0 ", "99.99", "x", "1,5"]),
).flatmap(lambda s: st.sampled_from([s, s + " ", s + " p", s + " e"]))


def _expected_share(cell: str):
    text = "".join(ch for ch in cell if not ("a" <= ch <= "z")).strip(" ")
    try:
        value = Decimal(text)
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    rounded = value.quantize(Decimal("0.01"))
    return rounded if abs(rounded) < 100 else None


@SETTINGS
@given(st.lists(cells, min_size=1, max_size=20))
def test_flagged_cells_parse_like_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "cell string")
    got = [r[0] for r in df.select(parse_flagged_share("cell")).collect()]
    assert got == [_expected_share(t) for t in texts]


@SETTINGS
@given(
    st.dates(min_value=dt.date(2015, 1, 1), max_value=dt.date(2030, 12, 1)),
    st.integers(min_value=0, max_value=60),
)
def test_every_day_falls_in_exactly_one_iso_week(spark, start, length):
    end = start + dt.timedelta(days=length)
    days = date_dimension(spark, start, end)
    weeks = {r.year_week: (r.week_start_date, r.week_end_date) for r in week_calendar(days).collect()}
    rows = days_with_week_bounds(days).collect()
    assert len(rows) == length + 1
    for r in rows:
        iso = r.date.isocalendar()
        assert r.year_week == f"{iso[0]}-W{iso[1]:02d}"
        assert weeks[r.year_week][0] <= r.date <= weeks[r.year_week][1]
    labels = days.select(iso_week_label("date").alias("w")).distinct().count()
    assert labels == len(weeks)
    assert days.where(F.col("year") != F.extract(F.lit("YEAROFWEEK"), "date")).count() == 0
