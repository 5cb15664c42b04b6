"""Hospital occupancy two weeks ahead.

The estimate starts from the occupancy known today and multiplies it by an expected growth. That
growth is learned by weighted least squares on logarithms from how occupancy and cases moved in the
weeks before, and from the time of year.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiwarehouse.operators import materialize
from epiwarehouse.plans.hospital import daily_hospital_admissions

DAYS_AHEAD = 14
# The share of the learned growth that is applied. Growth seldom lasts as the past has it.
TRUST = 0.7
# Occupancy is never expected to grow or shrink by more than this factor.
LARGEST_GROWTH = 4.5


def occupancy_and_cases(hospital_feed: DataFrame, case_feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """``occupancy`` and confirmed ``cases`` per lookup country and day; either may be missing."""
    occupancy = (
        daily_hospital_admissions(hospital_feed, lookup)
        .groupBy("country", F.col("reported_date").alias("date"))
        .agg(F.sum("hospital_occupancy_count").alias("occupancy"))
    )
    cases = (
        case_feed.where(F.col("indicator") == "confirmed cases")
        .groupBy("country", "date")
        .agg(F.sum("daily_count").alias("cases"))
        .join(lookup.select("country"), "country", "left_semi")
    )
    return occupancy.join(cases, ["country", "date"], "full").where("date IS NOT NULL")


def _log(value: Column) -> Column:
    return F.log1p(F.greatest(value, F.lit(0.0)))


def with_signals(days: DataFrame, ahead: int = DAYS_AHEAD) -> DataFrame:
    """Days whose occupancy is known, then and ``ahead`` days before, with the ``signals`` of growth.

    Apart from the date itself, a signal looks at nothing newer than ``ahead`` days before the day.
    """
    by_day = Window.partitionBy("country").orderBy(F.datediff("date", F.lit(dt.date(1970, 1, 1))))

    def on(age: int) -> Column:
        return F.max("occupancy").over(by_day.rangeBetween(-ahead - age, -ahead - age))

    def week(total, column: str, weeks_ago: int) -> Column:
        newest = -ahead - 7 * weeks_ago
        return total(column).over(by_day.rangeBetween(newest - 6, newest))

    seen = days.select(
        "country", "date", "occupancy", on(0).alias("last_known"), on(7).alias("week_before"),
        on(14).alias("two_weeks_before"),
        *[week(F.avg, "occupancy", i).alias(f"mean_{i}") for i in range(3)],
        *[F.coalesce(week(F.sum, "cases", i), F.lit(0)).alias(f"cases_{i}") for i in range(3)],
    ).where("occupancy IS NOT NULL AND last_known IS NOT NULL")

    level = _log(F.col("last_known"))
    one = F.coalesce("mean_1", "mean_0")
    two = F.coalesce("mean_2", one)
    same_day = F.coalesce("week_before", "last_known")
    angle = F.dayofyear("date") * (2 * math.pi / 365.25)
    signals = F.array(
        F.lit(1.0),
        _log(F.col("mean_0")) - level,
        _log(one) - _log(F.col("mean_0")),
        _log(two) - _log(one),
        _log(same_day) - level,
        _log(F.coalesce("two_weeks_before", same_day)) - level,
        _log(F.col("cases_0")) - _log(F.col("cases_1")),
        _log(F.col("cases_1")) - _log(F.col("cases_2")),
        F.sin(angle),
        F.cos(angle),
    )
    return seen.select("country", "date", "occupancy", "last_known", signals.alias("signals"))


def growth_weights(known: DataFrame) -> list[float]:
    """What each signal adds to the logarithm of growth, from the days of ``known``.

    Days with more occupied beds count more, by the square root of their number. Spark adds up the
    products of all pairs of signals as decimals, so their order does not matter and the same days
    always give the same weights. Without any days there are none.
    """
    example = known.select("signals").first()
    if example is None:
        return []
    count = len(example["signals"])
    growth = _log(F.col("occupancy")) - _log(F.col("last_known"))
    values = [*[F.col("signals")[i] for i in range(count)], growth]
    weight = F.sqrt(F.greatest("last_known", F.lit(0.0)) + 1)
    pairs = [(i, j) for i in range(count) for j in range(i, count + 1)]
    sums = known.agg(
        *[F.sum((weight * values[i] * values[j]).try_cast("decimal(28,10)")).alias(f"s{i}_{j}") for i, j in pairs]
    ).first()
    products = np.zeros((count, count + 1))
    for i, j in pairs:
        products[i, j] = float(sums[f"s{i}_{j}"] or 0)
        if j < count:
            products[j, i] = products[i, j]
    return np.linalg.solve(products[:, :count] + np.eye(count), products[:, count]).tolist()


def hospital_occupancy_forecast(
    hospital_feed: DataFrame,
    case_feed: DataFrame,
    lookup: DataFrame,
    learn_until: dt.date,
    ahead: int = DAYS_AHEAD,
) -> DataFrame:
    """Expected and actual occupancy per country for the days after ``learn_until``.

    A day has a row if its occupancy is known and that of ``ahead`` days before was, too
    (``last_known``). The growth is learned from days that were over when the first forecast was due,
    so figures newer than ``ahead`` days before a day never change its forecast.
    """
    days = materialize(with_signals(occupancy_and_cases(hospital_feed, case_feed, lookup), ahead), "occupancy")
    weights = growth_weights(days.where(F.col("date") <= F.lit(learn_until - dt.timedelta(days=ahead - 1))))
    growth = sum((F.col("signals")[i] * w for i, w in enumerate(weights)), F.lit(0.0)) * TRUST
    bound = math.log(LARGEST_GROWTH)
    growth = F.least(F.greatest(growth, F.lit(-bound)), F.lit(bound))
    return days.where(F.col("date") > F.lit(learn_until)).select(
        "country", "date", "occupancy", "last_known",
        F.greatest(F.expm1(_log(F.col("last_known")) + growth), F.lit(0.0)).alias("forecast"),
    )
