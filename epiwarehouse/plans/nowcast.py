"""How many cases of the latest days will finally be reported.

Notifications arrive over weeks, so the newest days always look too low. Days of the past show what
share had landed after a given delay; the same growth is expected of the newest ones.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONFIRMED = "confirmed cases"
LONGEST_DELAY = 28


def _by_delay(feed: DataFrame, longest: int) -> DataFrame:
    """Confirmed cases with ``delay``, the days from their date to the snapshot that brought them."""
    delay = F.datediff("snapshot_date", "date")
    rows = feed.where(
        (F.col("indicator") == CONFIRMED) & F.col("country").isNotNull() & F.col("daily_count").isNotNull()
    )
    return rows.withColumn("delay", delay).where(F.col("delay").between(0, longest))


def development_factors(feed: DataFrame, as_of: dt.date, longest: int = LONGEST_DELAY) -> list[float]:
    """By how much counts grow from one day of delay to the next, for delays of 1 to ``longest``.

    The factor of a delay compares what had landed by then with what had landed a day before,
    over all days that are at least that old at ``as_of``. It is 1 where either is not above zero.
    The feed is summed per day and delay first; the driver gets two numbers per delay.
    """
    sums = _by_delay(feed.where(F.col("date") < F.lit(as_of)), longest).groupBy("date", "delay").agg(
        F.sum("daily_count").alias("cases")
    )

    def landed(age: int, delay: int):
        old_enough = F.col("date") <= F.date_sub(F.lit(as_of), age)
        return F.sum(F.when(old_enough & (F.col("delay") <= delay), F.col("cases")))

    ages = range(1, longest + 1)
    totals = sums.agg(*[c for a in ages for c in (landed(a, a).alias(f"to{a}"), landed(a, a - 1).alias(f"from{a}"))])
    row = totals.first()
    pairs = [(row[f"to{a}"] or 0, row[f"from{a}"] or 0) for a in ages]
    return [after / before if after > 0 and before > 0 else 1.0 for after, before in pairs]


def nowcast_recent_cases(
    feed: DataFrame, as_of: dt.date, longest: int = LONGEST_DELAY
) -> DataFrame:
    """Reported, expected and final cases per country for the ``longest`` days up to ``as_of``.

    ``reported_cases`` had landed by ``as_of``; ``expected_cases`` multiplies them by the growth still
    to come at the day's age. ``final_cases`` adds what landed later, so an estimate for the past can
    be judged. Rows that land after ``as_of`` change nothing else.
    """
    factors = development_factors(feed, as_of, longest)
    # The growth still to come at each age from 0 on: the factors of all later delays.
    to_come = list(accumulate(reversed([*factors, 1.0]), mul))[::-1]
    age = F.datediff(F.lit(as_of), F.col("date"))
    recent = feed.where(F.col("date").between(as_of - dt.timedelta(days=longest - 1), as_of))
    landed = F.when(F.col("snapshot_date") <= F.lit(as_of), F.col("daily_count"))
    counts = _by_delay(recent, longest).groupBy("country", "date").agg(
        F.sum(landed).alias("reported_cases"), F.sum("daily_count").alias("final_cases")
    )
    growth = F.element_at(F.array(*[F.lit(g) for g in to_come]), age + 1)
    return counts.where("reported_cases IS NOT NULL").select(
        "country", "date", "reported_cases",
        (F.col("reported_cases") * growth).alias("expected_cases"), "final_cases",
    )
