"""Countries whose epidemics took a similar course.

Weekly case curves are compared by shape, whatever their height, and with a few weeks' shift allowed.
Comparing two curves that way takes time. A quick lower bound on their distance tells which pairs
cannot be among the nearest, and those are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwarehouse.plans.calendar import week_days

SHIFT_WEEKS = 4
COMPARED_AT_ONCE = 16


def weekly_curves(feed: DataFrame, lookup: DataFrame, weeks: DataFrame) -> DataFrame:
    """Confirmed cases per lookup country and calendar week; weeks without any are absent."""
    daily = (
        feed.where((F.col("indicator") == "confirmed cases") & F.col("date").isNotNull())
        .groupBy("country", "date")
        .agg(F.sum("daily_count").alias("cases"))
        .join(lookup.select("country"), "country", "left_semi")
    )
    return daily.join(week_days(weeks), "date").groupBy("country", "year_week").agg(
        F.sum("cases").alias("cases")
    )


def standardized(curves: np.ndarray) -> np.ndarray:
    """Each curve less its mean, in standard deviations."""
    return (curves - curves.mean(axis=1, keepdims=True)) / curves.std(axis=1, keepdims=True)


def warped_squares(one: np.ndarray, others: np.ndarray, shift: int) -> np.ndarray:
    """The smallest sum of squared differences between a curve and each of the others, over all ways
    to pair their weeks in order with at most ``shift`` weeks between the two of a pair."""
    weeks = len(one)
    last = np.full((weeks + 1, len(others)), np.inf)
    last[0] = 0.0
    for i in range(weeks):
        now = np.full_like(last, np.inf)
        for j in range(max(0, i - shift), min(weeks, i + shift + 1)):
            before = np.minimum(np.minimum(last[j], last[j + 1]), now[j])
            now[j + 1] = before + (one[i] - others[:, j]) ** 2
        last = now
    return last[weeks]


def least_squares(one: np.ndarray, others: np.ndarray, shift: int) -> np.ndarray:
    """A lower bound of ``warped_squares``: how far each week of the others lies outside everything
    that the curve reaches within ``shift`` weeks."""
    padded = np.pad(one, shift, mode="edge")
    near = np.lib.stride_tricks.sliding_window_view(padded, 2 * shift + 1)
    outside = np.maximum(others - near.max(axis=1), 0) + np.maximum(near.min(axis=1) - others, 0)
    return (outside**2).sum(axis=1)


def nearest_curves(one: int, curves: np.ndarray, k: int, shift: int) -> list[tuple[float, int]]:
    """Distance and number of the ``k`` curves nearest to curve ``one``; ties by number."""
    bounds = least_squares(curves[one], curves, shift)
    bounds[one] = np.inf
    order = np.argsort(bounds, kind="stable")[: len(curves) - 1]
    best: list[tuple[float, int]] = []
    for start in range(0, len(order), COMPARED_AT_ONCE):
        some = order[start : start + COMPARED_AT_ONCE]
        # The margin keeps curves whose bound is off by rounding.
        if len(best) == k and bounds[some[0]] > best[-1][0] ** 2 * (1 + 1e-9) + 1e-9:
            break
        distances = np.sqrt(warped_squares(curves[one], curves[some], shift))
        best = sorted([*best, *zip(distances.tolist(), some.tolist(), strict=True)])[:k]
    return best


def similar_epidemic_curves(
    feed: DataFrame, lookup: DataFrame, weeks: DataFrame, k: int = 5, shift: int = SHIFT_WEEKS
) -> DataFrame:
    """For each lookup country the ``k`` others with the most similar curve, nearest first.

    Countries whose weeks are all alike are left out. Every task gets all curves: one number per
    lookup country and calendar week, however many notifications there are.
    """
    spark = feed.sparkSession
    places = {row[0]: i for i, row in enumerate(weeks.select("year_week").orderBy("week_start_date").collect())}
    found = weekly_curves(feed, lookup, weeks).collect()
    names = sorted({row["country"] for row in found})
    numbers = {name: i for i, name in enumerate(names)}
    curves = np.zeros((len(names), len(places)))
    for row in found:
        curves[numbers[row["country"]], places[row["year_week"]]] = row["cases"] or 0
    varied = np.flatnonzero((curves != curves[:, :1]).any(axis=1)) if len(names) else []
    names = [names[i] for i in varied]
    shapes = standardized(curves[varied]) if names else curves

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (names[one], rank, names[other], distance)
                for one in batch.column(0).to_pylist()
                for rank, (distance, other) in enumerate(nearest_curves(one, shapes, k, shift), start=1)
            ]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()),
                 pa.array(columns[2], pa.string()), pa.array(columns[3], pa.float64())],
                names=["country", "rank", "similar_country", "distance"],
            )

    return spark.range(len(names)).mapInArrow(
        search, "country string, rank int, similar_country string, distance double"
    )
