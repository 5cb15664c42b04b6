"""Joining intervals of days that overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_overlapping(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_days: tuple[str, str],
    right_days: tuple[str, str],
    bin_days: int = 28,
) -> DataFrame:
    """Each pair of rows with equal ``keys`` whose intervals share at least one day, once.

    ``left_days`` and ``right_days`` name the first and last day of an interval, both included; the
    names must differ between the sides. An interval without a last day goes on for ever, on the
    right side only. Intervals without a first day overlap nothing.

    Time is cut into bins of ``bin_days``, and an interval is entered in every bin that it touches.
    Rows then meet by an ordinary equal-key join on keys and bin, so a key with very many long
    intervals is spread over as many tasks as there are bins. A pair that shares several bins is
    taken from the first of them.
    """

    def bin_of(day: Column) -> Column:
        return F.floor(F.datediff(day, F.lit("1970-01-01").cast("date")) / bin_days)

    # Nothing on the left is later than this, so endless intervals need no bins beyond it.
    last = left.agg(F.max(left_days[1])).first()[0]
    start, end = F.col(right_days[0]), F.col(right_days[1])
    reach = F.least(F.coalesce(end, F.lit(last).cast("date")), F.lit(last).cast("date"))

    def binned(rows: DataFrame, first: Column, upto: Column) -> DataFrame:
        touched = rows.where(first <= upto)
        return touched.withColumn("_bin", F.explode(F.sequence(bin_of(first), bin_of(upto))))

    a = binned(left, F.col(left_days[0]), F.col(left_days[1]))
    b = binned(right, start, reach)
    first_shared = F.greatest(F.col(left_days[0]), start)
    return (
        a.join(b, [*keys, "_bin"])
        .where((start <= F.col(left_days[1])) & (end.isNull() | (end >= F.col(left_days[0]))))
        .where(F.col("_bin") == bin_of(first_shared))
        .drop("_bin")
    )
