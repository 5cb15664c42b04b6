"""Week labels of the form ``2020-W05`` and day parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_week_label(year: ColumnOrName, week: ColumnOrName) -> Column:
    """``<year>-W<week>`` with the week zero-padded to two characters.

    ``concat`` gives NULL when either part is NULL; ``lpad`` cuts a longer week to two
    characters, so the label always has the shape of a calendar label.
    """
    return F.concat(
        _col(year).cast("string"), F.lit("-W"), F.lpad(_col(week).cast("string"), 2, "0")
    )


def iso_week_label(day: ColumnOrName) -> Column:
    """ISO week label of a date: its ISO week-year and ISO week, e.g. 2021-01-03 is 2020-W53."""
    d = _col(day)
    return year_week_label(F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d))


def week_start(label: ColumnOrName) -> Column:
    """The Monday of the ISO week that a label names; 4 January always lies in the first week."""
    year, week = F.substring(_col(label), 1, 4).cast("int"), F.substring(_col(label), 7, 2).cast("int")
    first = F.trunc(F.make_date(year, F.lit(1), F.lit(4)), "week")
    return F.date_add(first, (week - 1) * 7)


def parse_day(value: ColumnOrName) -> Column:
    """Text or timestamp to a date; malformed text gives NULL instead of an error."""
    c = _col(value)
    return F.coalesce(F.try_to_date(c.cast("string")), c.try_cast("date"))
