"""Every state that the cases product has been in, as versions of its rows.

A daily load only shows the newest figures. The history keeps each row's earlier counts with the
days they were valid for, so that any past load can be read back and a correction traced to the
snapshot that brought it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiwarehouse import schemas
from epiwarehouse.operators import join_lookup_by_name, pivot_sum
from epiwarehouse.plans.cases import CASES_KEYS, european_rows
from epiwarehouse.tables import require_columns

COUNTS = tuple(schemas.CASES_LABELS.values())


def cases_and_deaths_history(
    feed: DataFrame, lookup: DataFrame, continent: str = "Europe"
) -> DataFrame:
    """Each version of each row of ``cases_and_deaths``, with ``valid_from`` and ``valid_to``.

    A row is known by its country, code, population, day and source. A version begins with the
    snapshot after which either count differs from the day before, and ends where the next one
    begins; the current version has no end. Snapshots that leave both counts as they were begin
    none, and a return to earlier counts does.

    Feed rows are first added up per row and snapshot. What is then put in order for one row has no
    more entries than there are snapshot days, however many notifications a country sends.
    """
    needed = [*CASES_KEYS, "continent", "indicator", "daily_count", "snapshot_date"]
    require_columns(feed, needed, "feed")
    rows = european_rows(feed, continent).select(*CASES_KEYS, "snapshot_date", "indicator", "daily_count")
    matched = join_lookup_by_name(rows, lookup, ["country_code_2_digit"])
    keys = (*CASES_KEYS, "country_code_2_digit")
    changes = pivot_sum(
        matched, (*keys, "snapshot_date"), "indicator", "daily_count", schemas.CASES_LABELS
    )
    by_day = Window.partitionBy(*keys).orderBy("snapshot_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = changes.withColumns({c: F.sum(c).over(so_far) for c in COUNTS})
    # A row's first snapshot begins a version even when both counts are still NULL.
    same = F.row_number().over(by_day) > 1
    for count in COUNTS:
        same = same & F.col(count).eqNullSafe(F.lag(count).over(by_day))
    versions = states.withColumn("same", same).where("NOT same")
    return versions.select(
        "country",
        "country_code_2_digit",
        F.col("country_code").alias("country_code_3_digit"),
        "population",
        F.col("date").alias("reported_date"),
        *COUNTS,
        "source",
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(by_day).alias("valid_to"),
    )


def state_at(history: DataFrame, day: dt.date) -> DataFrame:
    """The cases product as the load of ``day`` gave it, read from its history."""
    valid = (F.col("valid_from") <= F.lit(day)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))
    )
    return history.where(valid).drop("valid_from", "valid_to")
