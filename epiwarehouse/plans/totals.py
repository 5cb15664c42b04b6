"""Cases and deaths with all subtotals in one report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwarehouse import schemas
from epiwarehouse.operators import join_lookup_by_name, pivot_sum

# Report levels by the number of columns that a subtotal adds up over.
LEVELS = ("source", "country", "continent", "all")


def surveillance_totals(feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Totals per source, country and continent and of everything, each row naming its ``level``.

    Columns below a row's level are NULL. A source that reports without a name is a source row with
    a NULL source, which its level tells from the subtotal of its country. The continent is the
    lookup's. ``reported_days`` counts distinct days, so it does not add up over levels; cases and
    deaths do. ``population`` counts every country of a row once.

    The feed is summed per country, source and day before the levels are formed, so a hot country
    is no larger than any other by then.
    """
    daily = pivot_sum(
        feed, ("country", "source", "date"), "indicator", "daily_count", schemas.CASES_LABELS
    )
    rows = join_lookup_by_name(daily, lookup, ("continent", "population"))
    levels = [["continent", "country", "source"], ["continent", "country"], ["continent"], []]
    # At most one entry per lookup country and subtotal.
    countries = F.collect_set(F.struct("name", "population"))
    totals = rows.withColumn("name", F.col("country")).groupingSets(
        levels, "continent", "country", "source"
    ).agg(
        F.bit_count(F.grouping_id()).alias("dropped"),
        F.sum("cases_count").alias("cases"),
        F.sum("deaths_count").alias("deaths"),
        F.count_distinct("date").alias("reported_days"),
        F.aggregate(
            countries, F.lit(0).cast("long"), lambda total, one: total + one["population"]
        ).alias("population"),
    )
    per_100k = F.col("cases").cast("double") * 100_000 / F.nullif("population", F.lit(0))
    return totals.select(
        F.element_at(F.array(*[F.lit(name) for name in LEVELS]), F.col("dropped") + 1).alias("level"),
        "continent", "country", "source", "cases", "deaths", "reported_days", "population",
        per_100k.alias("cases_per_100k"),
    )
