"""Government response measures beside the surveillance figures, and silent reporting sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiwarehouse.functions import week_start
from epiwarehouse.operators import join_lookup_by_name, join_overlapping, materialize

CONFIRMED = "confirmed cases"


def measure_codes(measures: DataFrame) -> DataFrame:
    """Distinct ``country, code, date_start, date_end`` of usable measure rows.

    A code is the measure without blanks at its ends and in lower case; rows without a country, a
    start or a code are left out.
    """
    code = F.lower(F.trim("response_measure"))
    return (
        measures.select("country", code.alias("code"), "date_start", "date_end")
        .where("country IS NOT NULL AND date_start IS NOT NULL AND code <> ''")
        .distinct()
    )


def measures_active_per_day(
    measures: DataFrame, lookup: DataFrame, calendar: DataFrame
) -> DataFrame:
    """The measures in force per country and calendar day, as a sorted list of codes.

    A measure without an end is in force up to the last calendar day. Measures are spread over
    their days, cut to the calendar, so no range join is needed.
    """
    first, last = calendar.agg(F.min("date"), F.max("date")).first()
    start = F.greatest("date_start", F.lit(first))
    end = F.least(F.coalesce("date_end", F.lit(last)), F.lit(last))
    days = (
        measure_codes(measures)
        .where(start <= end)
        .select("country", "code", F.explode(F.sequence(start, end)).alias("date"))
        .join(calendar.select("date"), "date", "left_semi")
        .groupBy("country", "date")
        .agg(F.array_sort(F.collect_set("code")).alias("measures"))
    )
    codes = lookup.select("country", "country_code_2_digit")
    return days.join(codes, "country", "left").select(
        "country", "country_code_2_digit", "date",
        F.size("measures").alias("active_measures"), "measures",
    )


def cases_around_measures(measures: DataFrame, feed: DataFrame, days: int = 14) -> DataFrame:
    """Confirmed cases in the ``days`` days before and from the start of every measure.

    The feed is summed to one row per country and day first; each start then meets its days by an
    equal-key join.
    """
    daily = (
        feed.where(F.col("indicator") == CONFIRMED)
        .groupBy("country", "date")
        .agg(F.sum("daily_count").alias("cases"))
    )
    starts = measure_codes(measures).select("country", "code", "date_start").distinct()
    around = starts.withColumn("day", F.explode(F.sequence(F.lit(-days), F.lit(days - 1))))
    around = around.withColumn("date", F.date_add("date_start", F.col("day")))
    before, after = F.col("cases_before"), F.col("cases_after")
    return (
        around.join(daily, ["country", "date"], "left")
        .groupBy("country", F.col("code").alias("measure"), "date_start")
        .agg(
            F.sum(F.when(F.col("day") < 0, F.col("cases"))).alias("cases_before"),
            F.sum(F.when(F.col("day") >= 0, F.col("cases"))).alias("cases_after"),
        )
        .withColumn(
            "change_pct", F.when(before > 0, F.lit(100.0) * (after - before) / before)
        )
    )


def reporting_gaps(cases: DataFrame, hospital: DataFrame) -> DataFrame:
    """Runs of days on which a source that reports before and after was silent.

    A series is a country, indicator and source. Reports are reduced to one row per series and day
    before they are put in order, so a window holds no more rows than the calendar has days.
    """
    daily = cases.where(F.col("indicator").isin(CONFIRMED, "deaths")).withColumnRenamed(
        "daily_count", "value"
    )
    beds = hospital.where(
        F.col("indicator").isin("Daily hospital occupancy", "Daily ICU occupancy")
    )
    series = ["country", "indicator", "source"]
    rows = [
        part.where("country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL")
        .select(*series, "date")
        for part in (daily, beds)
    ]
    last = F.lag("date").over(Window.partitionBy(*series).orderBy("date"))
    gaps = rows[0].unionByName(rows[1]).distinct().withColumn("last", last)
    return gaps.where(F.datediff("date", "last") > 1).select(
        *series,
        F.date_add("last", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "last") - 1).alias("missing_days"),
    )


def measure_periods(measures: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per country, measure and unbroken period in which it was in force.

    Rows of the same country and code whose days overlap or follow each other without a free day
    form one period; ``feed_rows`` counts them, repeats included. A period without an end has a NULL
    ``date_end``. Rows that end before they start, or lack a start or a code, are left out.

    Rows are first reduced to one per start, so the window over a country's measure holds no more
    rows than the calendar has days.
    """
    code = F.lower(F.trim("response_measure"))
    rows = measures.select("country", code.alias("response_measure"), "date_start", "date_end").where(
        "date_start IS NOT NULL AND response_measure <> '' AND (date_end IS NULL OR date_end >= date_start)"
    )
    codes = ["country_code_2_digit", "country_code_3_digit"]
    keys = ["country", *codes, "response_measure"]
    starts = join_lookup_by_name(rows, lookup, codes).groupBy(*keys, "date_start").agg(
        F.max("date_end").alias("date_end"),
        F.bool_or(F.col("date_end").isNull()).alias("endless"),
        F.count(F.lit(1)).alias("feed_rows"),
    )
    by_start = Window.partitionBy(*keys).orderBy("date_start")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    free_day = F.col("date_start") > F.date_add(F.max("date_end").over(before), 1)
    opens = F.coalesce(free_day, F.lit(True)) & ~F.coalesce(F.bool_or("endless").over(before), F.lit(False))
    numbered = starts.withColumn("opens", opens.cast("int")).withColumn(
        "period", F.sum("opens").over(by_start)
    )
    periods = numbered.groupBy(*keys, "period").agg(
        F.min("date_start").alias("date_start"),
        F.when(~F.bool_or("endless"), F.max("date_end")).alias("date_end"),
        F.sum("feed_rows").alias("feed_rows"),
    )
    return periods.select(*keys, "date_start", "date_end", "feed_rows")


def high_occupancy_periods(weekly_peaks: DataFrame) -> DataFrame:
    """Runs of weeks in which a country's peak occupancy was above its own average.

    ``weekly_peaks`` has one row per country and week. A week that is missing or not above the
    average ends a run. A period lasts from the Monday of its first week to the Sunday of its last.
    """
    mean = F.avg("peak_occupancy").over(Window.partitionBy("country"))
    high = weekly_peaks.withColumn("mean", mean).where(F.col("peak_occupancy") > F.col("mean"))
    high = high.withColumn("monday", week_start("year_week"))
    place = F.row_number().over(Window.partitionBy("country").orderBy("monday"))
    # Weeks that follow each other keep the same distance from their number in the list.
    run = F.date_sub("monday", place * 7)
    return (
        high.withColumn("run", run)
        .groupBy("country", "run")
        .agg(
            F.min("monday").alias("period_start"),
            F.date_add(F.max("monday"), 6).alias("period_end"),
            F.max("peak_occupancy").alias("peak_occupancy"),
        )
        .drop("run")
    )


def measures_during_high_occupancy(weekly_peaks: DataFrame, periods: DataFrame) -> DataFrame:
    """The measures in force during each period of high occupancy, with the days they share.

    ``periods`` is what ``measure_periods`` returns. A measure without an end shares every day from
    its start on.
    """
    measures = periods.select(
        "country", "response_measure", F.col("date_start").alias("measure_start"),
        F.col("date_end").alias("measure_end"),
    )
    high = materialize(high_occupancy_periods(weekly_peaks), "high-occupancy")
    pairs = join_overlapping(
        high, measures, ["country"],
        ("period_start", "period_end"), ("measure_start", "measure_end"),
    )
    last = F.least("period_end", F.coalesce("measure_end", "period_end"))
    shared = F.datediff(last, F.greatest("period_start", "measure_start")) + 1
    return pairs.select(
        "country", "period_start", "period_end", "peak_occupancy", "response_measure",
        "measure_start", "measure_end", shared.alias("shared_days"),
    )
