"""Data-quality reports: what the products drop, and why.

The products use exact inner joins and strict filters, so rows vanish silently. These reports
make every loss visible. Each tags feed rows in a single map-side pass (broadcast joins to the
lookup names and calendar labels) and then counts them with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwarehouse import schemas
from epiwarehouse.functions import iso_week_label
from epiwarehouse.operators import partition_by_keys


def _flag_known(df: DataFrame, names: DataFrame, key: str, name_col: str, flag: str) -> DataFrame:
    """``df`` plus a boolean ``flag``: whether ``df[key]`` equals one of ``names[name_col]``.

    A left join to the distinct names, so no row is copied or lost.
    """
    known = (
        names.select(F.col(name_col).alias("_known_key")).distinct().withColumn(flag, F.lit(True))
    )
    joined = df.join(known, df[key] == known["_known_key"], "left").drop("_known_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _count_reasons(df: DataFrame, feed: str) -> DataFrame:
    return df.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(feed).alias("feed"), "reason", "rows"
    )


def feed_row_losses(
    cases: DataFrame, hospital: DataFrame, testing: DataFrame, lookup: DataFrame, weeks: DataFrame
) -> DataFrame:
    """Rows per feed and reason: the first filter or join that drops a row, or ``kept``.

    Per feed the counts add up to the feed's row count.
    """

    def in_lookup(df: DataFrame) -> DataFrame:
        return _flag_known(df, lookup, "country", "country", "in_lookup")

    def in_calendar(df: DataFrame) -> DataFrame:
        return _flag_known(df, weeks, "year_week", "year_week", "in_calendar")

    c = in_lookup(cases.select("country", "continent"))
    c_reason = (
        F.when(~F.coalesce(F.col("continent") == "Europe", F.lit(False)), "continent_not_europe")
        .when(F.col("country").isNull(), "country_null")
        .when(~F.col("in_lookup"), "country_not_in_lookup")
        .otherwise("kept")
    )
    h = in_calendar(in_lookup(hospital.select("country", "indicator", "year_week")))
    daily = F.col("indicator").startswith(schemas.DAILY_PREFIX)
    weekly = F.col("indicator").startswith(schemas.WEEKLY_PREFIX)
    h_reason = (
        F.when(~F.col("in_lookup"), "country_not_in_lookup")
        .when(~F.coalesce(daily | weekly, F.lit(False)), "indicator_not_routed")
        .when(weekly & ~F.col("in_calendar"), "week_not_in_calendar")
        .otherwise("kept")
    )
    t = in_calendar(in_lookup(testing.select("country", "year_week")))
    t_reason = (
        F.when(~F.col("in_lookup"), "country_not_in_lookup")
        .when(~F.col("in_calendar"), "week_not_in_calendar")
        .otherwise("kept")
    )
    return (
        _count_reasons(c.withColumn("reason", c_reason), "cases_deaths")
        .unionByName(_count_reasons(h.withColumn("reason", h_reason), "hospital_admissions"))
        .unionByName(_count_reasons(t.withColumn("reason", t_reason), "testing"))
    )


def _normalized_name(c):
    return F.lower(F.regexp_replace(c, "_", " "))


def unmatched_country_names(feeds: dict[str, DataFrame], lookup: DataFrame) -> DataFrame:
    """Feed country names matching no lookup name exactly, with row counts and a likely match.

    The suggestion is the lookup name equal to the feed name once underscores become blanks and
    case is ignored, the smallest by character code when several match.
    """
    names = lookup.select("country")
    suggestions = (
        names.groupBy(_normalized_name(F.col("country")).alias("_norm")).agg(
            F.min("country").alias("suggested_country")
        )
    )
    known = names
    out = None
    for feed, df in feeds.items():
        counts = (
            df.where(F.col("country").isNotNull())
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("rows"))
            .join(known, on="country", how="left_anti")
        )
        suggested = counts.join(
            suggestions, _normalized_name(counts["country"]) == suggestions["_norm"], "left"
        ).select(F.lit(feed).alias("feed"), "country", "rows", "suggested_country")
        out = suggested if out is None else out.unionByName(suggested)
    return out


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Each distinct row occurring more than once, with its number of copies.

    All columns form the key and NULLs equal NULLs, as in ``GROUP BY``. Nearly every row is a group
    of its own, so a large frame is counted (a stored table from its files' footers) and partitioned
    to match.
    """
    return (
        partition_by_keys(df, df.columns, df.count())
        .groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def lateness_distribution(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows per feed and number of days between a row's day and the snapshot that carried it."""
    out = None
    for feed, df in feeds.items():
        counts = (
            df.where(F.col("date").isNotNull())
            .groupBy(F.datediff("snapshot_date", "date").alias("lateness_days"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(feed).alias("feed"), "lateness_days", "rows")
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def bad_week_label_rows(hospital: DataFrame, testing: DataFrame, weeks: DataFrame) -> DataFrame:
    """Weekly feed rows whose week label is NULL or no calendar label, every repeat kept."""
    labels = weeks.select("year_week")
    h = hospital.join(labels, on="year_week", how="left_anti").select(
        F.lit("hospital_admissions").alias("feed"),
        "country",
        "year_week",
        "source",
        "snapshot_date",
    )
    t = testing.join(labels, on="year_week", how="left_anti").select(
        F.lit("testing").alias("feed"),
        "country",
        "year_week",
        F.col("testing_data_source").alias("source"),
        "snapshot_date",
    )
    return h.unionByName(t)


def week_label_mismatches(hospital: DataFrame) -> DataFrame:
    """(year_week, iso_week) pairs where the feed's label is NULL or differs from the ISO week
    of the row's date, with row counts."""
    rows = hospital.where(F.col("date").isNotNull()).select(
        "year_week", iso_week_label("date").alias("iso_week")
    )
    return (
        rows.where(F.col("year_week").isNull() | (F.col("year_week") != F.col("iso_week")))
        .groupBy("year_week", "iso_week")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def cases_revisions(feed: DataFrame, indicator: str = "confirmed cases") -> DataFrame:
    """How each country-day count changed after the first snapshot that reported it.

    Per (country, date): the first snapshot carrying a row of ``indicator``, the count summed
    over that snapshot's rows, the final count over every snapshot, their difference and the
    number of snapshots. Rows are first summed per snapshot with partial aggregation, so a
    country with many rows shuffles no more than one row per day and snapshot.
    """
    per_snapshot = (
        feed.where((F.col("indicator") == indicator) & F.col("date").isNotNull())
        .groupBy("country", "date", "snapshot_date")
        .agg(F.sum("daily_count").alias("count"))
    )
    per_day = per_snapshot.groupBy("country", "date").agg(
        F.min("snapshot_date").alias("first_snapshot_date"),
        F.min_by("count", "snapshot_date").alias("first_count"),
        F.sum("count").alias("final_count"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    return per_day.withColumn("revision", F.col("final_count") - F.col("first_count"))


def testing_inconsistencies(testing: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Testing rows whose figures disagree, each with the first reason found.

    ``more_cases_than_tests`` when positives exceed tests; ``rate_without_tests`` when tests are
    0 but a positivity is given; ``rate_mismatch`` when the positivity differs from
    100 * new_cases / tests_done by more than ``tolerance`` percentage points.
    """
    expected = F.col("new_cases").cast("double") * 100 / F.col("tests_done")
    reason = (
        F.when(F.col("new_cases") > F.col("tests_done"), "more_cases_than_tests")
        .when(
            (F.col("tests_done") == 0) & F.col("positivity_rate").isNotNull(),
            "rate_without_tests",
        )
        .when(
            (F.col("tests_done") > 0) & (F.abs(F.col("positivity_rate") - expected) > tolerance),
            "rate_mismatch",
        )
    )
    return (
        testing.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "country",
            "year_week",
            "new_cases",
            "tests_done",
            "positivity_rate",
            F.when(F.col("tests_done") > 0, expected).alias("expected_positivity"),
            "reason",
            "testing_data_source",
            "snapshot_date",
        )
    )
