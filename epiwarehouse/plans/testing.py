"""Weekly testing figures with lookup codes and week bounds (table ``testing``)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from epiwarehouse import schemas
from epiwarehouse.operators import join_lookup_by_name, join_week_calendar


def weekly_testing(feed: DataFrame, lookup: DataFrame, weeks: DataFrame) -> DataFrame:
    """One row per feed row whose country is in the lookup and whose week label is a calendar
    label.

    No aggregation: repeated feed rows stay repeated, and because ``weeks`` holds one row per
    label the calendar copies no row. Counts, rates and population are the feed's values
    unchanged; the feed's own country code is replaced by both lookup codes. Both joins are
    broadcast, so the product is a single map-only stage over the feed.
    """
    rows = feed.drop("country_code")
    coded = join_lookup_by_name(rows, lookup, ("country_code_2_digit", "country_code_3_digit"))
    return join_week_calendar(coded, weeks).select(*schemas.TESTING_TABLE.fieldNames())
