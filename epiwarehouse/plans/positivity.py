"""Test positivity over moving periods, answered from small stored summaries.

A quantile of a quarter cannot be computed from the quantiles of its weeks. It can be computed from
sketches of them: each week of a country is summarised once, and summaries are merged into any
period without reading the testing feed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Size parameter of the sketches: ranks are off by well under 0.5%, and up to this many values are
# kept as they are.
SKETCH_SIZE = 1024
WEEKS = 13


def positivity_summaries(testing_product: DataFrame) -> DataFrame:
    """One summary per country and week of the ``testing`` table: ``rows`` and a quantile ``sketch``.

    Rows without a positivity are left out; repeated rows count each.
    """
    rows = testing_product.where("positivity_rate IS NOT NULL")
    return rows.groupBy("country", "year_week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.kll_sketch_agg_double("positivity_rate", F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def rolling_positivity(summaries: DataFrame, weeks: DataFrame, length: int = WEEKS) -> DataFrame:
    """Median and 90th percentile of positivity per country over the ``length`` weeks up to each week.

    Only weeks in which the country has a summary of its own give a row. Every summary is entered in
    the windows that it belongs to, so windows are merged by an ordinary aggregation.
    """
    # The calendar has one row per week, a few hundred in all.
    numbered = weeks.select("year_week", F.row_number().over(Window.orderBy("week_start_date")).alias("week"))
    own = summaries.join(numbered, "year_week")
    entered = own.select(
        "country", "rows", "sketch",
        F.explode(F.sequence("week", F.col("week") + length - 1)).alias("week"),
        F.col("week").alias("of_week"),
    )
    merged = entered.groupBy("country", "week").agg(
        F.sum("rows").alias("rows"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
        F.max("of_week").alias("newest"),
    )
    # A window ends in a week of its own only if that week has a summary.
    answered = merged.where(F.col("newest") == F.col("week")).join(numbered, "week")
    return answered.select(
        "country", "year_week", "rows",
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_positivity"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.9)).alias("p90_positivity"),
    )
