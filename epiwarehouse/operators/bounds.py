"""First and last value of a group placed on every row of the group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwarehouse.operators.joins import join_aggregate_back


def partition_bounds(
    df: DataFrame,
    key: str,
    value: str,
    first_name: str = "first_date",
    last_name: str = "last_date",
) -> DataFrame:
    """Each row with a non-NULL ``key`` plus the group's min and max of ``value``.

    This is ``min(value) OVER (PARTITION BY key)`` and its max, but computed as a partial
    aggregate joined back: a window would send every row of a key to one task, which fails
    when one key holds a large share of the data.
    """
    rows = df.where(F.col(key).isNotNull())
    out = join_aggregate_back(
        rows, key, F.min(value).alias(first_name), F.max(value).alias(last_name)
    )
    return out.select(*df.columns, first_name, last_name)
