"""Global sorts for display and export.

A global sort range-partitions its rows by the sort key, so a key value held by a large
share of the rows would land in one task. Each sort here appends a unique row id as the
last sort key: rows that tie on the requested keys spread over several range partitions,
and the order of ties (which the caller leaves open) becomes deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW_ID = "_sort_row_id"


def sort_globally(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` in one global order given by ``order``, ties split by a unique row id."""
    with_id = df.withColumn(_ROW_ID, F.monotonically_increasing_id())
    return with_id.orderBy(*order, F.col(_ROW_ID)).drop(_ROW_ID)


def sort_ascending(df: DataFrame, col: str) -> DataFrame:
    """Ascending by ``col``, NULLs first, strings by character code."""
    return sort_globally(df, F.col(col).asc_nulls_first())


def sort_descending(df: DataFrame, col: str) -> DataFrame:
    """Descending by ``col``, NULLs last."""
    return sort_globally(df, F.col(col).desc_nulls_last())


def sort_entity_latest_first(df: DataFrame, entity: str, period: str) -> DataFrame:
    """Entity ascending, then period descending with NULL periods last within an entity.

    One two-key sort: chaining two ``orderBy`` calls would keep only the last.
    """
    return sort_globally(df, F.col(entity).asc_nulls_first(), F.col(period).desc_nulls_last())
