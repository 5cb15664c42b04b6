"""Partitioning of large frames by key, so that the groups one task holds do not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Rows per partition, on average. A frame of up to ``SMALL_FRAME`` rows stays as it is.
ROWS_PER_PARTITION = 500_000
SMALL_FRAME = 2_000_000


def partition_by_keys(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df``, which has ``rows`` rows, with all rows of a key in one partition if it is large.

    Meant for groups of few rows each: grouping then happens after the one shuffle, where a task has
    about ``ROWS_PER_PARTITION`` rows, and not also before it over all that a task has read.
    """
    if rows <= SMALL_FRAME:
        return df
    return df.repartition(-(-rows // ROWS_PER_PARTITION), *keys)
