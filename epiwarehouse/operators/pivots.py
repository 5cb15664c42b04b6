"""Long-to-wide pivots.

``pivot_sum`` declares its labels, so it plans as one aggregation (one shuffle, with map-side
partial sums) and every output column exists even when its label is absent from the data.
Duplicate rows are summed; a cell with no non-NULL value is NULL, not 0; a NULL key forms
its own group; a group holding only unlisted labels still yields a row of NULLs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiwarehouse.operators.parts import partition_by_keys


def label_sums(on: str, value: str, labels: Mapping[str, str]) -> list[Column]:
    """One ``sum(value)`` per label, over the rows whose ``on`` equals that label exactly."""
    return [
        F.sum(F.when(F.col(on) == label, F.col(value))).alias(out) for label, out in labels.items()
    ]


def pivot_sum(
    df: DataFrame, keys: Sequence[str], on: str, value: str, labels: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and sum ``value`` into one column per listed label.

    Integers sum to bigint, doubles to double and decimal(p, s) to decimal(p + 10, s).
    """
    return df.groupBy(*keys).agg(*label_sums(on, value, labels))


def pivot_discover_labels(df: DataFrame, keys: Sequence[str], on: str, value: str) -> DataFrame:
    """Pivot with the output columns taken from the labels found in the data.

    One extra job finds the distinct labels (at most ``spark.sql.pivotMaxValues``) and their rows;
    each output column is named after its label. A large frame is partitioned by ``keys`` once, which
    serves the sums per label and the rows made of them.
    """
    most = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    labels = df.groupBy(on).agg(F.count(F.lit(1)).alias("rows")).limit(most + 1).orderBy(on).collect()
    if len(labels) > most:
        return df.groupBy(*keys).pivot(on).agg(F.sum(value))  # Spark's own error tells the limit
    parts = partition_by_keys(df.select(*keys, on, value), keys, sum(r[1] for r in labels))
    return parts.groupBy(*keys).pivot(on, [r[0] for r in labels]).agg(F.sum(value))
