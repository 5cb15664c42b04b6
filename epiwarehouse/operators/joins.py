"""Dimension joins and the aggregate-back join.

All joins here are inner equi-joins on one key: unmatched and NULL keys vanish, as in the
warehouse products. Spark picks the join by the size in bytes that it knows from file statistics:
a dimension below ``spark.sql.autoBroadcastJoinThreshold`` goes to every task, a larger one is
joined by a shuffle, in which adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiwarehouse.session import scratch_path

def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the session's checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes ``df`` in a single job (a
    checkpoint computes it once to count and again to write), and the copy read back carries
    file statistics the planner uses for join selection. The folder is shared storage, so a
    lost executor loses nothing.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def staged(df: DataFrame, purpose: str = "stage") -> Iterator[DataFrame]:
    """``materialize`` for use within one block: the copy is emptied when the block ends.

    For intermediate results that a job reuses and then no longer needs, so daily loads and
    stream triggers do not leave a copy behind each time. The folder is emptied by overwriting
    it with no rows; it was made by this call and nothing else reads it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    copy = spark.read.parquet(path)
    try:
        yield copy
    finally:
        spark.createDataFrame([], copy.schema).write.mode("overwrite").parquet(path)


def join_lookup_by_name(
    fact: DataFrame, lookup: DataFrame, attrs: Sequence[str], key: str = "country"
) -> DataFrame:
    """Adds lookup attributes to fact rows whose ``key`` equals a lookup value exactly.

    Lookup keys are unique, so each kept fact row appears once and repeats stay repeated.
    """
    dim = lookup.select(key, *attrs)
    return fact.join(dim, on=key, how="inner")


def join_lookup_by_code(
    fact: DataFrame, lookup: DataFrame, left_key: str, right_key: str, attrs: Sequence[str]
) -> DataFrame:
    """Joins on differently named keys, keeping the fact's key and the named lookup columns."""
    dim = lookup.select(F.col(right_key).alias("_dim_key"), *attrs)
    return fact.join(dim, fact[left_key] == dim["_dim_key"], "inner").drop("_dim_key")


def join_week_calendar(
    fact: DataFrame,
    weeks: DataFrame,
    week_col: str = "year_week",
    start_name: str = "week_start_date",
    end_name: str = "week_end_date",
) -> DataFrame:
    """Adds week bounds by exact week label.

    ``weeks`` holds one row per label (see ``plans.calendar.week_calendar``), so the join is
    many-to-one and copies no fact row; malformed or unknown labels vanish.
    """
    dim = (
        weeks.select(
            F.col("year_week").alias("_week_label"),
            F.col("week_start_date").alias(start_name),
            F.col("week_end_date").alias(end_name),
        )
    )
    return fact.join(dim, fact[week_col] == dim["_week_label"], "inner").drop("_week_label")


def join_aggregate_back(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Puts a per-``key`` aggregate on every row of its group; NULL keys drop, one key column out.

    The aggregate is computed with map-side partial aggregation, so a key holding a large share
    of the rows costs no more than any other; it is then materialized, so that Spark knows its
    size when it picks the join.
    """
    per_key = materialize(df.groupBy(key).agg(*aggs))
    return df.join(per_key, on=key, how="inner")
