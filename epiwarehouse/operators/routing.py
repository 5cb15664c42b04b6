"""Routing rows to branches by a text prefix."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_prefix(df: DataFrame, col: str, prefixes: Mapping[str, str]) -> dict[str, DataFrame]:
    """One frame per branch: the rows whose ``col`` starts with the branch's prefix.

    Matching is case-sensitive and at the very start; rows with other or NULL values go to
    no branch. Each branch is a filter over the same input, so Spark pushes it to the scan.
    """
    return {branch: df.where(F.col(col).startswith(p)) for branch, p in prefixes.items()}


def route_by_prefix(df: DataFrame, col: str, prefixes: Mapping[str, str], name: str) -> DataFrame:
    """All routed rows in one frame, with the branch name in column ``name``.

    Prefixes are tried in order; rows matching none are dropped.
    """
    branch = None
    for b, p in prefixes.items():
        cond = F.col(col).startswith(p)
        branch = F.when(cond, F.lit(b)) if branch is None else branch.when(cond, F.lit(b))
    routed = df.withColumn(name, branch)
    return routed.where(F.col(name).isNotNull())
