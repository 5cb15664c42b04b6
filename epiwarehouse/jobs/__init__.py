"""Runnable jobs: each reads the stored inputs from a folder and returns its result.

Every job takes ``(spark, root)`` where ``root`` holds one Parquet table per input, named
after it (``cases_deaths.parquet``, ``country_lookup.parquet``, ...). Jobs that load warehouse
tables write them first and return what the table holds afterwards.

Beside the job modules, ``<result>.sql`` files state in DuckDB SQL what some jobs return,
over views named after the inputs; the test suite compares each job with its statement.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statement(name: str) -> str:
    """Text of the DuckDB statement ``<name>.sql`` kept beside the job modules."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
