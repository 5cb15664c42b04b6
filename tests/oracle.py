"""Comparing a Spark result with a DuckDB statement over the same stored inputs."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

INPUTS = (
    "cases_deaths",
    "hospital_admissions",
    "testing",
    "response_measures",
    "country_lookup",
    "dim_date",
    "population_by_age",
    "landed_files",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over views named after the inputs stored under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, root: str, sql: str, ordered: bool = False) -> None:
    """The Spark frame and the DuckDB statement give the same columns and the same rows."""
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    actual = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(map(_norm, r)) for r in actual] == [tuple(map(_norm, r)) for r in expected]
        return
    a, e = normalized(actual), normalized(expected)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} rows vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
