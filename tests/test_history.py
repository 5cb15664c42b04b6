"""The history of the cases product, and a warehouse opened by another process."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import uuid

import pytest

from epiwarehouse import schemas
from epiwarehouse.jobs import duckdb_statement, measures
from epiwarehouse.jobs.warehouse import refresh_warehouse
from epiwarehouse.plans.history import cases_and_deaths_history
from epiwarehouse.plans.loads import open_warehouse
from epiwarehouse.plans.overview import country_week_overview
from tests.oracle import assert_same_rows

D = dt.date


def test_versions_begin_with_changes_only(spark):
    # Invented notifications: a correction taken back, an unchanged snapshot, a count of zero.
    lookup = spark.createDataFrame([("Alpha", "AA", "AAA", "Europe", 9)], schemas.COUNTRY_LOOKUP)
    day = D(2020, 3, 1)
    rows = [("confirmed cases", 5, 2), ("confirmed cases", -2, 3), ("confirmed cases", 2, 4),
            ("other", 7, 5), ("confirmed cases", 0, 6), ("deaths", None, 7), ("deaths", 0, 8)]
    feed = spark.createDataFrame(
        [("Alpha", None, "Europe", 9, i, n, day, None, None, D(2020, 3, s)) for i, n, s in rows],
        schemas.CASES_DEATHS,
    )
    found = cases_and_deaths_history(feed, lookup).collect()
    assert sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.cases_count, r.deaths_count) for r in found) == [
        (2, 3, 5, None), (3, 4, 3, None), (4, 8, 5, None), (8, None, 5, 0)
    ]


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    """The database of a warehouse loaded from the smallest inputs."""
    database = f"w_{uuid.uuid4().hex[:8]}"
    refresh_warehouse(spark, f"{data_root}/sf0.001", database).collect()
    return database


OPEN_IN_ANOTHER_PROCESS = """
import sys
from pyspark.sql import SparkSession
from epiwarehouse.plans.loads import open_warehouse
from epiwarehouse.plans.overview import country_week_overview
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.warehouse.dir", sys.argv[1]).getOrCreate())
tables = open_warehouse(spark, sys.argv[2])
for name in sorted(tables):
    print("TABLE", name, spark.table(f"{sys.argv[2]}.{name}").count())
print("ROWS", country_week_overview(spark, tables).count())
"""


def _files(folder):
    return {
        os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
        for at, _, names in os.walk(folder) for name in names
    }


def test_another_process_reads_all_five_tables_and_changes_none(spark, loaded):
    warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    before = _files(warehouse)
    said = subprocess.run(
        [sys.executable, "-c", OPEN_IN_ANOTHER_PROCESS, warehouse, loaded],
        capture_output=True, text=True, timeout=300, check=True,
        env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)},
    ).stdout.splitlines()
    counts = {name: spark.table(f"{loaded}.{name}").count() for name in schemas.WAREHOUSE_TABLES}
    assert [line for line in said if line.startswith("TABLE")] == [
        f"TABLE {name} {counts[name]}" for name in sorted(counts)
    ]
    assert f"ROWS {country_week_overview(spark, open_warehouse(spark, loaded)).count()}" in said
    assert _files(warehouse) == before


def test_overview_of_the_opened_tables(spark, data_root, loaded):
    for _ in range(2):
        overview = country_week_overview(spark, open_warehouse(spark, loaded, opened_as=f"{loaded}_view"))
        assert_same_rows(overview, f"{data_root}/sf0.001", duckdb_statement("country_week_overview"))


def test_the_catalog_owned_table_lies_in_the_warehouse(spark, loaded):
    about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {loaded}.population").collect()}
    assert about["Type"] == "MANAGED"
    assert f"/{loaded}.db/population/" in about["Location"]
