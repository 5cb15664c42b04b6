"""Declaring, conforming, appending and reloading warehouse tables, and the daily refresh."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from epiwarehouse import schemas
from epiwarehouse.plans.loads import load_product, open_warehouse
from epiwarehouse.plans.refresh import FeedsNotLandedError, check_fetched_feeds
from epiwarehouse.session import external_location
from epiwarehouse.sources.raw_zone import read_raw_copy, stage_raw_copy
from epiwarehouse.sources.warehouse import (
    conform_to_schema,
    create_external_table,
    create_managed_table,
    declare_table,
    reload_table,
    table_append,
    truncate_table,
    warehouse_query,
)
from epiwarehouse.tables import MissingColumnsError

D = dt.date


def _db():
    return f"t_{uuid.uuid4().hex[:10]}"


@pytest.fixture()
def product(spark):
    # Invented product rows.
    return spark.createDataFrame(
        [
            ("Alpha", "AA", "AAA", 1000, D(2020, 3, 1), 7, 1, "s1"),
            ("Alpha", "AA", "AAA", 1000, D(2021, 3, 1), 3, None, "s1"),
            ("Alpha", "AA", "AAA", 1000, None, None, 2, "s2"),
        ],
        schemas.CASES_AND_DEATHS_TABLE,
    )


def test_conform_matches_by_name_and_casts(spark, product):
    reversed_text = product.withColumn("population", F.col("population").cast("string"))
    reversed_text = reversed_text.select(*reversed(reversed_text.columns), F.lit(1).alias("extra"))
    out = conform_to_schema(reversed_text, schemas.CASES_AND_DEATHS_TABLE)
    assert out.schema == schemas.CASES_AND_DEATHS_TABLE
    assert Counter(out.collect()) == Counter(product.collect())


def test_conform_fails_on_a_missing_column(spark, product):
    with pytest.raises(MissingColumnsError):
        conform_to_schema(product.drop("source"), schemas.CASES_AND_DEATHS_TABLE)


def test_append_twice_doubles_and_reload_twice_keeps_one_copy(spark, product):
    db = _db()
    appended = create_external_table(
        spark, "cases", schemas.CASES_AND_DEATHS_TABLE, external_location(spark, db, "cases"),
        database=db,
    )
    table_append(product, appended)
    table_append(product, appended)
    assert spark.table(appended).count() == 2 * product.count()
    reloaded = create_managed_table(spark, "cases_reloaded", schemas.CASES_AND_DEATHS_TABLE, database=db)
    reload_table(product, reloaded)
    reload_table(product, reloaded)
    assert Counter(spark.table(reloaded).collect()) == Counter(product.collect())


def test_reloading_one_partition_leaves_the_others(spark, product):
    db = _db()
    schema = schemas.CASES_AND_DEATHS_TABLE.fieldNames()
    with_year = product.withColumn("reported_year", F.year("reported_date"))
    table = declare_table(
        spark,
        "by_year",
        conform_to_schema(with_year, with_year.schema).schema,
        external_location(spark, db, "by_year"),
        partition_by=("reported_year",),
        database=db,
    )
    reload_table(with_year, table)
    changed = with_year.where("reported_year = 2021").withColumn("cases_count", F.lit(99).cast("bigint"))
    reload_table(changed, table)
    rows = {(r.reported_date, r.cases_count) for r in spark.table(table).select(*schema).collect()}
    assert rows == {(D(2020, 3, 1), 7), (D(2021, 3, 1), 99), (None, None)}


def test_existing_table_keeps_its_declaration(spark, product):
    db = _db()
    loc = external_location(spark, db, "keep")
    first = declare_table(spark, "keep", schemas.CASES_AND_DEATHS_TABLE, loc, database=db)
    reload_table(product, first)
    declare_table(spark, "keep", schemas.DAILY_HOSPITAL_TABLE, loc, database=db)
    assert spark.table(first).schema == schemas.CASES_AND_DEATHS_TABLE
    assert spark.table(first).count() == 3


def test_warehouse_query_reads_the_table_by_name(spark, product):
    db = _db()
    table = declare_table(
        spark, "cases", schemas.CASES_AND_DEATHS_TABLE, external_location(spark, db, "cases"), database=db
    )
    reload_table(product, table)
    (row,) = warehouse_query(spark, table).collect()
    assert (row.total_cases, row.total_deaths, row.row_count) == (10, 3, 3)
    assert (row.first_reported_date, row.last_reported_date) == (D(2020, 3, 1), D(2021, 3, 1))


def test_refresh_stops_when_a_fetched_feed_has_no_file(spark):
    # Invented listing: testing has only an empty file and country_response nothing.
    listing = spark.createDataFrame(
        [
            ("landing/cases_deaths/2020-03-01/a.csv", "cases_deaths", D(2020, 3, 1), 10, dt.datetime(2020, 3, 1)),
            ("landing/hospital_admissions/2020-03-01/a.csv", "hospital_admissions", D(2020, 3, 1), 10, dt.datetime(2020, 3, 1)),
            ("landing/testing/2020-03-01/a.csv", "testing", D(2020, 3, 1), 0, dt.datetime(2020, 3, 1)),
        ],
        schemas.LANDED_FILES,
    )
    with pytest.raises(FeedsNotLandedError, match="country_response.*testing"):
        check_fetched_feeds(listing)


def test_refresh_twice_changes_nothing(spark, data_root):
    from epiwarehouse.jobs.warehouse import refresh_warehouse

    db = _db()
    root = f"{data_root}/sf0.001"
    first = Counter(refresh_warehouse(spark, root, db).collect())
    snapshot = Counter(spark.table(f"{db}.cases_and_deaths").collect())
    second = Counter(refresh_warehouse(spark, root, db).collect())
    assert first == second
    assert Counter(spark.table(f"{db}.cases_and_deaths").collect()) == snapshot


def test_conform_handles_names_with_dots_backticks_and_blanks(spark):
    from pyspark.sql import types as T

    target = T.StructType(
        [T.StructField("a.b", T.LongType()), T.StructField("c`d", T.StringType()),
         T.StructField("2019 ", T.StringType())]
    )
    df = spark.createDataFrame([("x", "12.5 p", "7")], ["c`d", "2019 ", "a.b"])
    out = conform_to_schema(df, target)
    assert out.schema == target
    assert tuple(out.first()) == (7, "x", "12.5 p")


def broken(product):
    """The product with a row that cannot be written."""
    fails = F.when(F.col("population") > 0, F.raise_error(F.lit("made to fail"))).cast("string")
    return product.withColumn("source", F.coalesce(fails, F.lit("x")))


def test_a_failed_load_leaves_the_previous_rows(spark, product, scratch_dir):
    db = _db()
    table = declare_table(
        spark, "cases", schemas.CASES_AND_DEATHS_TABLE, external_location(spark, db, "cases"), database=db
    )
    reload_table(product, table)
    with pytest.raises(Exception, match="made to fail"):
        reload_table(broken(product), table)
    assert Counter(spark.table(table).collect()) == Counter(product.collect())
    stage_raw_copy(product, scratch_dir, "cases")
    with pytest.raises(Exception, match="made to fail"):
        stage_raw_copy(broken(product), scratch_dir, "cases")
    assert read_raw_copy(spark, scratch_dir, "cases").count() == 3


def test_a_reader_keeps_its_rows_while_the_table_is_reloaded(spark, product):
    table = load_product(product, "cases_and_deaths", _db())
    reader = spark.table(table)
    reload_table(product.limit(1), table)
    assert Counter(reader.collect()) == Counter(product.collect())
    assert spark.table(table).count() == 1


def test_a_session_that_loaded_nothing_opens_the_newest_load(spark, product):
    db = _db()
    table = load_product(product.limit(1), "cases_and_deaths", db)
    reload_table(product, table)
    # A new session knows no table; dropping the declaration leaves the catalog as it finds it.
    spark.sql(f"DROP TABLE {table}")
    opened = open_warehouse(spark, db)
    assert set(opened) == set(schemas.WAREHOUSE_TABLES)
    assert Counter(spark.table(opened["cases_and_deaths"]).collect()) == Counter(product.collect())


def test_partitions_outlive_the_declaration_and_truncate_empties_them(spark, product):
    db = _db()
    rows = product.withColumn("reported_year", F.year("reported_date"))

    def declare():
        return declare_table(
            spark, "by_year", rows.schema, external_location(spark, db, "by_year"),
            partition_by=("reported_year",), database=db,
        )

    table = declare()
    reload_table(rows, table)
    spark.sql(f"DROP TABLE {table}")
    assert spark.table(declare()).count() == 3
    truncate_table(spark, table)
    assert spark.table(table).count() == 0
    reload_table(rows.limit(1), table)
    assert spark.table(table).count() == 1
