"""Jobs that manage the warehouse: the daily refresh, the raw zone, loads and the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiwarehouse import schemas
from epiwarehouse.operators import staged
from epiwarehouse.plans.cases import cases_and_deaths
from epiwarehouse.plans.loads import WAREHOUSE_DB, load_product
from epiwarehouse.plans.refresh import RAW_INPUTS, refresh_from_landing, warehouse_refresh
from epiwarehouse.plans.population import population_age_shares
from epiwarehouse.session import external_location, raw_zone_root
from epiwarehouse.sources.landing import feed_manifest, newest_snapshot_per_feed
from epiwarehouse.sources.raw_zone import raw_zone_load
from epiwarehouse.sources.warehouse import (
    create_external_table,
    create_managed_table,
    declare_table,
    reload_table,
    table_append,
    truncate_table,
    warehouse_query,
)
from epiwarehouse.tables import Inputs, table_path

# Database of the append-only history of daily loads.
HISTORY_DB = "epi_history"
# Database of the cases table partitioned by reporting year.
BY_YEAR_DB = "epi_by_year"
# Database of the external table whose declaration is dropped and made again.
EXTERNAL_DB = "epi_external"
# Database of a table whose files the catalog owns.
MANAGED_DB = "epi_managed"


def _stored_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven raw inputs exactly as stored, every column kept."""
    return {name: spark.read.parquet(table_path(root, name)) for name in RAW_INPUTS}


def refresh_warehouse(spark: SparkSession, root: str, database: str = WAREHOUSE_DB) -> DataFrame:
    """The daily run over the inputs stored under ``root``: rows per loaded table."""
    return warehouse_refresh(
        spark,
        _stored_inputs(spark, root),
        Inputs(spark, root).landed_files(),
        raw_zone_root(spark),
        database,
    )


def stage_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """Replace the raw copy of each of the seven inputs; rows per raw copy."""
    return raw_zone_load(spark, _stored_inputs(spark, root), raw_zone_root(spark))


def check_landed_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Whether each expected feed has landed, with non-empty files, bytes and newest snapshot."""
    return feed_manifest(Inputs(spark, root).landed_files(), schemas.EXPECTED_FEEDS)


def newest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each landing folder's newest non-empty snapshot, the one a refresh builds from."""
    return newest_snapshot_per_feed(Inputs(spark, root).landed_files())


def append_cases_and_deaths_twice(
    spark: SparkSession, root: str, database: str = HISTORY_DB
) -> DataFrame:
    """Appends the cases product to an emptied history table twice, as two daily runs of an
    append-only load would; returns the table, holding every product row twice."""
    inputs = Inputs(spark, root)
    table = declare_table(
        spark,
        "cases_and_deaths",
        schemas.CASES_AND_DEATHS_TABLE,
        location=external_location(spark, database, "cases_and_deaths"),
        database=database,
    )
    truncate_table(spark, table)
    with staged(cases_and_deaths(inputs.cases_deaths(), inputs.country_lookup())) as product:
        table_append(product, table)
        table_append(product, table)
    return spark.table(table)


def reload_cases_by_year(spark: SparkSession, root: str, database: str = BY_YEAR_DB) -> DataFrame:
    """Reloads the cases product into a table partitioned by reporting year, twice, then
    reloads the 2021 partition alone; returns the table, holding each product row once.

    The table starts empty, whatever an earlier run left in it. Overwrites replace only the partitions present in the load.
    """
    inputs = Inputs(spark, root)
    product_rows = cases_and_deaths(inputs.cases_deaths(), inputs.country_lookup()).withColumn(
        "reported_year", F.year("reported_date")
    )
    schema = T.StructType(
        schemas.CASES_AND_DEATHS_TABLE.fields + [T.StructField("reported_year", schemas.INT)]
    )
    table = declare_table(
        spark,
        "cases_and_deaths",
        schema,
        location=external_location(spark, database, "cases_and_deaths"),
        partition_by=("reported_year",),
        database=database,
    )
    truncate_table(spark, table)
    with staged(product_rows) as product:
        reload_table(product, table)
        reload_table(product, table)
        reload_table(product.where(F.col("reported_year") == 2021), table)
    return spark.table(table).select(*schemas.CASES_AND_DEATHS_TABLE.fieldNames())


def country_totals_from_warehouse(
    spark: SparkSession, root: str, database: str = WAREHOUSE_DB
) -> DataFrame:
    """Loads the cases table, then reads per-country totals from it by name through the
    session catalog."""
    inputs = Inputs(spark, root)
    product = cases_and_deaths(inputs.cases_deaths(), inputs.country_lookup())
    table = load_product(product, "cases_and_deaths", database)
    return warehouse_query(spark, table)


def cases_in_external_table(
    spark: SparkSession, root: str, database: str = EXTERNAL_DB
) -> DataFrame:
    """Loads the cases product into an external table, drops the table's declaration and
    declares it again at the same place: the rows are still there, and are returned."""
    inputs = Inputs(spark, root)
    product = cases_and_deaths(inputs.cases_deaths(), inputs.country_lookup())
    location = external_location(spark, database, "cases_and_deaths")
    table = create_external_table(
        spark, "cases_and_deaths", schemas.CASES_AND_DEATHS_TABLE, location, database=database
    )
    reload_table(product, table)
    spark.sql(f"DROP TABLE {table}")
    create_external_table(
        spark, "cases_and_deaths", schemas.CASES_AND_DEATHS_TABLE, location, database=database
    )
    return spark.table(table)


def population_in_managed_table(
    spark: SparkSession, root: str, database: str = MANAGED_DB
) -> DataFrame:
    """Loads the population product into a catalog-owned table and returns it."""
    inputs = Inputs(spark, root)
    product = population_age_shares(inputs.population_by_age(), inputs.country_lookup())
    table = create_managed_table(spark, "population", schemas.POPULATION_TABLE, database=database)
    reload_table(product, table)
    return spark.table(table)


def refresh_warehouse_from_landing(
    spark: SparkSession, root: str, database: str = WAREHOUSE_DB
) -> DataFrame:
    """The daily run over a landing area ``root/<feed>/<yyyy-MM-dd>/`` of delivered text files:
    rows per loaded table."""
    return refresh_from_landing(spark, root, raw_zone_root(spark), database)
