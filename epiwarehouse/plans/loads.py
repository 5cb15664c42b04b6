"""Loading products into the warehouse tables.

Each warehouse table is declared once as a Parquet table under the session's warehouse folder, then
reloaded as a whole, so a rerun or a retry after a failure leaves exactly one copy of the product.
The population table belongs to the catalog, the others are external.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiwarehouse import schemas
from epiwarehouse.operators import staged
from epiwarehouse.plans.hospital import (
    daily_from_measures,
    hospital_measures,
    weekly_from_measures,
)
from epiwarehouse.session import external_location
from epiwarehouse.sources.warehouse import (
    catalog_folder,
    declare_table,
    ensure_database,
    reload_table,
    table_row_counts,
)

# Database holding the five warehouse tables.
WAREHOUSE_DB = "epi_warehouse"
# Tables whose files the catalog owns.
CATALOG_OWNED = ("population",)


def declare_warehouse_table(spark: SparkSession, table: str, database: str = WAREHOUSE_DB) -> str:
    """Declare one of the five warehouse tables if absent and return its qualified name."""
    owned = table in CATALOG_OWNED
    return declare_table(
        spark,
        table,
        schemas.WAREHOUSE_TABLES[table],
        location=None if owned else external_location(spark, database, table),
        database=database,
    )


def open_warehouse(
    spark: SparkSession, database: str = WAREHOUSE_DB, opened_as: str | None = None
) -> dict[str, str]:
    """Open the five tables that an earlier session loaded, without loading anything.

    Each table, the one that the catalog owns included, is declared over its newest completed load,
    so a new session can query it by name; a session that already has the table is moved on to that
    load. With ``opened_as`` the tables appear in a database of that name, which leaves the
    declarations in ``database`` as they are. Returns qualified names.
    """
    ensure_database(spark, database)
    opened = {}
    for table, schema in schemas.WAREHOUSE_TABLES.items():
        if table in CATALOG_OWNED:
            folder = catalog_folder(spark, table, database)
        else:
            folder = external_location(spark, database, table)
        opened[table] = declare_table(spark, table, schema, folder, database=opened_as or database)
    return opened


def load_product(product: DataFrame, table: str, database: str = WAREHOUSE_DB) -> str:
    """Declare ``table`` if absent and replace its content with ``product``, matched by name."""
    name = declare_warehouse_table(product.sparkSession, table, database)
    reload_table(product, name)
    return name


def load_side_table(rows: DataFrame, table: str, database: str = WAREHOUSE_DB) -> str:
    """Replace the content of a table beside the five products with ``rows``, declaring it first
    with their columns if it is absent; returns its qualified name."""
    spark = rows.sparkSession
    location = external_location(spark, database, table)
    name = declare_table(spark, table, rows.schema, location, database=database)
    reload_table(rows, name)
    return name


def hospital_admissions_load(
    feed: DataFrame, lookup: DataFrame, weeks: DataFrame, database: str = WAREHOUSE_DB
) -> DataFrame:
    """The hospital job: one pass over the feed loads both hospital tables.

    The routed, lookup-matched feed is summed once to the finest grain either table needs and
    written to shared storage; both tables are finished from that copy, so the feed is scanned
    once and a lost executor cannot force a rescan. The copy is emptied once both are loaded.
    Each table is replaced by overwrite, so a rerun after a failure between the two loads leaves
    one copy in each. Returns (table_name, row_count) read back from the loaded tables.
    """
    spark = feed.sparkSession
    with staged(hospital_measures(feed, lookup), "hospital-measures") as measures:
        daily = load_product(daily_from_measures(measures), "daily_hospital_admissions", database)
        weekly = load_product(
            weekly_from_measures(measures, weeks), "weekly_hospital_admissions", database
        )
    return table_row_counts(
        spark, {"daily_hospital_admissions": daily, "weekly_hospital_admissions": weekly}
    )
