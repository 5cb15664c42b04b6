"""Warehouse tables in the session catalog: declaring, conforming, appending and reloading.

Tables are Parquet data source tables, so they need no Hive support. Values are always
matched to table columns by name (``conform_to_schema``) before a positional insert, so no
value can land under another column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiwarehouse.sources.loads import base_of, current_load, write_load
from epiwarehouse.tables import MissingColumnsError


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """A Spark SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(database: str | None, table: str) -> str:
    """``database.table`` with both parts quoted, or the bare quoted table name."""
    return f"{quote_name(database)}.{quote_name(table)}" if database else quote_name(table)


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}")


def _columns_ddl(schema: T.StructType) -> str:
    return ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def declare_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    location: str | None = None,
    partition_by: Sequence[str] = (),
    database: str | None = None,
) -> str:
    """Declare a typed Parquet table if it does not exist yet; return its qualified name.

    With a ``location`` the table is external: its files outlive the declaration, and a later
    declaration at the same place, in this or another session, finds them again: the newest
    completed load, or all partitions of a partitioned table. Without one the catalog owns the
    files and keeps them in its database's folder. A session whose own catalog does not know such a
    table yet takes up the rows that an earlier session loaded there.
    Partitioned tables replace only the partitions present in an overwrite (dynamic partition
    overwrite, set as a table option so it holds whatever the session's setting).
    An existing table keeps its declaration.
    """
    if database:
        ensure_database(spark, database)
    name = qualified(database, table)
    base = location
    if not location and not spark.catalog.tableExists(name):
        # The catalog refuses to own a folder with files in it, so they are declared where they are.
        base = catalog_folder(spark, table, database)
    newest = current_load(spark, base) if base and not partition_by else None
    ddl = [f"CREATE TABLE IF NOT EXISTS {name} ({_columns_ddl(schema)}) USING parquet"]
    if partition_by:
        ddl.append(f"PARTITIONED BY ({', '.join(quote_name(c) for c in partition_by)})")
        ddl.append("OPTIONS ('partitionOverwriteMode' = 'dynamic')")
    if newest or location:
        ddl.append(f"LOCATION {quote_text(newest or location)}")
    spark.sql(" ".join(ddl))
    if location and partition_by:
        # Partitions can only be looked for in a folder that exists.
        none = spark.createDataFrame([], schema)
        none.write.mode("append").partitionBy(*partition_by).parquet(location)
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    elif location and newest and newest != _storage(spark, name)[0]:
        _switch(spark, name, newest)
    return name


def catalog_folder(spark: SparkSession, table: str, database: str | None = None) -> str:
    """The folder in which the catalog keeps a table of its own."""
    home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase())
    return f"{home.locationUri.rstrip('/')}/{table.lower()}"


def _storage(spark: SparkSession, table: str) -> tuple[str, bool]:
    """A table's folder, and whether it is partitioned."""
    rows = spark.sql(f"DESCRIBE EXTENDED {table}").collect()
    about = {r["col_name"]: r["data_type"] for r in rows}
    return about["Location"], "# Partition Information" in about


def _switch(spark: SparkSession, table: str, folder: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION {quote_text(folder)}")
    spark.catalog.refreshTable(table)


def create_external_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    location: str,
    partition_by: Sequence[str] = (),
    database: str | None = None,
) -> str:
    """Declare an external table at ``location`` if absent."""
    return declare_table(spark, table, schema, location, partition_by, database)


def create_managed_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    database: str | None = None,
) -> str:
    """Declare a catalog-owned table if absent."""
    return declare_table(spark, table, schema, None, partition_by, database)


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df``'s columns matched to ``schema`` by name, cast to its types and put in its order.

    Columns not in the schema are dropped. A schema column missing from ``df`` raises
    ``MissingColumnsError`` instead of being filled with NULLs.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"cannot conform: missing columns {missing}; has {df.columns}")
    return df.select(*[F.col(quote_name(f.name)).cast(f.dataType).alias(f.name) for f in schema])


def conform_to_table(df: DataFrame, table: str) -> DataFrame:
    """``df`` conformed to the stored schema of ``table``."""
    return conform_to_schema(df, df.sparkSession.table(table).schema)


def table_append(df: DataFrame, table: str) -> None:
    """Add ``df``'s rows to ``table`` without deduplicating; stored rows stay as they are."""
    conform_to_table(df, table).write.insertInto(table, overwrite=False)


def reload_table(df: DataFrame, table: str) -> None:
    """Replace ``table``'s content with ``df``; for a partitioned table, only the partitions
    present in ``df``.

    Loading the same rows twice leaves one copy, so a rerun or a retry after a failure
    cannot duplicate rows. A table without partitions is switched to the new rows once all are
    written (see ``sources.loads``): until then, and when the load fails, it keeps the old ones.
    """
    spark, rows = df.sparkSession, conform_to_table(df, table)
    location, partitioned = _storage(spark, table)
    if partitioned:
        rows.write.insertInto(table, overwrite=True)
    else:
        _switch(spark, table, write_load(rows, base_of(location)))


def truncate_table(spark: SparkSession, table: str) -> None:
    """Remove every row of ``table``, keeping its declaration.

    A reload with no rows, which works for external tables too (``TRUNCATE`` does not). A
    partitioned table loses all its partitions.
    """
    empty = spark.createDataFrame([], spark.table(table).schema)
    location, partitioned = _storage(spark, table)
    if not partitioned:
        reload_table(empty, table)
        return
    columns = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    writer = empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*columns).parquet(location)
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")


def table_row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """(table_name, row_count) for each named table, read through the catalog.

    ``tables`` maps the reported name to the qualified table name. The counts are computed
    lazily, one small aggregate per table joined by ``unionByName``.
    """
    frames = [
        spark.table(qualified_name)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, qualified_name in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Per-country totals an analyst reads from the loaded cases table.
COUNTRY_TOTALS_SQL = """
SELECT country,
       sum(cases_count) AS total_cases,
       sum(deaths_count) AS total_deaths,
       min(reported_date) AS first_reported_date,
       max(reported_date) AS last_reported_date,
       count(*) AS row_count
FROM {table}
GROUP BY country
"""


def warehouse_query(spark: SparkSession, table: str) -> DataFrame:
    """Per-country totals read from the loaded ``cases_and_deaths`` table by name."""
    return spark.sql(COUNTRY_TOTALS_SQL.format(table=table))
