"""Reading the stored inputs: one Parquet table per feed or dimension in a folder.

Feeds are read by column name. A reader fails when a column that the products need is
missing, instead of letting a positional read put values under the wrong names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiwarehouse import schemas


class MissingColumnsError(ValueError):
    """A frame lacks columns that a job needs."""


def require_columns(df: DataFrame, schema: T.StructType | list[str], what: str = "input") -> None:
    """Raise when any named column is absent from ``df``; names are matched exactly."""
    names = schema.fieldNames() if isinstance(schema, T.StructType) else list(schema)
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns {missing}; it has {df.columns}")


def table_path(root: str, name: str) -> str:
    """Path of the stored table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored input by name, checking its columns and selecting them by name.

    Each column is cast to its declared type (a no-op when the stored type already matches), so
    products see the same types whatever wrote the input. Extra columns are dropped; the scan
    only reads what the schema names, and Catalyst prunes further to what a plan uses.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = schemas.FEEDS[name]
    require_columns(df, schema, name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Inputs:
    """The inputs of the warehouse stored as Parquet tables in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def cases_deaths(self) -> DataFrame:
        return self.read("cases_deaths")

    def hospital_admissions(self) -> DataFrame:
        return self.read("hospital_admissions")

    def testing(self) -> DataFrame:
        return self.read("testing")

    def response_measures(self) -> DataFrame:
        return self.read("response_measures")

    def country_lookup(self) -> DataFrame:
        return self.read("country_lookup")

    def dim_date(self) -> DataFrame:
        return self.read("dim_date")

    def population_by_age(self) -> DataFrame:
        return self.read("population_by_age")

    def landed_files(self) -> DataFrame:
        return self.read("landed_files")
