"""Complete loads side by side: a table's content is switched, never overwritten in place.

Each load of a table or raw copy goes to a folder of its own under the table's base folder. Only
when all its files are there is it entered in the list of completed loads, and readers open the
newest entry. A load that fails leaves the previous rows as they were, and a reader that opened an
earlier load keeps its files. Earlier folders are not deleted here: give the storage a lifecycle
rule that expires ``load-*`` folders some days after the longest job that may still read them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMPLETED = T.StructType([T.StructField("path", T.StringType()), T.StructField("finished", T.LongType())])


def read_if_there(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """The Parquet files under ``path``, or no rows where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_load(df: DataFrame, base: str) -> str:
    """Write ``df`` as a new load under ``base``, list it as completed and return its folder."""
    spark, number = df.sparkSession, f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    path = f"{base.rstrip('/')}/load-{number}"
    df.write.parquet(path)
    # Each entry has a folder of its own, so loads that finish together cannot disturb each other.
    entry = spark.createDataFrame([(path, time.time_ns())], COMPLETED).coalesce(1)
    entry.write.parquet(f"{base.rstrip('/')}/completed/{number}")
    return path


def current_load(spark: SparkSession, base: str) -> str | None:
    """The folder of the newest completed load under ``base``, or None before the first one."""
    entries = read_if_there(spark, COMPLETED, f"{base.rstrip('/')}/completed/*")
    newest = entries.orderBy("finished", ascending=False).first()
    return newest["path"] if newest else None


def base_of(location: str) -> str:
    """The base folder of a table whose files are at ``location``."""
    head, _, tail = location.rstrip("/").rpartition("/")
    return head if tail.startswith("load-") else location.rstrip("/")
