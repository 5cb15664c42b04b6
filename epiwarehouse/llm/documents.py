"""Stored corpus tables and small expressions shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwarehouse.tables import table_path

# The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``root`` as it is."""
    return spark.read.parquet(table_path(root, name))


def whole_text(text: str | Column = "text") -> Column:
    """The text column with a missing text read as an empty one."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def id_bucket(doc_id: str | Column, parts: int) -> Column:
    """CRC-32 of the id written as text, modulo ``parts``: a split that never changes."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string")) % parts
