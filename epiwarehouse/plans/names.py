"""Repairing misspelt country names, so that their rows meet the country lookup.

Two names within k edits of each other have a piece in common: of k + 1 pieces that one of them is
cut into, at least one is left whole, at most k characters from its place. Names are therefore
matched by their pieces with an ordinary join, and only names that share one are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiwarehouse.plans.cases import cases_and_deaths
from epiwarehouse.plans.loads import WAREHOUSE_DB, load_side_table

MAX_EDITS = 2


def _plain(name: str) -> Column:
    """A name in lower case with blanks for underscores, as names are compared."""
    return F.replace(F.lower(name), F.lit("_"), F.lit(" "))


def _cut(rows: DataFrame, text: str, max_edits: int, shift: Column) -> DataFrame:
    """``rows(length, piece)`` with ``part``: what ``text`` has where a text of ``length`` has its
    ``piece``, moved by ``shift`` characters. Pieces beyond either end of the text are left out."""
    pieces = max_edits + 1
    start = F.floor(F.col("length") * F.col("piece") / pieces).cast("int")
    end = F.floor(F.col("length") * (F.col("piece") + 1) / pieces).cast("int")
    inside = (start + shift >= 0) & (end + shift <= F.length(text))
    return rows.where(inside).withColumn("part", F.substring(text, start + shift + 1, end - start))


def nearest_countries(names: DataFrame, lookup: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """For each of the distinct ``names(name)``, the one lookup country nearest to it.

    Returns ``name, repaired, distance``. The distance counts characters to insert, delete or replace,
    with case ignored and underscores taken for blanks. Names without a country within
    ``max_edits``, or with several equally near ones, are absent.
    """
    pieces = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    moves = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits)))
    known = lookup.select(F.col("country").alias("repaired"), _plain("country").alias("target"))
    known = _cut(
        known.withColumn("length", F.length("target")).withColumn("piece", pieces),
        "target", max_edits, F.lit(0),
    )
    # A country within reach is at most so much longer or shorter, and its whole piece as far away.
    sought = names.select("name", _plain("name").alias("text"), moves.alias("longer"))
    sought = sought.withColumn("length", F.length("text") + F.col("longer")).where("length >= 0")
    sought = _cut(
        sought.withColumn("piece", pieces).withColumn("shift", moves), "text", max_edits, F.col("shift")
    )
    pairs = sought.join(known, ["length", "piece", "part"]).select(
        "name", "text", "repaired", "target"
    ).distinct()
    near = pairs.withColumn("distance", F.levenshtein("text", "target", max_edits)).where("distance >= 0")
    per_distance = near.groupBy("name", "distance").agg(
        F.count(F.lit(1)).alias("countries"), F.min("repaired").alias("repaired")
    )
    best = per_distance.groupBy("name").agg(
        F.min(F.struct("distance", "countries", "repaired")).alias("best")
    )
    return best.where("best.countries = 1").select("name", "best.repaired", "best.distance")


def name_repairs(feed: DataFrame, lookup: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Every feed name that is not a lookup country exactly, with its feed rows and its repair.

    Columns: ``name`` as delivered, ``repaired`` and ``distance`` (NULL where no single country is
    near enough) and ``feed_rows``.
    """
    counted = feed.where("country IS NOT NULL").groupBy(F.col("country").alias("name")).agg(
        F.count(F.lit(1)).alias("feed_rows")
    )
    unknown = counted.join(lookup, counted["name"] == lookup["country"], "left_anti")
    return unknown.join(nearest_countries(unknown, lookup, max_edits), "name", "left").select(
        "name", "repaired", "distance", "feed_rows"
    )


def with_repaired_names(feed: DataFrame, repairs: DataFrame) -> DataFrame:
    """``feed`` with the countries of ``repairs`` in place of the names as delivered."""
    named = repairs.where("repaired IS NOT NULL").select(F.col("name").alias("_name"), "repaired")
    joined = feed.join(named, feed["country"] == F.col("_name"), "left")
    return joined.withColumn("country", F.coalesce("repaired", "country")).select(*feed.columns)


def load_cases_with_repaired_names(
    feed: DataFrame, lookup: DataFrame, database: str = WAREHOUSE_DB
) -> tuple[str, str]:
    """Load the cases product from a feed with misspelt country names.

    Writes table ``country_name_repairs`` (see ``name_repairs``; names left as they are have no repaired
    one) and table ``cases_and_deaths_repaired``, and returns both qualified names.
    """
    repairs = load_side_table(name_repairs(feed, lookup), "country_name_repairs", database)
    repaired = with_repaired_names(feed, feed.sparkSession.table(repairs))
    product = cases_and_deaths(repaired, lookup)
    return load_side_table(product, "cases_and_deaths_repaired", database), repairs
