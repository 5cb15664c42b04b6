"""The daily run: check the landing area, stage raw copies, then reload all five tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwarehouse import schemas
from epiwarehouse.plans.calendar import week_calendar
from epiwarehouse.plans.cases import cases_and_deaths
from epiwarehouse.plans.hospital import daily_hospital_admissions, weekly_hospital_admissions
from epiwarehouse.plans.loads import WAREHOUSE_DB, declare_warehouse_table
from epiwarehouse.plans.population import population_age_shares
from epiwarehouse.plans.rejects import set_rejects_aside, split_unreadable
from epiwarehouse.plans.testing import weekly_testing
from epiwarehouse.session import run_concurrently
from epiwarehouse.sources.landing import (
    feed_manifest,
    list_landing_area,
    newest_snapshot_per_feed,
)
from epiwarehouse.sources.raw_zone import read_raw_copy, stage_raw_copy
from epiwarehouse.sources.text_files import (
    read_csv_declared,
    read_csv_snapshots,
    read_csv_strings,
    read_tsv,
)
from epiwarehouse.sources.warehouse import reload_table, table_row_counts

# The seven inputs staged in the raw zone; the country response feed stops there.
RAW_INPUTS = (
    "cases_deaths",
    "hospital_admissions",
    "testing",
    "response_measures",
    "country_lookup",
    "dim_date",
    "population_by_age",
)


class FeedsNotLandedError(RuntimeError):
    """A fetched feed has no non-empty file in the landing area."""


def check_fetched_feeds(listing: DataFrame) -> DataFrame:
    """The feed manifest, raising when a remotely fetched feed has not landed.

    Collects one row per expected feed (seven rows) to decide before anything is loaded.
    """
    manifest = feed_manifest(listing, schemas.EXPECTED_FEEDS)
    missing = [
        r["feed"]
        for r in manifest.where(
            F.col("feed").isin(list(schemas.FETCHED_FEEDS)) & ~F.col("landed")
        ).collect()
    ]
    if missing:
        raise FeedsNotLandedError(f"fetched feeds with no non-empty file: {sorted(missing)}")
    return manifest


def warehouse_refresh(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame],
    listing: DataFrame,
    raw_root: str,
    database: str = WAREHOUSE_DB,
    year: int = 2019,
) -> DataFrame:
    """Check the feeds, stage raw copies, declare and reload the five tables; rows per table.

    Products are built from the staged raw copies, so every table of one run reflects the same
    inputs. Independent copies and loads are submitted concurrently. Each table is replaced by
    overwrite: a second run on the same inputs changes nothing, and a rerun after a failure
    leaves no duplicate. Tables that already exist keep their declaration.
    """
    check_fetched_feeds(listing)
    run_concurrently(
        [lambda feed=feed: stage_raw_copy(inputs[feed], raw_root, feed) for feed in RAW_INPUTS]
    )
    raw = {feed: read_raw_copy(spark, raw_root, feed) for feed in RAW_INPUTS}
    tables = {
        name: declare_warehouse_table(spark, name, database) for name in schemas.WAREHOUSE_TABLES
    }

    lookup = raw["country_lookup"]
    weeks = week_calendar(raw["dim_date"])

    run_concurrently(
        [
            lambda: reload_table(
                cases_and_deaths(raw["cases_deaths"], lookup), tables["cases_and_deaths"]
            ),
            lambda: reload_table(
                daily_hospital_admissions(raw["hospital_admissions"], lookup),
                tables["daily_hospital_admissions"],
            ),
            lambda: reload_table(
                weekly_hospital_admissions(raw["hospital_admissions"], lookup, weeks),
                tables["weekly_hospital_admissions"],
            ),
            lambda: reload_table(weekly_testing(raw["testing"], lookup, weeks), tables["testing"]),
            lambda: reload_table(
                population_age_shares(raw["population_by_age"], lookup, year), tables["population"]
            ),
        ]
    )
    return table_row_counts(spark, tables)


# Landing folder of each raw input, where the two names differ.
LANDING_FOLDERS = {"response_measures": "country_response"}
# Feeds whose daily folder holds only the rows that are new that day, so the feed is all its folders
# together, as the streams read it too. The day of the folder is a row's snapshot date. Every other
# input is delivered whole each time, so its newest folder replaces the earlier ones.
SNAPSHOT_FEEDS = ("cases_deaths", "hospital_admissions", "testing")


def _snapshot_read(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """One feed's files of one snapshot folder, read as the products expect them."""
    if feed in ("country_lookup", "dim_date"):
        return read_csv_declared(spark, path, schemas.FEEDS[feed])
    if feed == "population_by_age":
        return read_tsv(spark, path)
    return read_csv_strings(spark, path)


def landed_inputs(
    spark: SparkSession, landing_root: str, listing: DataFrame, database: str = WAREHOUSE_DB
) -> dict[str, DataFrame]:
    """Each raw input as it has landed so far.

    A feed of ``SNAPSHOT_FEEDS`` is read from all its folders, any other input from its newest
    folder with a non-empty file. One row per landing folder (a handful) is collected to build the
    paths. Rows of those feeds with an unreadable cell go to the side table ``<feed>_rejected`` as
    delivered, so one bad cell does not stop the run.
    """
    newest = {
        r["feed"]: r["newest_snapshot_date"]
        for r in newest_snapshot_per_feed(listing).collect()
        if r["newest_snapshot_date"] is not None
    }
    inputs = {}
    for feed in RAW_INPUTS:
        folder = LANDING_FOLDERS.get(feed, feed)
        if folder not in newest:
            raise FeedsNotLandedError(f"no non-empty snapshot of {folder} under {landing_root}")
        path = f"{landing_root.rstrip('/')}/{folder}"
        if feed in SNAPSHOT_FEEDS:
            schema = schemas.FEEDS[feed]
            delivered = read_csv_snapshots(spark, path, schema)
            inputs[feed], rejected = split_unreadable(delivered, schema)
            set_rejects_aside(rejected, feed, database)
        else:
            inputs[feed] = _snapshot_read(spark, f"{path}/{newest[folder].isoformat()}", feed)
    return inputs


def refresh_from_landing(
    spark: SparkSession,
    landing_root: str,
    raw_root: str,
    database: str = WAREHOUSE_DB,
    year: int = 2019,
) -> DataFrame:
    """The daily run over a landing area of delivered text files; rows per loaded table.

    The landing area is listed with a distributed file scan, every expected feed is checked,
    each input is read as ``landed_inputs`` says, and the warehouse is refreshed from those inputs
    as in ``warehouse_refresh``.
    """
    listing = list_landing_area(spark, landing_root)
    check_fetched_feeds(listing)
    inputs = landed_inputs(spark, landing_root, listing, database)
    return warehouse_refresh(spark, inputs, listing, raw_root, database, year)
