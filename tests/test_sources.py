"""Text readers, the raw zone and the landing area, on small invented files."""

from __future__ import annotations

import datetime as dt
import os
from epiwarehouse.sources.landing import (
    feed_manifest,
    list_landing_area,
    newest_snapshot_per_feed,
)
from epiwarehouse.sources.raw_zone import read_raw_copy, raw_zone_load

D = dt.date


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_raw_zone_twice_leaves_one_copy(spark, scratch_dir):
    df = spark.createDataFrame([("a", None), ("a", None), (None, 1)], "x string, `y ` int")
    counts = raw_zone_load(spark, {"feed": df}, os.path.join(scratch_dir, "raw"))
    counts = raw_zone_load(spark, {"feed": df}, os.path.join(scratch_dir, "raw"))
    assert [tuple(r) for r in counts.collect()] == [("feed", 3)]
    copy = read_raw_copy(spark, os.path.join(scratch_dir, "raw"), "feed")
    assert copy.columns == ["x", "y "]
    assert sorted(map(tuple, copy.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_listing_manifest_and_newest_snapshot(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    for rel, text in [
        ("cases_deaths/2020-03-01/a.csv", "x\n1\n"),
        ("cases_deaths/2020-03-02/a.csv", "x\n1\n2\n"),
        ("cases_deaths/2020-03-02/b.csv", "x\n3\n"),
        ("testing/2020-03-01/a.csv", ""),
        ("Testing/2020-03-05/a.csv", "x\n"),
    ]:
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        _write(os.path.join(root, rel), text)
    listing = list_landing_area(spark, root)
    manifest = {r.feed: r for r in feed_manifest(listing, ["cases_deaths", "testing", "dim_date"]).collect()}
    assert (manifest["cases_deaths"].landed, manifest["cases_deaths"].file_count) == (True, 3)
    assert manifest["cases_deaths"].total_bytes == 4 + 6 + 4
    assert manifest["cases_deaths"].newest_snapshot_date == D(2020, 3, 2)
    assert (manifest["testing"].landed, manifest["testing"].total_bytes) == (False, 0)
    assert (manifest["dim_date"].landed, manifest["dim_date"].newest_snapshot_date) == (False, None)
    newest = {r.feed: r for r in newest_snapshot_per_feed(listing).collect()}
    assert set(newest) == {"cases_deaths", "Testing"}
    assert (newest["cases_deaths"].files_in_newest, newest["cases_deaths"].bytes_in_newest) == (2, 10)


def test_command_line_runs_a_job(spark, data_root, scratch_dir, capsys):
    from epiwarehouse.__main__ import available_jobs, main

    assert {"refresh_warehouse", "load_cases_and_deaths", "feed_row_losses"} <= set(available_jobs())
    out = os.path.join(scratch_dir, "totals")
    assert main(["country_cumulative_totals", f"{data_root}/sf0.001", "--write", out]) == 0
    assert spark.read.parquet(out).count() > 0
