"""Streaming jobs on invented files landing in a local folder, stopped and restarted."""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from epiwarehouse import schemas
from epiwarehouse.plans.calendar import date_dimension, week_calendar
from epiwarehouse.plans.cases import cases_and_deaths
from epiwarehouse.sources.warehouse import declare_table
from epiwarehouse.streaming import deltas
from epiwarehouse.streaming.appends import append_weekly_testing
from epiwarehouse.streaming.landing import track_arrivals
from epiwarehouse.streaming.late_cutoff import (
    current_watermark,
    late_cutoff_counts,
    run_late_cutoff_counts,
)
from epiwarehouse.streaming.refresh import (
    CASES_MEASURES,
    CASES_TABLE_KEYS,
    MONTH_COLUMN,
    declare_stream_table,
    refresh_cases_and_deaths,
)

D = dt.date
_mtime = [time.time()]


def _land(df, folder):
    """Write ``df`` as one new file whose modification time follows every earlier file's."""
    df.coalesce(1).write.parquet(folder)
    for name in os.listdir(folder):
        if name.startswith("part-"):
            _mtime[0] += 10
            os.utime(os.path.join(folder, name), (_mtime[0], _mtime[0]))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None
    return query


def _cases(spark, rows):
    """rows: (country, indicator, count, date, snapshot); a count of 7 comes without a code."""
    return spark.createDataFrame(
        [(c, None if n == 7 else "AAA", "Europe", 1000, i, n, d, None, "s1", s) for c, i, n, d, s in rows],
        schemas.CASES_DEATHS,
    )


def test_refresh_resumes_and_late_rows_update_their_day(spark, scratch_dir):
    # Invented notification rows in three snapshots; the third carries a late correction.
    lookup = spark.createDataFrame([("Alpha", "AA", "AAA", "Europe", 1000)], schemas.COUNTRY_LOOKUP)
    waves = [
        [("Alpha", "confirmed cases", 5, D(2020, 3, 1), D(2020, 3, 2)),
         ("Alpha", "deaths", 1, D(2020, 3, 1), D(2020, 3, 2))],
        [("Alpha", "confirmed cases", 7, D(2020, 4, 1), D(2020, 4, 2)),
         ("Alpha", "confirmed cases", 7, D(2020, 4, 1), D(2020, 4, 2))],
        [("Alpha", "confirmed cases", -2, D(2020, 3, 1), D(2020, 8, 1)),
         ("Beta", "deaths", 3, D(2020, 3, 1), D(2020, 8, 1))],
    ]
    db = f"s_{uuid.uuid4().hex[:8]}"
    table = declare_stream_table(
        spark, "cases_and_deaths", schemas.CASES_AND_DEATHS_TABLE, f"{scratch_dir}/table", db
    )
    landing, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/checkpoint"
    all_rows = []
    for i, wave in enumerate(waves):
        all_rows += wave
        _land(_cases(spark, wave), f"{landing}/w{i}")
        _run(refresh_cases_and_deaths(spark, landing, lookup, table, checkpoint))
    _run(refresh_cases_and_deaths(spark, landing, lookup, table, checkpoint))
    got = Counter(spark.table(table).select(*schemas.CASES_AND_DEATHS_TABLE.fieldNames()).collect())
    expected = Counter(cases_and_deaths(_cases(spark, all_rows), lookup).collect())
    assert got == expected
    assert {(r.reported_date, r.cases_count, r.deaths_count) for r in got} == {
        (D(2020, 3, 1), 3, 1),
        (D(2020, 4, 1), 14, None),
    }


def test_a_trigger_that_runs_again_changes_nothing(spark, scratch_dir, monkeypatch):
    # Invented rows; the second trigger fails once after its sums are filed, before the table has them.
    lookup = spark.createDataFrame([("Alpha", "AA", "AAA", "Europe", 1000)], schemas.COUNTRY_LOOKUP)
    waves = [
        [("Alpha", "confirmed cases", 5, D(2020, 3, 1), D(2020, 3, 2)),
         ("Alpha", "confirmed cases", 4, None, D(2020, 3, 2))],
        [("Alpha", "confirmed cases", 2, D(2020, 3, 1), D(2020, 4, 2)),
         ("Alpha", "deaths", 1, D(2020, 4, 1), D(2020, 4, 2)),
         ("Alpha", "deaths", 3, None, D(2020, 4, 2))],
    ]
    table = declare_stream_table(
        spark, "cases_and_deaths", schemas.CASES_AND_DEATHS_TABLE, f"{scratch_dir}/table",
        f"s_{uuid.uuid4().hex[:8]}",
    )
    landing, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/checkpoint"

    def fail(*_):
        raise OSError("no space")

    _land(_cases(spark, waves[0]), f"{landing}/w0")
    _run(refresh_cases_and_deaths(spark, landing, lookup, table, checkpoint))
    _land(_cases(spark, waves[1]), f"{landing}/w1")
    with monkeypatch.context() as broken:
        broken.setattr(deltas, "reload_table", fail)
        with pytest.raises(StreamingQueryException):
            refresh_cases_and_deaths(spark, landing, lookup, table, checkpoint).awaitTermination()
    query = _run(refresh_cases_and_deaths(spark, landing, lookup, table, checkpoint))
    assert not any(p["stateOperators"] for p in query.recentProgress)
    got = spark.table(table).select(*schemas.CASES_AND_DEATHS_TABLE.fieldNames()).collect()
    expected = cases_and_deaths(_cases(spark, waves[0] + waves[1]), lookup).collect()
    assert Counter(got) == Counter(expected) and len(got) == 3


def test_folders_stay_bounded_and_repeated_triggers_count_once(spark, scratch_dir):
    # Invented rows: every trigger adds a case to March, every third one also to April.
    lookup = spark.createDataFrame([("Alpha", "AA", "AAA", "Europe", 1000)], schemas.COUNTRY_LOOKUP)
    table = declare_stream_table(
        spark, "cases_and_deaths", schemas.CASES_AND_DEATHS_TABLE, f"{scratch_dir}/table",
        f"s_{uuid.uuid4().hex[:8]}",
    )
    refresh = deltas.DeltaRefresh(
        lambda rows: cases_and_deaths(rows, lookup), table, CASES_TABLE_KEYS, CASES_MEASURES,
        "reported_date", MONTH_COLUMN, f"{scratch_dir}/totals",
    )
    landed = []
    for trigger in range(7):
        rows = [("Alpha", "confirmed cases", 1, D(2020, 3, 1), D(2020, 3, 2))]
        if trigger % 3 == 0:
            rows.append(("Alpha", "deaths", 2, D(2020, 4, 1), D(2020, 4, 2)))
        landed += rows
        for _ in range(1 + trigger % 2):
            refresh(_cases(spark, rows), trigger)
    got = spark.table(table).select(*schemas.CASES_AND_DEATHS_TABLE.fieldNames()).collect()
    assert Counter(got) == Counter(cases_and_deaths(_cases(spark, landed), lookup).collect())
    kept = {name: os.listdir(f"{scratch_dir}/totals/{name}") for name in os.listdir(f"{scratch_dir}/totals") if "=" in name}
    assert {name: len(copies) for name, copies in kept.items()} == {
        "month_label=2020-03": 2, "month_label=2020-04": 2
    }


def test_testing_rows_are_appended_once_across_restarts(spark, scratch_dir):
    # Invented testing rows, one repeated.
    lookup = spark.createDataFrame([("Alpha", "AA", "AAA", "Europe", 1000)], schemas.COUNTRY_LOOKUP)
    weeks = week_calendar(date_dimension(spark, D(2020, 1, 1), D(2020, 12, 31)))
    row = ("Alpha", "XX", "2020-W10", 5, 100, 1000, 10.0, 5.0, "lab", D(2020, 3, 9))
    db = f"s_{uuid.uuid4().hex[:8]}"
    location = f"{scratch_dir}/testing"
    table = declare_table(spark, "testing", schemas.TESTING_TABLE, location, database=db)
    landing, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/checkpoint"
    _land(spark.createDataFrame([row, row], schemas.TESTING), f"{landing}/w0")
    _run(append_weekly_testing(spark, landing, lookup, weeks, location, checkpoint))
    _run(append_weekly_testing(spark, landing, lookup, weeks, location, checkpoint))
    _land(spark.createDataFrame([row[:2] + ("2020-W99",) + row[3:]], schemas.TESTING), f"{landing}/w1")
    _run(append_weekly_testing(spark, landing, lookup, weeks, location, checkpoint))
    assert spark.table(table).count() == 2


def test_late_cutoff_emits_closed_days_and_reports_open_ones(spark, scratch_dir):
    # Invented rows: one counted on time, one 15 days late, one still open at the end.
    rows = [
        [("Alpha", "confirmed cases", 4, D(2020, 3, 1), D(2020, 3, 2))],
        [("Alpha", "confirmed cases", 9, D(2020, 3, 1), D(2020, 3, 16)),
         ("Alpha", "deaths", 2, D(2020, 3, 1), D(2020, 3, 15))],
        [("Alpha", "confirmed cases", 1, D(2020, 5, 1), D(2020, 5, 2)),
         (None, "deaths", 6, D(2020, 5, 1), D(2020, 5, 2))],
    ]
    landing, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/checkpoint"
    closed_at = f"{scratch_dir}/closed"
    query = None
    for i, wave in enumerate(rows):
        _land(_cases(spark, wave), f"{landing}/w{i}")
        query = _run(run_late_cutoff_counts(spark, landing, closed_at, checkpoint, 14))
    closed = spark.read.parquet(closed_at)
    assert [(r.date, r.cases, r.deaths) for r in closed.collect()] == [(D(2020, 3, 1), 4, 2)]
    landed = spark.read.schema(schemas.CASES_DEATHS).option("recursiveFileLookup", "true").parquet(landing)
    out = {(r.country, r.date): (r.cases, r.deaths) for r in late_cutoff_counts(closed, landed, current_watermark(query)).collect()}
    assert out == {
        ("Alpha", D(2020, 3, 1)): (4, 2),
        ("Alpha", D(2020, 5, 1)): (1, None),
        (None, D(2020, 5, 1)): (None, 6),
    }


def test_arrival_counts_cover_everything_landed(spark, scratch_dir):
    # Invented listing rows.
    listing = spark.createDataFrame(
        [
            ("landing/a/2020-03-01/1", "a", D(2020, 3, 1), 10, dt.datetime(2020, 3, 1, 1)),
            ("landing/a/2020-03-01/2", "a", D(2020, 3, 1), 0, dt.datetime(2020, 3, 1, 2)),
            ("landing/A/2020-03-01/1", "A", D(2020, 3, 1), 5, dt.datetime(2020, 3, 9)),
        ],
        schemas.LANDED_FILES,
    )
    db = f"s_{uuid.uuid4().hex[:8]}"
    table = declare_table(spark, "arrivals", schemas.ARRIVAL_COUNTS, f"{scratch_dir}/t", database=db)
    landing, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/checkpoint"
    _land(listing.where(F.col("feed") == "a"), f"{landing}/w0")
    _run(track_arrivals(spark, landing, table, checkpoint))
    _land(listing.where(F.col("feed") == "A"), f"{landing}/w1")
    _run(track_arrivals(spark, landing, table, checkpoint))
    out = {(r.feed, r.files, r.bytes, r.empty_files) for r in spark.table(table).collect()}
    assert out == {("a", 2, 10, 1), ("A", 1, 5, 0)}


def test_testing_stream_reads_csv_files_with_a_checked_header(spark, scratch_dir):
    # Invented testing rows as a landed text file.
    lookup = spark.createDataFrame([("Alpha", "AA", "AAA", "Europe", 1000)], schemas.COUNTRY_LOOKUP)
    weeks = week_calendar(date_dimension(spark, D(2020, 1, 1), D(2020, 12, 31)))
    landing = f"{scratch_dir}/landing"
    os.makedirs(f"{landing}/2020-03-09")
    header = ",".join(schemas.TESTING.fieldNames())
    with open(f"{landing}/2020-03-09/part.csv", "w", encoding="utf-8") as f:
        f.write(header + "\n")
        f.write('Alpha,XX,2020-W10,5,100,1000,10.0,5.0,"lab, central",2020-03-09\n')
        f.write("Alpha,XX,2020-W11,,0,1000,,,lab,2020-03-16\n")
    db = f"s_{uuid.uuid4().hex[:8]}"
    location = f"{scratch_dir}/testing"
    table = declare_table(spark, "testing", schemas.TESTING_TABLE, location, database=db)
    _run(append_weekly_testing(
        spark, landing, lookup, weeks, location, f"{scratch_dir}/checkpoint", fmt="csv"
    ))
    rows = {r.year_week: r for r in spark.table(table).collect()}
    assert rows["2020-W10"].testing_data_source == "lab, central"
    assert rows["2020-W11"].new_cases is None and rows["2020-W11"].tests_done == 0


def test_csv_stream_fails_on_a_header_in_another_order(spark, scratch_dir):
    # An invented file whose columns are shuffled.
    lookup = spark.createDataFrame([("Alpha", "AA", "AAA", "Europe", 1000)], schemas.COUNTRY_LOOKUP)
    weeks = week_calendar(date_dimension(spark, D(2020, 1, 1), D(2020, 12, 31)))
    landing = f"{scratch_dir}/landing"
    os.makedirs(f"{landing}/2020-03-09")
    names = schemas.TESTING.fieldNames()
    shuffled = [names[1], names[0], *names[2:]]
    with open(f"{landing}/2020-03-09/part.csv", "w", encoding="utf-8") as f:
        f.write(",".join(shuffled) + "\n")
        f.write("XX,Alpha,2020-W10,5,100,1000,10.0,5.0,lab,2020-03-09\n")
    query = append_weekly_testing(
        spark, landing, lookup, weeks, f"{scratch_dir}/testing", f"{scratch_dir}/checkpoint",
        fmt="csv",
    )
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert query.exception() is not None


def test_one_snapshot_spread_over_triggers_counts_whole(spark, scratch_dir):
    # Invented rows: one snapshot day in four files, each with a case two weeks old.
    landing = f"{scratch_dir}/landing"
    for i in range(4):
        rows = [("Alpha", "confirmed cases", 5, D(2020, 3, 1), D(2020, 3, 15)),
                ("Alpha", "confirmed cases", 1, D(2020, 3, 15), D(2020, 3, 15))]
        _land(_cases(spark, rows), f"{landing}/{i}")
    later = [("Alpha", "confirmed cases", 1, D(2020, 5, d), D(2020, 5, d)) for d in (1, 2)]
    for i, row in enumerate(later, start=4):
        _land(_cases(spark, [row]), f"{landing}/{i}")
    closed, checkpoint = f"{scratch_dir}/closed", f"{scratch_dir}/checkpoint"
    _run(run_late_cutoff_counts(spark, landing, closed, checkpoint, max_files_per_trigger=1))
    counts = {r.date: r.cases for r in late_cutoff_counts(spark.read.parquet(closed)).collect()}
    assert counts[D(2020, 3, 1)] == 20
