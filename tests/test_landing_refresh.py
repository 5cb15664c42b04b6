"""The daily run over a landing area of delivered text files, on invented files."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from epiwarehouse import schemas
from epiwarehouse.plans.refresh import FeedsNotLandedError, refresh_from_landing
from epiwarehouse.sources.raw_zone import read_raw_copy

D = dt.date

# All rows below are made up for the test.
CASES_HEADER = "country,country_code,continent,population,indicator,daily_count,date,rate_14_day,source"
FILES = {
    "cases_deaths/2020-03-01/part-0.csv": CASES_HEADER + "\nAlpha,AAA,Europe,1000,deaths,99,2020-03-01,,old\n",
    "cases_deaths/2020-03-02/part-0.csv": CASES_HEADER
    + "\nAlpha,AAA,Europe,1000,confirmed cases,5,2020-03-01,0.5,lab"
    + "\nAlpha,AAA,Europe,1000,confirmed cases,-2,2020-03-01,0.5,lab"
    + "\nAlpha,AAA,Europe,1000,deaths,many,2020-03-02,,lab"  # deliberately unreadable
    + '\n"Isles, The",IST,Europe,812,deaths,1,2020-03-02,,lab\n',
    "cases_deaths/2020-03-03/part-0.csv": "",
    "hospital_admissions/2020-03-09/part-0.csv": "country,indicator,date,year_week,value,source,url"
    + "\nAlpha,Daily hospital occupancy,2020-03-02,2020-W10,10.0,h,https://example.invalid/a"
    + "\nAlpha,Weekly new ICU admissions per 100k,2020-03-08,2020-W10,1.5,h,https://example.invalid/b\n",
    "testing/2020-03-09/part-0.csv": "country,country_code,year_week,new_cases,tests_done,population,"
    "testing_rate,positivity_rate,testing_data_source"
    + "\nAlpha,AA,2020-W10,5,100,1000,10.0,5.0,lab\n",
    "country_response/2020-03-09/part-0.csv": "Country,Response_measure,date_start,date_end"
    + "\nAlpha,MASKS ,2020-03-01,\n",
    "country_lookup/2020-01-01/part-0.csv": "country,country_code_2_digit,country_code_3_digit,continent,population\r\n"
    + "Alpha,AA,AAA,Europe,1000\r\n"
    + '"Isles, The",IS,IST,Europe,812',
    "dim_date/2020-01-01/part-0.csv": "date,year,week_of_year\n"
    + "".join(f"2020-03-{d:02d},2020,{10 if d >= 2 else 9}\n" for d in range(1, 11)),
    "population_by_age/2020-01-01/part-0.tsv": "indic_de,geo\\time\t2018 \t2019 \n"
    "PC_Y0_14,AA\t12.0 \t12.5 p\nPC_Y80_MAX,AA\t: \t4.0 \nPC_Y0_14,EU28\t15.0 \t15.1 \n",
}


def _land(root: str, files: dict[str, str]) -> None:
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)


def test_refresh_adds_up_the_daily_rows_of_each_feed(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land(landing, FILES)
    db = f"l_{uuid.uuid4().hex[:8]}"
    counts = {
        r.table_name: r.row_count
        for r in refresh_from_landing(spark, landing, os.path.join(scratch_dir, "raw"), db).collect()
    }
    assert counts == {
        "cases_and_deaths": 3,
        "daily_hospital_admissions": 1,
        "weekly_hospital_admissions": 1,
        "testing": 1,
        "population": 1,
    }
    rows = spark.table(f"{db}.cases_and_deaths").collect()
    assert [r.deaths_count for r in rows if r.source == "old"] == [99]
    cases = {r.country: r for r in rows if r.source != "old"}
    assert (cases["Alpha"].cases_count, cases["Alpha"].deaths_count) == (3, None)
    assert cases["Isles, The"].deaths_count == 1
    rejected = spark.table(f"{db}.cases_deaths_rejected").collect()
    assert [(r.country, r.daily_count, r.snapshot_date) for r in rejected] == [("Alpha", "many", "2020-03-02")]
    assert spark.table(f"{db}.testing_rejected").count() == 0
    weekly = spark.table(f"{db}.weekly_hospital_admissions").first()
    assert (weekly.reported_week_start_date, weekly.new_ICU_occupancy_count) == (D(2020, 3, 2), 1.5)
    population = spark.table(f"{db}.population").first()
    assert str(population.age_group_0_14) == "12.50" and str(population.age_group_80_max) == "4.00"
    raw = read_raw_copy(spark, os.path.join(scratch_dir, "raw"), "response_measures")
    assert raw.columns == ["Country", "Response_measure", "date_start", "date_end"]
    assert raw.first().Response_measure == "MASKS "
    assert spark.table(f"{db}.testing").schema == schemas.TESTING_TABLE


def test_refresh_stops_before_loading_when_a_fetched_feed_is_missing(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land(landing, {k: v for k, v in FILES.items() if not k.startswith("testing/")})
    with pytest.raises(FeedsNotLandedError, match="testing"):
        refresh_from_landing(spark, landing, os.path.join(scratch_dir, "raw"), "never_loaded")
    assert not spark.catalog.databaseExists("never_loaded")


def test_snapshot_stream_adds_rows_that_land_late(spark, scratch_dir):
    from epiwarehouse.streaming.snapshots import start_snapshot_refresh

    landing = os.path.join(scratch_dir, "landing")
    raw, checkpoint = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "checkpoint")
    db = f"l_{uuid.uuid4().hex[:8]}"

    def run():
        query = start_snapshot_refresh(spark, landing, raw, checkpoint, db)
        query.awaitTermination()
        assert query.exception() is None

    def cases():
        # The stream rewrites the table from its own session; this session refreshes its view.
        spark.catalog.refreshTable(f"{db}.cases_and_deaths")
        rows = spark.table(f"{db}.cases_and_deaths").collect()
        return sorted(((r.source, r.cases_count, r.deaths_count) for r in rows), key=repr)

    day2 = "cases_deaths/2020-03-02/part-0.csv"
    _land(landing, {k: v for k, v in FILES.items() if not k.startswith("cases_deaths/") or k == day2})
    run()
    assert cases() == sorted([("lab", 3, None), ("lab", None, 1)], key=repr)
    _land(landing, {"cases_deaths/2020-03-01/part-0.csv": FILES["cases_deaths/2020-03-01/part-0.csv"]})
    run()
    late = [("lab", 3, None), ("lab", None, 1), ("old", None, 99)]
    assert cases() == sorted(late, key=repr)
    newer = CASES_HEADER + "\nAlpha,AAA,Europe,1000,confirmed cases,8,2020-03-04,,new\n"
    _land(landing, {"cases_deaths/2020-03-05/part-0.csv": newer})
    run()
    assert cases() == sorted([*late, ("new", 8, None)], key=repr)


def test_refresh_needs_every_input_folder(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land(landing, {k: v for k, v in FILES.items() if not k.startswith("dim_date/")})
    with pytest.raises(FeedsNotLandedError, match="dim_date"):
        refresh_from_landing(spark, landing, os.path.join(scratch_dir, "raw"), "never_loaded_2")
