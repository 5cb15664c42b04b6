"""Physical plans: filters reach the scan, dimensions are broadcast, one shuffle per product,
and no Python function runs in the hot path."""

from __future__ import annotations

import re

from epiwarehouse.plans.calendar import week_calendar
from epiwarehouse.plans.cases import cases_and_deaths
from epiwarehouse.plans.hospital import daily_hospital_admissions, weekly_hospital_admissions
from epiwarehouse.plans.testing import weekly_testing
from epiwarehouse.tables import Inputs
from tests.plans import plan_text


def _operators(plan: str, name: str) -> int:
    """Number of ``name`` operators in a formatted plan (each is listed once in its details)."""
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, flags=re.M))


def _inputs(spark, data_root):
    return Inputs(spark, f"{data_root}/sf0.01")


def test_cases_product_pushes_filters_and_shuffles_once(spark, data_root):
    i = _inputs(spark, data_root)
    plan = plan_text(cases_and_deaths(i.cases_deaths(), i.country_lookup()))
    assert "PushedFilters: [IsNotNull(continent), EqualTo(continent,Europe), IsNotNull(country)]" in plan
    assert "BroadcastHashJoin" in plan
    assert _operators(plan, "Exchange") == 1
    assert "ReadSchema: struct<country:string,country_code:string,continent:string,population:bigint,indicator:string,daily_count:bigint,date:date,source:string>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_hospital_products_broadcast_both_dimensions(spark, data_root):
    i = _inputs(spark, data_root)
    weeks = week_calendar(i.dim_date())
    daily = plan_text(daily_hospital_admissions(i.hospital_admissions(), i.country_lookup()))
    weekly = plan_text(weekly_hospital_admissions(i.hospital_admissions(), i.country_lookup(), weeks))
    assert "StartsWith(indicator,Daily)" in daily
    assert "StartsWith(indicator,Weekly)" in weekly
    assert _operators(weekly, "BroadcastHashJoin") == 2
    assert _operators(daily, "BroadcastHashJoin") == 1
    for plan in (daily, weekly):
        assert "SortMergeJoin" not in plan
        assert "url" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_testing_product_is_map_only_over_the_feed(spark, data_root):
    i = _inputs(spark, data_root)
    plan = plan_text(weekly_testing(i.testing(), i.country_lookup(), week_calendar(i.dim_date())))
    assert _operators(plan, "BroadcastHashJoin") == 2
    # The only shuffle is the calendar's own reduction to weeks, on the broadcast side.
    assert _operators(plan, "Exchange") == 1
    assert "SortMergeJoin" not in plan


def test_group_bounds_never_gather_a_country_in_one_task(spark, data_root):
    from epiwarehouse.operators import partition_bounds

    i = _inputs(spark, data_root)
    plan = plan_text(partition_bounds(i.cases_deaths(), "country", "date"))
    assert _operators(plan, "Window") == 0
    assert _operators(plan, "BroadcastHashJoin") == 1
    assert _operators(plan, "Exchange") == 0


def test_both_hospital_tables_are_finished_without_rereading_the_feed(spark, data_root):
    from epiwarehouse.operators import staged
    from epiwarehouse.plans.hospital import (
        daily_from_measures,
        hospital_measures,
        weekly_from_measures,
    )

    i = _inputs(spark, data_root)
    weeks = week_calendar(i.dim_date())
    with staged(hospital_measures(i.hospital_admissions(), i.country_lookup())) as measures:
        for plan in (
            plan_text(daily_from_measures(measures)),
            plan_text(weekly_from_measures(measures, weeks)),
        ):
            assert "hospital_admissions.parquet" not in plan
            assert _operators(plan, "Exchange") <= 2
