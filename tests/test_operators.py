"""Operators on small invented frames: order, bounds, routing, pivots and broadcast checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epiwarehouse.functions import age_band, area_after_first_comma, area_part, parse_flagged_share
from tests.plans import plan_text
from epiwarehouse.operators import (
    join_lookup_by_name,
    parts,
    partition_bounds,
    pivot_discover_labels,
    pivot_sum,
    route_by_prefix,
    sort_ascending,
    sort_descending,
    sort_entity_latest_first,
    split_by_prefix,
)
from epiwarehouse.plans.quality import duplicate_rows

D = dt.date


def test_country_then_latest_first(spark):
    df = spark.createDataFrame(
        [("B", "W01"), ("A", "W01"), ("A", "W02"), ("A", None), (None, "W03")], "c string, w string"
    )
    out = [tuple(r) for r in sort_entity_latest_first(df, "c", "w").collect()]
    assert out == [(None, "W03"), ("A", "W02"), ("A", "W01"), ("A", None), ("B", "W01")]


def test_sorts_put_nulls_where_asked_and_keep_every_row(spark):
    rows = [(i % 7 if i % 5 else None, i) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(8)
    asc = [r.k for r in sort_ascending(df, "k").collect()]
    desc = [r.k for r in sort_descending(df, "k").collect()]
    none_count = sum(1 for k, _ in rows if k is None)
    assert asc[:none_count] == [None] * none_count
    assert asc[none_count:] == sorted(k for k, _ in rows if k is not None)
    assert desc[-none_count:] == [None] * none_count
    assert desc[:-none_count] == sorted((k for k, _ in rows if k is not None), reverse=True)


def test_sort_spreads_a_hot_key_over_several_tasks(spark):
    df = spark.range(4000).select(F.lit("hot").alias("k"), "id").repartition(8)
    # Tiny test data would otherwise be coalesced into one partition after the shuffle.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = sort_ascending(df, "k").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts > 1


def test_partition_bounds_drop_null_keys_and_keep_repeats(spark):
    df = spark.createDataFrame(
        [("A", D(2020, 1, 2)), ("A", D(2020, 1, 2)), ("A", D(2020, 1, 9)), ("B", None), (None, D(2020, 1, 1))],
        "country string, date date",
    )
    out = sorted(tuple(r) for r in partition_bounds(df, "country", "date").collect())
    assert out == [
        ("A", D(2020, 1, 2), D(2020, 1, 2), D(2020, 1, 9)),
        ("A", D(2020, 1, 2), D(2020, 1, 2), D(2020, 1, 9)),
        ("A", D(2020, 1, 9), D(2020, 1, 2), D(2020, 1, 9)),
        ("B", None, None, None),
    ]


def test_routing_by_prefix(spark):
    df = spark.createDataFrame(
        [("Daily a",), ("Weekly b",), ("daily c",), (None,), ("Monthly",), ("Daily hospital occupancy (estimated)",)],
        "indicator string",
    )
    branches = split_by_prefix(df, "indicator", {"daily": "Daily", "weekly": "Weekly"})
    assert {r[0] for r in branches["daily"].collect()} == {"Daily a", "Daily hospital occupancy (estimated)"}
    assert [r[0] for r in branches["weekly"].collect()] == ["Weekly b"]
    routed = route_by_prefix(df, "indicator", {"daily": "Daily", "weekly": "Weekly"}, "branch")
    assert routed.count() == 3


def test_pivot_sums_duplicates_and_keeps_nulls(spark):
    df = spark.createDataFrame(
        [("k1", "a", 1), ("k1", "a", 2), ("k1", "b", None), ("k2", "z", 5), (None, "a", 4)],
        "k string, label string, v int",
    )
    out = {r.k: (r.a, r.b) for r in pivot_sum(df, ["k"], "label", "v", {"a": "a", "b": "b"}).collect()}
    assert out == {"k1": (3, None), "k2": (None, None), None: (4, None)}
    found = pivot_discover_labels(df, ["k"], "label", "v")
    assert set(found.columns) == {"k", "a", "b", "z"}


def test_rows_of_a_large_frame_are_compared_in_partitions_that_follow_its_size(spark, monkeypatch):
    monkeypatch.setattr(parts, "SMALL_FRAME", 100)
    monkeypatch.setattr(parts, "ROWS_PER_PARTITION", 20)
    df = spark.range(400).selectExpr("if(id % 100 = 0, NULL, id % 100) AS k", "id % 2 AS odd")
    copies = duplicate_rows(df)
    assert copies.rdd.getNumPartitions() == 20
    assert {r["k"]: r["copies"] for r in copies.collect()} == {k or None: 4 for k in range(100)}


def test_a_large_frame_is_pivoted_in_partitions_that_follow_its_size(spark, monkeypatch):
    monkeypatch.setattr(parts, "SMALL_FRAME", 100)
    monkeypatch.setattr(parts, "ROWS_PER_PARTITION", 20)
    df = spark.range(400).selectExpr(
        "if(id % 100 = 0, NULL, id % 100) AS k", "if(id % 2 = 0, 'a', NULL) AS label", "id * 1.0D AS v"
    )
    found = pivot_discover_labels(df, ["k"], "label", "v")
    assert found.columns == ["k", "null", "a"] and found.rdd.getNumPartitions() == 20
    sums = {k: 4.0 * k + 600 for k in range(100)}
    expected = {k or None: (v, None) if k % 2 else (None, v) for k, v in sums.items()}
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == expected


def test_a_dimension_is_broadcast_only_below_the_size_limit(spark, scratch_dir):
    fact = spark.range(100_000).selectExpr("cast(id % 10 as string) AS country")
    spark.range(10).selectExpr("cast(id as string) AS country", "id AS code").write.parquet(
        f"{scratch_dir}/lookup"
    )
    lookup = spark.read.parquet(f"{scratch_dir}/lookup")
    small = plan_text(join_lookup_by_name(fact, lookup, ["code"]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        large = plan_text(join_lookup_by_name(fact, lookup, ["code"]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in small and "BroadcastHashJoin" not in large


def test_crosstab_cell_and_key_parsing(spark):
    df = spark.createDataFrame(
        [("PC_Y0_14,AD", "12.5 "), ("PC_Y80_MAX,EU28", "3.1 e"), ("PC_Y15_24", ": "), ("PC_Y25_49,AB,X", "")],
        "key string, cell string",
    )
    out = df.select(
        age_band("key"), area_part("key"), area_after_first_comma("key"), parse_flagged_share("cell")
    ).collect()
    assert [tuple(map(str, r)) for r in out] == [
        ("Y0_14", "AD", "AD", "12.50"),
        ("Y80_MAX", "EU28", "EU28", "3.10"),
        ("Y15_24", "None", "None", "None"),
        ("Y25_49", "AB", "AB,X", "None"),
    ]


def test_group_bounds_keep_a_hot_key_spread_over_tasks(spark):
    # A third of the rows carry one key; made up for the test.
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string")))
        .alias("country"),
        F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 900).cast("int")).alias("date"),
    ).repartition(8)
    out = partition_bounds(df, "country", "date").where("country = 'hot'")
    spread = out.select(F.spark_partition_id().alias("p")).distinct().count()
    assert spread == 8
    bounds = out.select("first_date", "last_date").distinct().collect()
    last_offset = max(i % 900 for i in range(0, 30_000, 3))
    assert [tuple(b) for b in bounds] == [(D(2020, 1, 1), D(2020, 1, 1) + dt.timedelta(days=last_offset))]
