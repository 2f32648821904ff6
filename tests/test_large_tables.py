"""Tasks hold no more rows of a large table than of a small one, and repeats are told by whole rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from routeweather.operators import cleaning, star
from routeweather.plans.study import Study
from routeweather.streaming import flights as streams
from tests.compare import spark_rows
from tests.fixtures import flights_frame

# Made up for the test.
ROW = (dt.date(2017, 1, 1), "XA", 1, "AAA", "BBB", 800, 940, 5.0, 0.0, None, 0.0, 100.0, 100.0, None)


@pytest.mark.parametrize(
    "group",
    [cleaning.dedup_rows, star.flights_dimension],
)
def test_more_rows_get_more_tasks(spark, monkeypatch, group):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 10)
    rows = flights_frame(spark, [ROW]).crossJoin(spark.range(1000)).drop("id")
    plan = group(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression .*\], 100\b", plan)


def test_rows_that_differ_in_an_unread_column_stay(spark):
    rows = flights_frame(spark, [ROW, ROW, ROW])
    # The same text in two neighbouring columns of which the other is NULL.
    rows = rows.unionByName(rows.withColumns({"taxi_out": F.lit(3.0)})).unionByName(rows.withColumns({"taxi_in": F.lit(3.0)}))
    kept = cleaning.dedup_rows(rows, cleaning.FLIGHT_KEYS, ["cancelled"])
    assert kept.columns == [*cleaning.FLIGHT_KEYS, "cancelled"]
    assert kept.count() == rows.distinct().count() == 3


def test_only_read_columns_are_shuffled(spark, sf0001):
    study = Study(spark, sf0001)
    narrow = study.flights("cancelled")
    assert spark_rows(narrow) == spark_rows(study.clean.select(*narrow.columns))
    plan = narrow._jdf.queryExecution().optimizedPlan().toString()
    assert "late_aircraft_delay" not in plan.split("Project")[0]


def test_months_store_only_what_they_need(spark, scratch):
    landing, root = f"{scratch}/narrow_landing", f"{scratch}/narrow_months"
    flights_frame(spark, [ROW, ROW]).write.parquet(landing)
    streams.route_days_to_table(spark, landing, root)
    stored = spark.read.parquet(f"{root}/rows")
    assert "late_aircraft_delay" not in stored.columns and "arr_delay" in stored.columns


def test_stored_flights_are_already_summed_up(spark, sf0001):
    fresh, stored = Study(spark, sf0001), Study(spark, sf0001)
    stored.store_inputs()
    assert "Exchange" not in stored.route_days._jdf.queryExecution().executedPlan().toString()
    for name, table in stored.star_tables().items():
        assert spark_rows(table) == spark_rows(fresh.star_tables()[name])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_route_days_are_not_sorted_to_meet_the_weather(spark, sf0001, how):
    study = Study(spark, sf0001)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with more airports than fit a broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = star.route_weather_fact(study.route_days, study.precip, how=how)
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan
