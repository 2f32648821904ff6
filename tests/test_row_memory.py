"""Whole flight rows are compared in bounded portions, and stored or shuffled no more often than needed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from routeweather.operators import cleaning, models
from routeweather.plans.study import Study
from tests.fixtures import flights_frame

# Made up for the test.
ROW = (dt.date(2017, 1, 1), "XA", 1, "AAA", "BBB", 800, 940, 5.0, 0.0, None, 0.0, 100.0, 100.0, None)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("find", [cleaning.dedup_rows])
def test_rows_are_dealt_out_before_they_are_compared(spark, find):
    plan = _plan(find(flights_frame(spark, [ROW, ROW])))
    assert plan.rindex("Aggregate") < plan.rindex("Exchange")


def test_route_days_need_no_second_shuffle(spark, sf0001):
    assert _plan(Study(spark, sf0001).route_days).count("Exchange") == 1


def test_clean_flights_are_not_kept(spark, sf0001):
    assert not Study(spark, sf0001).clean.is_cached


def test_airport_profiles_are_computed_once(spark, sf0001):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(code):
        seen.add(1)
        return code

    fact = Study(spark, sf0001).fact().limit(50).withColumn("origin", counted("origin"))
    models.cluster_airports(fact).collect()
    assert seen.value <= 100
