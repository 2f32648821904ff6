"""Physical plans and session-independence of the core jobs."""

from __future__ import annotations

import pytest

from routeweather.plans import analysis, tables, weather
from routeweather.plans.study import Study
from tests.compare import spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_is_jvm_side_and_pushes_filters(spark, sf0001):
    fact = tables.route_weather_fact(spark, sf0001)
    fact.count()
    plan = _plan(fact)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    text = _plan(Study(spark, sf0001).in_range)
    assert "PushedFilters: [IsNotNull(fl_date), GreaterThanOrEqual(fl_date,2016-07-01), LessThanOrEqual(fl_date,2017-06-30)" in text


def test_set_valued_jobs_read_only_their_columns(spark, sf0001):
    plan = _plan(tables.airport_codes(spark, sf0001))
    assert "ReadSchema: struct<fl_date:date,origin:string,dest:string>" in plan


@pytest.mark.parametrize("job", [analysis.precip_delay_regression, analysis.precip_delay_correlation])
def test_lines_need_the_fact_only_once(spark, sf0001, job):
    # One join for the precipitation at either end.
    assert job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 2


@pytest.mark.parametrize("job", [tables.route_weather_fact, weather.station_observations])
def test_ansi_on_and_off_agree(spark, sf0001, job):
    key = "spark.sql.ansi.enabled"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "true")
        on = spark_rows(job(spark, sf0001))
        spark.conf.set(key, "false")
        off = spark_rows(job(spark, sf0001))
    finally:
        spark.conf.set(key, before)
    assert on == off
