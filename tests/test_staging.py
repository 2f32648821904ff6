"""Staging of any period from landed CSV files and fetched responses."""

from __future__ import annotations

import datetime as dt

from routeweather import schemas
from routeweather.plans import tables
from routeweather.plans.storage import  staging_catch_up

D = dt.date


def test_catch_up_runs_continue_and_append(spark, sf001):
    rows = staging_catch_up(spark, sf001).collect()
    assert [(r.run, r.sdate, r.edate) for r in rows if r["table"] == "dates"] == [
        (1, D(2016, 7, 1), D(2016, 12, 31)), (2, D(2017, 1, 1), D(2017, 3, 31)), (3, D(2017, 4, 1), D(2017, 6, 30)),
    ]
    for table in schemas.STAR_TABLES:
        built = 0
        for r in (r for r in rows if r["table"] == table):
            built += r.rows
            assert r.rows_staged == built
    last = {r["table"]: r.rows_staged for r in rows if r.run == 3}
    assert last["dates"] == tables.dates_dimension(spark, sf001).count()
    assert last["final_dataset"] == tables.route_weather_fact(spark, sf001).count()
