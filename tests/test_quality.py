"""Validation rules and table checks."""

from __future__ import annotations

import datetime as dt
from routeweather.plans.storage import validate_tables
from routeweather import schemas

D = dt.date


def test_staged_table_checks(spark):
    flights = spark.createDataFrame(
        [("XA", 1, "AAA", "BBB", 1, 2, 0, D(2017, 1, 1), D(2017, 1, 1))] * 2
        + [("XAB", 2, "AAA ", "BBBB", 1, 2, 0, D(2017, 1, 1), D(2017, 1, 1))],
        schemas.FLIGHTS_TABLE,
    )
    empty = {n: spark.createDataFrame([], s) for n, s in schemas.STAR_TABLES.items() if n != "flights"}
    got = {(r.table, r.check): (r.violations, r.ok) for r in validate_tables({"flights": flights, **empty}).collect()}
    assert got[("flights", "key_unique")] == (2, False)
    assert got[("flights", "length")] == (1, False)
    assert got[("flights", "not_empty")] == (0, True)
    assert got[("dates", "not_empty")] == (1, False)
    assert ("airports", "key_unique") not in got and ("dates", "length") not in got
