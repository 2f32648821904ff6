"""Publishing staged tables into typed tables."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest

from routeweather import schemas
from routeweather.plans.storage import stage_tables
from routeweather.sinks import warehouse

D = dt.date


def _tables(spark, carrier="XA"):
    return {
        "flights": spark.createDataFrame([(carrier, 1, "AAA ", "BBB", 800, 940, 6, D(2017, 1, 1), D(2017, 1, 8))], schemas.FLIGHTS_TABLE),
        "dates": spark.createDataFrame([(D(2017, 1, 1), 2017, 1, 1, 52, 6)], schemas.DATES_TABLE),
        "airports": spark.createDataFrame([('Alpha, "Annex"', "AAA", "NY", -75.25, 42.5, None)], schemas.AIRPORTS_TABLE),
        "final_dataset": spark.createDataFrame([], schemas.FACT_TABLE),
    }


def _stage(spark, tables):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = {r.table: r.written for r in stage_tables(spark, tables, root).collect()}
    return root, [t for t, w in report.items() if not w]


def _namespace(spark):
    name = f"test_{uuid.uuid4().hex[:8]}"
    warehouse.create_namespace(spark, name, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return name


def test_append_twice_doubles_and_types_hold(spark):
    root, skipped = _stage(spark, _tables(spark))
    assert skipped == ["final_dataset"]
    ns = _namespace(spark)
    warehouse.publish(spark, root, ns, skipped=skipped)
    report = {r.table: (r.rows_loaded, r.rows_total) for r in warehouse.publish(spark, root, ns, skipped=skipped).collect()}
    assert report == {"flights": (1, 2), "dates": (1, 2), "airports": (1, 2), "final_dataset": (0, 0)}
    flights = spark.table(f"{ns}.flights")
    assert flights.first().origin == "AAA"
    airports = spark.table(f"{ns}.airports")
    assert dict(airports.dtypes)["long"] == "float" and airports.first().name == 'Alpha, "Annex"'


def test_overwrite_keeps_one_copy(spark):
    root, skipped = _stage(spark, _tables(spark))
    ns = _namespace(spark)
    for _ in range(3):
        report = {r.table: (r.rows_loaded, r.rows_total) for r in warehouse.publish(spark, root, ns, mode="overwrite", skipped=skipped).collect()}
    assert report["flights"] == (1, 1) and report["dates"] == (1, 1)


def test_too_long_code_fails_before_any_load(spark):
    root, skipped = _stage(spark, _tables(spark, carrier="XAB"))
    ns = _namespace(spark)
    with pytest.raises(ValueError):
        warehouse.publish(spark, root, ns, skipped=skipped)
    assert spark.table(f"{ns}.dates").count() == 0
