"""Streams and partition rewrites when rows land out of order or disappear.

All flights here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from routeweather import schemas
from routeweather.streaming import flights as streams
from routeweather.streaming.months import missed_rows, read_emitted
from tests.fixtures import flights_frame

D = dt.date


def _landed(spark, day, landed, number=1):
    row = (day, "XA", number, "AAA", "BBB", 800, 940, 10.0, 0.0, None, 0.0, 100.0, 110.0, None)
    return flights_frame(spark, [row]).withColumn("loaded_at", F.lit(landed).cast("timestamp"))


def test_distinct_rows_stay_whatever_their_order(spark, scratch):
    landing, out, state = (f"{scratch}/order_{name}" for name in ("landing", "out", "state"))
    new, old = _landed(spark, D(2017, 1, 1), "2017-03-01"), _landed(spark, D(2017, 1, 1), "2017-01-05")
    for rows in (new, old, new, old):
        rows.write.mode("append").parquet(landing)
        streams.dedup_to_table(spark, landing, out, state)
    got = spark.read.parquet(out).select(*schemas.FLIGHT_COLUMNS)
    assert sorted(r.loaded_at.month for r in got.collect()) == [1, 3]


def test_month_is_emitted_once_and_missed_rows_are_reported(spark, scratch):
    landing, root = f"{scratch}/months_landing", f"{scratch}/months"
    _landed(spark, D(2017, 1, 1), "2017-02-01").write.parquet(landing)
    streams.route_days_to_table(spark, landing, root, dt.datetime(2017, 2, 2))
    _landed(spark, D(2017, 1, 1), "2017-01-02", 2).write.mode("append").parquet(landing)
    _landed(spark, D(2017, 1, 1), "2017-06-01", 3).write.mode("append").parquet(landing)
    streams.route_days_to_table(spark, landing, root, dt.datetime(2017, 4, 1))
    assert [r.qty_flights for r in read_emitted(spark, root).collect()] == [2]
    assert missed_rows(spark, root).count() == 0
    _landed(spark, D(2017, 1, 1), "2017-01-03", 4).write.mode("append").parquet(landing)
    streams.route_days_to_table(spark, landing, root)
    assert [r.qty_flights for r in read_emitted(spark, root).collect()] == [2]
    assert [r.rows for r in missed_rows(spark, root).collect()] == [1]
