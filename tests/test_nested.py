"""Generic operators for nested documents and undated series."""

from __future__ import annotations

import datetime as dt

import pytest

from routeweather.operators import nested
from routeweather.sinks import warehouse

D = dt.date


def test_flatten_structs_names_and_collisions(spark):
    df = spark.createDataFrame(
        [(1, (("a", [1.0, 2.0]), 3), [(1, 2)])],
        "id int, s struct<inner: struct<name: string, ll: array<double>>, n: int>, arr array<struct<x: int, y: int>>",
    )
    flat = nested.flatten_structs(df)
    assert flat.columns == ["id", "name", "ll", "n", "x", "y"]
    assert [tuple(r) for r in flat.collect()] == [(1, "a", [1.0, 2.0], 3, [1], [2])]
    assert nested.flatten_structs(df, naming="path").columns == ["id", "s_inner_name", "s_inner_ll", "s_n", "arr_x", "arr_y"]
    clash = spark.createDataFrame([(1, (2,))], "n int, s struct<n: int>")
    with pytest.raises(ValueError):
        nested.flatten_structs(clash)


def test_dated_series_and_row_numbers(spark):
    df = spark.createDataFrame(
        [(1, D(2017, 1, 1), [["0.1"], ["0.2"]]), (2, D(2017, 1, 1), []), (3, D(2017, 1, 5), None)],
        "uid int, sdate date, series array<array<string>>",
    )
    rows = nested.series_row_number(nested.date_series(df, "series", "sdate")).collect()
    got = sorted((r.uid, r.date, r.row_id, r.measure) for r in rows)
    assert got == [
        (1, D(2017, 1, 1), 1, ["0.1"]),
        (1, D(2017, 1, 2), 2, ["0.2"]),
        (2, D(2017, 1, 1), 1, None),
        (3, D(2017, 1, 5), 1, None),
    ]
    assert nested.explode_stations(df, "series").count() == 2


def test_create_and_drop_tables(spark, scratch):
    warehouse.create_namespace(spark, "test_drop_ns", f"{scratch}/drop_ns")
    warehouse.create_tables(spark, "test_drop_ns")
    assert {t.name for t in spark.catalog.listTables("test_drop_ns")} >= {"flights", "dates", "airports", "final_dataset"}
    warehouse.drop_tables(spark, "test_drop_ns")
    assert not spark.catalog.listTables("test_drop_ns")
