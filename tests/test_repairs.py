"""Odd inputs that jobs must survive: padded codes, mixed bodies, bare stations, long chains. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from routeweather.operators import approx, graph, models, weather
from routeweather.sources import fetch, responses


def test_padded_code_in_url_is_fetched(tmp_path):
    landed = tmp_path / "HX1 ,HX2"
    landed.write_text("{}")
    fetcher = fetch.http_fetcher(retries=1, backoff=0)
    assert fetcher(f"file://{landed}") == (200, "{}")
    assert fetcher("http://[bad") == (None, None)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_status_follows_the_json(spark, ansi):
    cases = {
        '{"data": []}': ("ok", 0),
        ' {"data": [1, 2]}\n': ("ok", 2),
        '{"data": []} trailing': ("invalid", None),
        '{"data": []} {}': ("invalid", None),
        '{"data": {}}': ("error", None),
        '{"error": "busy"}': ("error", None),
        '{"data": [': ("invalid", None),
        "<html></html>": ("invalid", None),
        "[1]": ("invalid", None),
        "": ("invalid", None),
        None: ("missing", None),
    }
    rows = [(i, 200, body) for i, body in enumerate(cases)]
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        table = spark.createDataFrame(rows, "response_id long, http_status int, body string")
        found = {r["response_id"]: (r["status"], r["n_stations"]) for r in responses.classify_responses(table).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert [found[i] for i in range(len(rows))] == list(cases.values())


def test_station_without_identifiers_hides_no_codes(spark):
    day = dt.date(2017, 1, 1)
    body = '{"data": [{"meta": {"uid": 1}, "data": []}, {"meta": {"uid": 2, "sids": ["HX1 3"]}, "data": []}]}'
    table = spark.createDataFrame(
        [(1, "HX1,HX2", day, day, dt.datetime(2017, 1, 9), 200, body)],
        "response_id long, request_sids string, sdate date, edate date, fetched_at timestamp, http_status int, body string",
    )
    assert weather.response_coverage(table).first()["codes_missing"] == "HX2"


def test_long_chain_is_one_component(spark):
    chain = [f"A{i:02d}" for i in range(12)]
    clean = spark.createDataFrame(list(zip(chain, chain[1:], strict=False)), "origin string, dest string")
    assert {r["component"] for r in graph.connected_components(clean).collect()} == {"A00"}


def test_unconverged_ranks_are_an_error(spark):
    clean = spark.createDataFrame([("A", "B"), ("B", "C"), ("C", "B")], "origin string, dest string")
    with pytest.raises(RuntimeError, match="rounds"):
        graph.hub_rank(clean, max_rounds=5)


def test_small_distinct_counts_are_exact(spark):
    rows = spark.range(30_000).select(
        F.concat(F.lit("A"), (F.col("id") / 15).cast("int").cast("string")).alias("origin"),
        F.lit(dt.date(2017, 1, 1)).alias("fl_date"),
        F.lit("X").alias("op_carrier"),
        F.col("id").cast("int").alias("op_carrier_fl_num"),
    )
    found = approx.approx_airport_distinct_flights(rows)
    assert found.where(F.abs(F.col("est_flights") - 15) > 0.5).count() == 0


def test_airport_without_counted_flights_has_a_profile(spark):
    fact = spark.createDataFrame(
        [(dt.date(2017, 1, 1), "A", 0.1, 5.0, 0, 0.0)],
        "fl_date date, origin string, pcpn_dep double, sum_delays_arrival double, qty_flights long, sum_cancelled double",
    )
    assert models.airport_profiles(fact)[0].first()["cancel_rate"] == 0.0
