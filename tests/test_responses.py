"""Classification and unnesting of raw precipitation responses."""

from __future__ import annotations

import datetime as dt

from routeweather.operators import weather
from routeweather.sources.responses import audit_fields, classify_responses
from tests.fixtures import GOLDEN_BODY, responses_frame

D = dt.date

# Made-up bodies of every kind the service returns.
BODIES = [
    GOLDEN_BODY,
    '{"error": "Unknown sids: HX1"}',
    '{"data": [{"meta": {"uid": 7',
    "<html><body>503 Service Unavailable</body></html>",
    None,
    "[1, 2, 3]",
    '{"data": "not an array"}',
    '{"data": []}',
]


def test_classify(spark):
    got = {r.response_id: (r.status, r.n_stations, r.message) for r in classify_responses(responses_frame(spark, BODIES)).collect()}
    assert got == {
        1: ("ok", 5, None),
        2: ("error", None, "Unknown sids: HX1"),
        3: ("invalid", None, None),
        4: ("invalid", None, None),
        5: ("missing", None, None),
        6: ("invalid", None, None),
        7: ("error", None, None),
        8: ("ok", 0, None),
    }


def test_bad_bodies_give_no_observations(spark):
    obs = weather.station_observations(responses_frame(spark, BODIES[1:]))
    assert obs.count() == 0


def test_escapes_and_raw_utf8_decode_alike(spark):
    escaped = '{"data": [{"meta": {"uid": 1, "name": "M\\u00fchl", "sids": ["AAA 3"]}, "data": [["0.1"]]}]}'
    raw = '{"data": [{"meta": {"sids": ["AAA 3"], "name": "Mühl", "uid": 1}, "data": [["0.1"]]}]}'
    rows = weather.response_stations(responses_frame(spark, [escaped, raw])).collect()
    assert {r.name for r in rows} == {"Mühl"}


def test_latest_fetch_wins(spark):
    first = '{"data": [{"meta": {"uid": 1, "sids": ["AAA 3"]}, "data": [["M"], ["0.5"]]}]}'
    later = '{"data": [{"meta": {"uid": 1, "sids": ["AAA 3"]}, "data": [["0.2"]]}]}'
    frame = responses_frame(
        spark,
        [
            (first, {"response_id": 10, "fetched_at": dt.datetime(2017, 1, 1)}),
            (later, {"response_id": 5, "fetched_at": dt.datetime(2017, 2, 1)}),
        ],
    )
    got = {r.date: (r.pcpn_raw, r.response_id) for r in weather.station_observations(frame).collect()}
    assert got == {D(2016, 12, 31): ("0.2", 5), D(2017, 1, 1): ("0.5", 10)}


def test_measure_parsing(spark):
    body = '{"data": [{"meta": {"uid": 1, "sids": ["AAA 3"]}, "data": [["0.35"], ["T"], ["M"], ["S"], ["1.20A"], [], ["2"]]}]}'
    rows = sorted(weather.station_observations(responses_frame(spark, [body])).collect(), key=lambda r: r.date)
    assert [r.pcpn for r in rows] == [0.35, None, None, None, None, None, 2.0]


def test_series_days_keep_empty_station(spark):
    rows = weather.station_series_days(responses_frame(spark, [GOLDEN_BODY])).collect()
    delta = [r for r in rows if r.uid == 5]
    assert len(rows) == 13 and len(delta) == 1 and delta[0].i is None and delta[0].value is None


def test_faa_rules(spark):
    stations = spark.createDataFrame(
        [(1, ["HX1 32", "HXZ 3"]), (2, ["G7 32"]), (3, None), (4, ["1001 1", "AAA 3", "BBB 3"]), (5, ["a_b  3x"])],
        "uid bigint, sids array<string>",
    )
    exact = {r.uid: (r.faa, r.n_codes) for r in weather.station_faa_codes(stations).collect()}
    assert exact == {1: ("HXZ", 1), 2: (None, 0), 3: (None, 0), 4: ("AAA", 2), 5: (None, 0)}
    loose = {r.uid: (r.faa_loose, r.faa_exact, r.differs) for r in weather.station_faa_codes_loose(stations).collect()}
    assert loose == {
        1: ("HX1", "HXZ", True),
        2: ("G7", None, True),
        3: ("", None, False),
        4: ("AAA", "AAA", False),
        5: ("a_b", None, True),
    }


def test_response_coverage(spark):
    ok = '{"data": [{"meta": {"uid": 1, "sids": ["AAA 3", "CCC 32"]}, "data": []}]}'
    frame = responses_frame(
        spark,
        [
            ('{"error": "busy"}', {"response_id": 1, "request_sids": "AAA,BBB,CCC"}),
            (ok, {"response_id": 2, "request_sids": "AAA,BBB,CCC"}),
            (None, {"response_id": 3, "request_sids": "DDD"}),
        ],
    )
    got = {r.request_sids: (r.fetches, r.ok_fetches, r.last_ok, r.codes_missing) for r in weather.response_coverage(frame).collect()}
    assert got == {"AAA,BBB,CCC": (2, 1, 2, "BBB,CCC"), "DDD": (1, 0, None, None)}


def test_every_reader_of_bodies_agrees_on_usable_ones(spark):
    # Made-up bodies: text after the object, and elements that are no objects around a good station.
    station = '{"meta": {"uid": 1, "sids": ["AAA 3"]}, "data": [["0.1"], ["0.2"]]}'
    trailing = responses_frame(spark, [f'{{"data": [{station}]}} trailing', f'{{"data": [{station}]}}{{}}'])
    for read in (weather.station_observations, weather.response_stations, weather.station_series_days, weather.flatten_bodies):
        assert read(trailing).count() == 0
    assert [(r.ok_fetches, r.codes_missing) for r in weather.response_coverage(trailing).collect()] == [(0, None)]

    mixed = responses_frame(spark, [(f'{{"data": [5, {station}, null, "x"]}} \n', {"request_sids": "AAA,BBB"})])
    assert [(r.date, r.pcpn) for r in weather.station_observations(mixed).orderBy("date").collect()] == [
        (D(2016, 12, 31), 0.1), (D(2017, 1, 1), 0.2)
    ]
    rows = weather.response_stations(mixed).orderBy("position").collect()
    assert [(r.position, r.uid, r.sids_text, r.n_days) for r in rows] == [
        (0, None, "", 0), (1, 1, "AAA 3", 2), (2, None, "", 0), (3, None, "", 0)
    ]
    days = weather.station_series_days(mixed).orderBy("station_pos", "i").collect()
    assert [(r.station_pos, r.i, r.value) for r in days] == [
        (0, None, None), (1, 0, "0.1"), (1, 1, "0.2"), (2, None, None), (3, None, None)
    ]
    assert [(r.ok_fetches, r.codes_missing) for r in weather.response_coverage(mixed).collect()] == [(1, "BBB")]


def test_field_audit_counts_every_value(spark):
    # Made-up bodies with undeclared, retyped and deeply nested values; the invalid one doesn't count.
    bodies = [
        '{"data": [{"meta": {"uid": 1, "ll": [1, 2.5], "Uid": "x"}, "data": [["0.1"], []]}, 5, null]}',
        '{"data": [{"meta": {"uid": "\\u0031", "new": {"a": [[true]], "b": {}}}}], "error": null}',
        '{"data": [{"meta": {"uid": 2}}]} trailing',
        "{}",
        None,
    ]
    got = {(r.path, r.type): (r.n_values, r.n_bodies, r.declared) for r in audit_fields(responses_frame(spark, bodies)).collect()}
    assert got == {
        ("data", "array"): (2, 2, True),
        ("data[]", "object"): (2, 2, True), ("data[]", "number"): (1, 1, True), ("data[]", "null"): (1, 1, True),
        ("data[].meta", "object"): (2, 2, True),
        ("data[].meta.uid", "number"): (1, 1, True), ("data[].meta.uid", "string"): (1, 1, True),
        ("data[].meta.Uid", "string"): (1, 1, False),
        ("data[].meta.ll", "array"): (1, 1, True), ("data[].meta.ll[]", "number"): (2, 1, True),
        ("data[].data", "array"): (1, 1, True), ("data[].data[]", "array"): (2, 1, True),
        ("data[].data[][]", "string"): (1, 1, True),
        ("data[].meta.new", "object"): (1, 1, False), ("data[].meta.new.a", "array"): (1, 1, False),
        ("data[].meta.new.a[]", "array"): (1, 1, False), ("data[].meta.new.a[][]", "boolean"): (1, 1, False),
        ("data[].meta.new.b", "object"): (1, 1, False), ("error", "null"): (1, 1, False),
    }


def test_scan_json_documents(spark, scratch):
    import os

    from pyspark.sql import functions as F

    from routeweather.sources.json import scan_json

    folder = os.path.join(scratch, "json_docs")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write(GOLDEN_BODY.replace("}, {", "},\n  {"))
    docs = scan_json(spark, folder)
    assert docs.select(F.size("data")).first()[0] == 5
    assert docs.select(F.col("data")[1]["meta"]["name"]).first()[0] == 'Alpha, "Annex"'


def test_flattened_bodies_keep_positions(spark):
    # Made-up bodies: a station without some values, elements that are no objects, no stations.
    bodies = [
        '{"data": [{"data": [["0.1"], ["M"]], "meta": {"sids": ["AAA 3"], "uid": 7, "name": "Caf\\u00e9", "ll": [-75, 42.5]}}, 5, null, {"meta": null}]}',
        '{"data": []}',
        '{"error": "no data"}',
        '{"data": [',
    ]
    rows = {r.response_id: r for r in weather.flatten_bodies(responses_frame(spark, bodies)).collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1].name == ["Caf\u00e9", None, None, None]
    assert rows[1].uid == [7, None, None, None]
    assert rows[1].elev == [None] * 4
    assert rows[1].ll == [[-75.0, 42.5], None, None, None]
    assert rows[1].data == [[["0.1"], ["M"]], None, None, None]
    assert rows[2].name == [] and rows[2].data == []


def test_missing_days_take_the_nearest_measurement(spark):
    # Made-up stations on the equator; 3 and 4 are equally far from 2, 5 has no place.
    day, next_day = D(2017, 1, 1), D(2017, 1, 2)
    rows = [
        (2, "BBB", 10.0, 0.0, day, "M", None),
        (3, "CCC", 11.0, 0.0, day, "0.30", 0.3),
        (4, "DDD", 9.0, 0.0, day, "0.40", 0.4),
        (5, "EEE", None, None, day, None, None),
        (6, "FFF", 10.1, 0.0, day, "T", None),
        (2, "BBB", 10.0, 0.0, next_day, "0.20", 0.2),
    ]
    observed = spark.createDataFrame(
        rows, "uid long, faa string, long double, lat double, date date, pcpn_raw string, pcpn double"
    )
    got = {(r.uid, r.date): r for r in weather.fill_missing_precip(observed, day, D(2017, 1, 3)).collect()}
    assert len(got) == 15
    assert (got[2, day].pcpn, got[2, day].donor) == (0.3, 3)
    assert abs(got[2, day].distance_km - 111.19) < 0.01
    for kept in [(3, day), (5, day), (6, day), (2, next_day), (2, D(2017, 1, 3))]:
        assert got[kept].donor is None and got[kept].distance_km is None
    assert (got[3, day].pcpn, got[5, day].pcpn, got[6, day].pcpn) == (0.3, None, None)
    assert got[4, next_day].donor == 2 and got[2, D(2017, 1, 3)].pcpn is None
