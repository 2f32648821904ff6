"""Small invented inputs shaped like the landed tables.

All rows here are made up for the tests: ten flights over three days and
one precipitation response for five stations, chosen so that each rule of
the jobs (thresholds, repeats, missing keys, shared airport codes,
non-numeric measurements, loose identifiers, empty series) is hit once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from routeweather import schemas

D = dt.date

# fl_date, carrier, fl_num, origin, dest, crs_dep, crs_arr, arr_delay, cancelled,
# cancellation_code, diverted, crs_elapsed, actual_elapsed, weather_delay
GOLDEN_FLIGHTS = [
    (D(2017, 1, 1), "XA", 1, "AAA", "BBB", 800, 940, 31.0, 0.0, None, 0.0, 100.0, 116.0, 10.0),
    (D(2017, 1, 1), "XA", 1, "AAA", "BBB", 800, 940, 31.0, 0.0, None, 0.0, 100.0, 116.0, 10.0),
    (D(2017, 1, 1), "XA", 2, "AAA", "BBB", 900, 1040, 30.0, 0.0, None, 0.0, 100.0, 115.0, None),
    (D(2017, 1, 1), "XB", 3, "AAA", "BBB", 1000, 1140, None, 1.0, "B", 0.0, 100.0, None, None),
    (D(2017, 1, 1), "XB", None, "AAA", "BBB", 1100, 1240, -5.0, 0.0, None, 0.0, 100.0, 90.0, None),
    (D(2016, 12, 31), "XA", 4, "BBB", "AAA", 700, 700, 0.0, 0.0, None, 0.0, 0.0, 50.0, None),
    (D(2017, 1, 2), "XA", 5, "AAA", "CCC", 600, 740, None, 0.0, None, 1.0, 100.0, None, None),
    (D(2017, 1, 2), "XA", 6, "CCC", "AAA", 600, 740, None, 1.0, "A", 0.0, 100.0, None, None),
    (D(2017, 1, 2), "XA", 7, None, "AAA", 600, 740, 5.0, 0.0, None, 0.0, 100.0, 100.0, None),
    (D(2017, 1, 3), "XA", 1, "AAA", "BBB", 800, 940, 5.0, 0.0, None, 0.0, 100.0, 100.0, None),
]
GOLDEN_START, GOLDEN_END = "2016-12-31", "2017-01-02"

GOLDEN_BODY = (
    '{"data": ['
    '{"meta": {"uid": 1, "name": "Alpha", "state": "NY", "ll": [-75.5, 42.25], "elev": 1600.0, '
    '"sids": ["1001 1", "AAA 3"]}, "data": [["0.10"], ["0.25"], ["M"]]},'
    '{"meta": {"uid": 2, "name": "Alpha, \\"Annex\\"", "state": "NY", "ll": [-75.25, 42.5], '
    '"sids": ["AAA 3"]}, "data": [["0.05"], ["T"], ["M"]]},'
    '{"meta": {"uid": 3, "name": "Beta", "state": "LA", "ll": [-90.25, 30.0], "elev": 4.0, '
    '"sids": ["BBB 3", "X9 32"]}, "data": [["0.00"], ["1.50"], ["0.20"]]},'
    '{"meta": {"uid": 4, "name": "Gamma", "state": "MN", "ll": [-93.5, 48.5], "elev": 1180.0, '
    '"sids": ["G7 32"]}, "data": [["9.00"], ["9.00"], ["9.00"]]},'
    '{"meta": {"uid": 5, "name": "Delta", "state": "TX", "ll": [], "elev": 500.0, '
    '"sids": ["DDD 3"]}, "data": []}'
    "]}"
)


def flights_frame(spark: SparkSession, rows=GOLDEN_FLIGHTS) -> DataFrame:
    """Rows in the landed flight schema; unused columns are NULL."""
    names = [
        "fl_date", "op_carrier", "op_carrier_fl_num", "origin", "dest", "crs_dep_time",
        "crs_arr_time", "arr_delay", "cancelled", "cancellation_code", "diverted",
        "crs_elapsed_time", "actual_elapsed_time", "weather_delay",
    ]
    full = []
    for r in rows:
        given = dict(zip(names, r))
        given.setdefault("loaded_at", dt.datetime(2017, 2, 1, 12, 0, 0))
        given.setdefault("source_file", "ontime_201701_p000.csv")
        full.append(tuple(given.get(c) for c in schemas.FLIGHT_COLUMNS))
    return spark.createDataFrame(full, schemas.FLIGHT_RECORDS)


def responses_frame(spark: SparkSession, bodies, sdate=D(2016, 12, 31)) -> DataFrame:
    """Responses (response_id, body[, sdate, fetched_at, http_status, request_sids])."""
    rows = []
    for i, item in enumerate(bodies, start=1):
        if isinstance(item, tuple):
            body, extra = item[0], item[1]
        else:
            body, extra = item, {}
        rows.append(
            (
                extra.get("response_id", i),
                extra.get("request_sids", "AAA,BBB,CCC,DDD"),
                extra.get("sdate", sdate),
                extra.get("edate", sdate + dt.timedelta(days=2)),
                extra.get("fetched_at", dt.datetime(2017, 1, 5, 0, 0, i)),
                extra.get("http_status", 200),
                body,
            )
        )
    return spark.createDataFrame(rows, schemas.WEATHER_RESPONSES)
