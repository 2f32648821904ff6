"""Window jobs against brute-force computations on invented rows."""

from __future__ import annotations

import datetime as dt

D = dt.date


def test_station_day_gaps(spark):
    from routeweather.operators import weather

    obs = spark.createDataFrame(
        [
            (1, "AAA", D(2017, 1, 1), 0.1), (1, "AAA", D(2017, 1, 2), None), (1, "AAA", D(2017, 1, 4), 0.0),
            (1, "AAB", D(2017, 1, 6), 0.3), (2, "BBB", D(2017, 1, 3), None),
        ],
        "uid bigint, faa string, date date, pcpn double",
    )
    got = sorted(tuple(r) for r in weather.station_day_gaps(obs, "2017-01-01", "2017-01-06").collect())
    start = D(2017, 1, 1)
    want = []
    for uid, faa in ((1, "AAB"), (2, "BBB")):
        valued = {r[2] for r in obs.collect() if r[0] == uid and r[3] is not None}
        run = []
        for i in range(6):
            day = start + dt.timedelta(days=i)
            if day not in valued:
                run.append(day)
            if run and (day in valued or i == 5):
                want.append((uid, faa, run[0], run[-1], len(run)))
                run = []
    assert got == sorted(want)
