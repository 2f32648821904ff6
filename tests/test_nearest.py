"""Nearest stations and re-fetch windows against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from routeweather.operators import nearest
from routeweather.sources.requests import refetch_requests

D = dt.date


def km(a, b):
    (lat_a, long_a), (lat_b, long_b) = ([math.radians(x) for x in p] for p in (a, b))
    half = math.sin((lat_a - lat_b) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((long_a - long_b) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(half, 1)))


def test_nearest_of_day_equals_brute_force(spark):
    # Made-up places: a dense region, far islands, both sides of the date line, poles, and twins.
    random.seed(4)
    places = [(random.uniform(30, 45), random.uniform(-100, -80)) for _ in range(60)]
    places += [(random.uniform(-90, 90), random.uniform(-180, 180)) for _ in range(40)]
    places += [(0.0, 179.9), (0.0, -179.9), (89.9, 0.0), (89.9, 180.0), (-90.0, 5.0), places[0], places[0]]
    days = [D(2017, 1, 1), D(2017, 1, 2), D(2017, 1, 3), D(2017, 1, 4)]
    rows = [(i, day, long, lat) for i, (lat, long) in enumerate(places) for day in days]
    rows += [(900, days[0], None, 1.0), (901, days[0], 1.0, None)]
    # Few stations on the second day, one on the third, none on the fourth.
    share = {days[0]: 0.7, days[1]: 0.05, days[2]: 0, days[3]: 0}
    stations = [r for r in rows if random.random() < share[r[1]] or (r[0], r[1]) == (7, days[2])]
    schema = "uid long, date date, long double, lat double"
    got = nearest.nearest_of_day(spark.createDataFrame(rows, schema), spark.createDataFrame(stations, schema)).collect()
    want = {}
    for uid, day, long, lat in rows:
        others = [(km((lat, long), (s[3], s[2])), s[0]) for s in stations if None not in (long, lat, *s[2:]) and s[1] == day and s[0] != uid]
        if others:
            want[uid, day] = min(others)
    found = {(r.uid, r.date): (r.distance_km, r.donor) for r in got}
    assert len(got) == len(found) and found.keys() == want.keys()
    for key, (distance, donor) in want.items():
        assert found[key][0] == pytest.approx(distance, abs=1e-4)
        assert found[key][1] == donor or abs(km(places[found[key][1]], places[key[0]]) - distance) < 1e-9


def fewest(days):
    """The smallest number of seven-day windows that cover `days`, by trying every start of each window."""
    if not days:
        return 0
    first = min(days)
    return 1 + min(fewest({d for d in days if not start <= d < start + 7}) for start in range(first - 6, first + 1))


def test_refetch_windows_are_the_fewest(spark):
    random.seed(8)
    # Made-up gaps, some of them reported by two stations.
    gaps = {f"A{i:02}": {random.randrange(30) for _ in range(random.randrange(1, 14))} for i in range(25)}
    rows = [(code, D(2017, 1, 1) + dt.timedelta(days=d)) for code, days in gaps.items() for d in days]
    missing = spark.createDataFrame([*rows, *rows[:9], (None, D(2017, 1, 1))], "faa string, date date")
    plan = refetch_requests(missing, "http://weather.invalid/x").collect()
    for code, days in gaps.items():
        own = sorted((r.sdate, r.edate, r.missing_days) for r in plan if r.faa == code)
        assert len(own) == fewest(days)
        covered = [
            [d for d in sorted(days) if start <= D(2017, 1, 1) + dt.timedelta(days=d) <= end] for start, end, _ in own
        ]
        assert sum(covered, []) == sorted(days)
        assert [len(c) for c in covered] == [n for *_, n in own]
        assert all((end - start).days < 7 for start, end, _ in own)
    assert {r.faa for r in plan} == set(gaps)
    first = min(plan, key=lambda r: (r.faa, r.sdate))
    assert first.url == (
        f"http://weather.invalid/x?sdate={first.sdate}&edate={first.edate}&elems=pcpn&sids=A00&output=json&meta=name,state,ll,uid,elev,sids"
    )
