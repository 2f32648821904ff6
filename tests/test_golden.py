"""The worked example: ten flights and five stations with known results."""

from __future__ import annotations

import datetime as dt

import pytest

from routeweather.operators import cleaning, star, weather
from tests.fixtures import GOLDEN_BODY, GOLDEN_END, GOLDEN_START, flights_frame, responses_frame

D = dt.date


@pytest.fixture(scope="module")
def golden(spark):
    raw = flights_frame(spark)
    clean = cleaning.clean_flights(raw, GOLDEN_START, GOLDEN_END)
    responses = responses_frame(spark, [GOLDEN_BODY])
    return raw, clean, responses


def test_clean_and_dimensions(golden):
    _, clean, _ = golden
    assert clean.count() == 7
    assert star.flights_dimension(clean).count() == 7
    assert sorted(r.faa for r in star.airport_codes(clean).collect()) == ["AAA", "BBB", "CCC"]
    dates = {r.fl_date: (r.week_of_year, r.day_of_week) for r in star.dates_dimension(clean).collect()}
    assert dates == {D(2016, 12, 31): (52, 5), D(2017, 1, 1): (52, 6), D(2017, 1, 2): (1, 0)}


def test_observations_and_airports(golden):
    _, _, responses = golden
    obs = weather.station_observations(responses)
    assert obs.count() == 10
    assert star.airports_dimension(obs).count() == 4
    loose = weather.station_observations(responses, exact=False)
    assert loose.count() == 13
    assert star.airports_dimension(loose).count() == 5
    delta = obs.where("uid = 5").collect()
    assert len(delta) == 1 and delta[0].date == D(2016, 12, 31) and delta[0].pcpn is None
    assert delta[0].long is None and delta[0].lat is None


def test_airport_day_precip(golden):
    _, _, responses = golden
    precip = weather.airport_day_precip(weather.station_observations(responses))
    got = {(r.faa, r.date): r.cumulative_pcpn for r in precip.collect()}
    assert got == {
        ("AAA", D(2016, 12, 31)): 0.15,
        ("AAA", D(2017, 1, 1)): 0.25,
        ("AAA", D(2017, 1, 2)): None,
        ("BBB", D(2016, 12, 31)): 0.0,
        ("BBB", D(2017, 1, 1)): 1.5,
        ("BBB", D(2017, 1, 2)): 0.2,
        ("DDD", D(2016, 12, 31)): None,
    }


def _fact(golden, key):
    _, clean, responses = golden
    precip = weather.airport_day_precip(weather.station_observations(responses))
    fact = star.route_weather_fact(star.route_day_metrics(clean), precip, arrival_key=key)
    return sorted((tuple(r) for r in fact.collect()), key=lambda r: (r[0], r[1], r[2]))


def test_fact_on_destination(golden):
    assert _fact(golden, "dest") == [
        (D(2016, 12, 31), "BBB", "AAA", 0.0, None, 1, 0.0, 50.0, None, 0.0, 0.0, 0, 0, 0, 0.0, 0.15),
        (D(2017, 1, 1), "AAA", "BBB", 56.0, 10.0, 3, 400.0, 321.0, 0.8025, 1.0, 0.0, 1, 1, 1, 0.25, 1.5),
    ]


def test_fact_as_coded(golden):
    assert _fact(golden, "origin") == [
        (D(2016, 12, 31), "BBB", "AAA", 0.0, None, 1, 0.0, 50.0, None, 0.0, 0.0, 0, 0, 0, 0.0, 0.0),
        (D(2017, 1, 1), "AAA", "BBB", 56.0, 10.0, 3, 400.0, 321.0, 0.8025, 1.0, 0.0, 1, 1, 1, 0.25, 0.25),
        (D(2017, 1, 2), "AAA", "CCC", None, None, 1, 100.0, None, None, 0.0, 1.0, 0, 0, 0, None, None),
    ]


def test_fact_key_is_unique(golden):
    rows = _fact(golden, "dest")
    assert len({r[:3] for r in rows}) == len(rows)


def test_cleaning_is_idempotent(golden):
    _, clean, _ = golden
    again = cleaning.clean_flights(clean, GOLDEN_START, GOLDEN_END)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)


def test_result_does_not_depend_on_partitioning(golden):
    raw, clean, responses = golden
    shuffled = cleaning.clean_flights(raw.repartition(5), GOLDEN_START, GOLDEN_END)
    a = star.route_day_metrics(clean).collect()
    b = star.route_day_metrics(shuffled).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
