"""Publishing all tables at once, with loads that fail at every table."""

from __future__ import annotations

import tempfile

import pytest

from routeweather import schemas
from routeweather.operators import star, weather
from routeweather.plans.storage import fresh_namespace, stage_tables
from routeweather.sinks import releases, warehouse
from tests.fixtures import GOLDEN_BODY, flights_frame, responses_frame


def staged(spark, clean):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    observed = weather.station_observations(responses_frame(spark, [GOLDEN_BODY]))
    tables = {
        "flights": star.flights_dimension(clean), "dates": star.dates_dimension(clean), "airports": star.airports_dimension(observed),
        "final_dataset": star.route_weather_fact(star.route_day_metrics(clean), weather.airport_day_precip(observed)),
    }
    stage_tables(spark, tables, root)
    return root


def seen(spark, namespace):
    return {t: sorted(map(tuple, spark.table(f"{namespace}.{t}").collect()), key=repr) for t in schemas.LOAD_ORDER}


def test_readers_see_whole_releases_only(spark):
    namespace, root = fresh_namespace(), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse.create_namespace(spark, namespace, f"{root}/w")
    clean = flights_frame(spark).dropna(subset=["origin"]).distinct()
    old, new = staged(spark, clean.where("fl_date < '2017-01-02'")), staged(spark, clean)
    first = releases.publish_release(spark, old, namespace)
    before = seen(spark, namespace)
    assert all(before.values())

    for broken in schemas.LOAD_ORDER:

        def load(spark, staging_root, own, table):
            warehouse.load_staged(spark, staging_root, own, table)
            assert seen(spark, namespace) == before
            if table == broken:
                raise ConnectionError("lost")

        with pytest.raises(ConnectionError):
            releases.publish_release(spark, new, namespace, load=load)
        assert seen(spark, namespace) == before
    # Nothing of the failed ones is left.
    kept = [d.name for d in spark.catalog.listDatabases() if d.name.startswith(f"{namespace}_release_")]
    assert kept == [f"{namespace}_release_{first}"]

    second = releases.publish_release(spark, new, namespace)
    after = seen(spark, namespace)
    assert len(after["dates"]) > len(before["dates"]) and len(after["flights"]) > len(before["flights"])
    with pytest.raises(ValueError):
        releases.drop_release(spark, namespace, second)
    releases.drop_release(spark, namespace, first)
    assert seen(spark, namespace) == after
    # A table that was not staged is empty in the release.
    releases.publish_release(spark, new, namespace, ("flights", "dates"))
    assert [bool(rows) for rows in seen(spark, namespace).values()] == [True, True, False, False]
