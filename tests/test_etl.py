"""The whole run on a few made-up CSV files, stopped midway and started again."""

from __future__ import annotations

import os
import tempfile

import pytest

from routeweather.plans import etl
from routeweather.plans.storage import fresh_namespace
from routeweather.sinks import warehouse
from tests.fixtures import GOLDEN_BODY, GOLDEN_END, GOLDEN_START, flights_frame

WINDOWS = ("2016-12-31", "2017-01-20")


def answered(url):
    # The service knows only the week in which the golden body starts.
    return (200, GOLDEN_BODY) if "sdate=2016-12-31" in url else (503, "<html>made-up error page</html>")


def not_again(url):
    raise AssertionError("the service was called again")


@pytest.fixture
def landed(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    flights = flights_frame(spark)
    flights.coalesce(1).write.option("header", True).csv(f"{folder}/a")
    # An exact repeat in another file, with its columns in another order.
    flights.limit(3).select(*reversed(flights.columns)).coalesce(1).write.option("header", True).csv(f"{folder}/b")
    return folder


def new_warehouse(spark):
    namespace, root = fresh_namespace(), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse.create_namespace(spark, namespace, f"{root}/warehouse")
    return namespace, f"{root}/run"


def rows(spark, namespace):
    return {t: sorted(map(tuple, spark.table(f"{namespace}.{t}").collect()), key=repr) for t in ("flights", "dates", "airports", "final_dataset")}


def test_a_stopped_run_goes_on_where_it_stopped(spark, landed, monkeypatch):
    whole, root = new_warehouse(spark)
    etl.run_etl(spark, landed, root, whole, GOLDEN_START, GOLDEN_END, fetcher=answered, windows=WINDOWS)
    want = rows(spark, whole)
    assert [(r[0].isoformat(), *r[1:3], round(r[-2], 2), round(r[-1], 2)) for r in want["final_dataset"]] == [
        ("2016-12-31", "BBB", "AAA", 0.0, 0.15), ("2017-01-01", "AAA", "BBB", 0.25, 1.5)
    ]

    stopped, root = new_warehouse(spark)
    load = warehouse.load_staged

    def fails_at(table, after):
        def broken(spark, staged, namespace, name, mode="append"):
            if name == table and after:
                load(spark, staged, namespace, name, mode)
            if name == table:
                raise ConnectionError("lost")
            load(spark, staged, namespace, name, mode)

        return broken

    # Once before a table is loaded, once after that but before it is noted.
    for table, after in (("dates", False), ("airports", True)):
        monkeypatch.setattr(warehouse, "load_staged", fails_at(table, after))
        with pytest.raises(ConnectionError):
            fetcher = answered if table == "dates" else not_again
            etl.run_etl(spark, landed, root, stopped, GOLDEN_START, GOLDEN_END, fetcher=fetcher, windows=WINDOWS)
    monkeypatch.setattr(warehouse, "load_staged", load)
    assert spark.table(f"{stopped}.final_dataset").count() == 0
    # The landed files are not needed any more either.
    for _ in range(2):
        etl.run_etl(spark, f"{landed}/gone", root, stopped, GOLDEN_START, GOLDEN_END, fetcher=not_again, windows=WINDOWS)
    assert rows(spark, stopped) == want


def test_unusable_replies_are_set_aside_and_bad_tables_not_loaded(spark, landed, monkeypatch):
    namespace, root = new_warehouse(spark)
    etl.run_etl(spark, landed, root, namespace, GOLDEN_START, "2017-01-10", fetcher=answered, windows=WINDOWS)
    quarantine = next(name for name in os.listdir(root) if name.startswith("quarantine-"))
    assert {(r.status, r.http_status) for r in spark.read.parquet(f"{root}/{quarantine}").collect()} == {("invalid", 503)}

    namespace, root = new_warehouse(spark)
    monkeypatch.setattr(etl.schemas, "CODE_LENGTHS", {**etl.schemas.CODE_LENGTHS, "final_dataset": {"origin": 2}})
    with pytest.raises(ValueError, match="final_dataset"):
        etl.run_etl(spark, landed, root, namespace, GOLDEN_START, GOLDEN_END, fetcher=answered, windows=WINDOWS)
    assert not any(rows(spark, namespace).values())
