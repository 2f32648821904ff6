"""Request planning and fetching on the executors."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from routeweather.operators import weather
from routeweather.sources.fetch import fetch_responses, fetch_unanswered, http_fetcher, land_responses, paced
from routeweather.sources.requests import station_requests

D = dt.date
BASE = "http://weather.invalid/MultiStnData"


def _codes(spark, codes):
    return spark.createDataFrame([(c,) for c in codes], "faa string")


def test_batches_and_windows(spark):
    codes = [f"A{i:02d}" for i in range(10)] + ["A03", "a01", "B1 "]
    req = station_requests(_codes(spark, codes), "2017-01-01", "2017-01-16", BASE)
    rows = sorted(req.collect(), key=lambda r: (r.batch, r.sdate))
    assert {r.batch for r in rows} == {0, 1}
    assert rows[0].sids == "A00,A01,A02,A03,A04,A05,A06,A07"
    assert [r for r in rows if r.batch == 1][0].sids == "A08,A09,B1 ,a01"
    windows = [(r.sdate, r.edate) for r in rows if r.batch == 0]
    assert windows == [(D(2017, 1, 1), D(2017, 1, 7)), (D(2017, 1, 8), D(2017, 1, 14)), (D(2017, 1, 15), D(2017, 1, 16))]
    assert rows[0].url == (
        BASE + "?sdate=2017-01-01&edate=2017-01-07&elems=pcpn&sids=A00,A01,A02,A03,A04,A05,A06,A07"
        "&output=json&meta=name,state,ll,uid,elev,sids"
    )


def test_no_codes_no_requests(spark):
    assert station_requests(_codes(spark, []), "2017-01-01", "2017-01-16", BASE).count() == 0


def test_fetch_with_injected_fetcher_and_land(spark, scratch):
    req = station_requests(_codes(spark, ["AAA", "BBB"]), "2017-01-01", "2017-01-03", BASE)

    def fake_service(url):
        # A made-up answer of the precipitation service.
        return 200, '{"data": [{"meta": {"uid": 1, "sids": ["AAA 3"]}, "data": [["0.1"], ["0.2"], ["0.3"]]}]}'

    landed = land_responses(spark, fetch_responses(req, fake_service, partitions=2), os.path.join(scratch, "landed"))
    assert landed.count() == 1
    obs = weather.station_observations(landed).collect()
    assert sorted((r.date, r.pcpn) for r in obs) == [(D(2017, 1, 1), 0.1), (D(2017, 1, 2), 0.2), (D(2017, 1, 3), 0.3)]


def test_http_fetcher_reads_file_urls_and_reports_failures(scratch):
    path = os.path.join(scratch, "body.json")
    with open(path, "w") as f:
        f.write('{"data": []}')
    fetch = http_fetcher(timeout=5, retries=2, backoff=0.0)
    assert fetch(f"file://{path}") == (200, '{"data": []}')
    assert fetch(f"file://{path}.missing") == (None, None)


def test_a_restarted_fetch_asks_only_for_what_has_no_answer(spark, scratch):
    requests = station_requests(_codes(spark, ["AAA"]), "2017-01-01", "2017-01-28", BASE)
    asked, path = os.path.join(scratch, "asked"), os.path.join(scratch, "landed_in_portions")

    def service(broken: str, busy: str):
        def fetch(url):
            # Made-up answers: one week breaks the job, for another the service is overloaded.
            day = url.split("sdate=")[1][:10]
            if day == broken:
                raise RuntimeError("lost")
            with open(asked, "a") as log:
                log.write(day + "\n")
            return (503, None) if day == busy else (200, '{"data": []}')

        return fetch

    def answered():
        return {str(r.sdate) for r in spark.read.parquet(path).where("http_status = 200").collect()}

    weeks = {"2017-01-01", "2017-01-08", "2017-01-15", "2017-01-22"}
    fetch_unanswered(requests.where("sdate = '2017-01-01'"), path, service("", ""), partitions=1, portion=1)
    with pytest.raises(Exception, match="lost"):
        fetch_unanswered(requests, path, service("2017-01-15", ""), partitions=1, portion=1)
    before = answered()
    assert "2017-01-01" in before and "2017-01-15" not in before
    os.remove(asked)
    landed = fetch_unanswered(requests, path, service("", "2017-01-15"), partitions=2)
    assert set(open(asked).read().split()) == weeks - before
    assert answered() == weeks - {"2017-01-15"}
    os.remove(asked)
    landed = fetch_unanswered(requests, path, service("", ""), partitions=2)
    assert open(asked).read().split() == ["2017-01-15"]
    assert answered() == weeks and landed.count() == 5


def test_calls_keep_their_rate(spark):
    started = []
    fetch = paced(lambda url: started.append(time.monotonic()), 0.05, delay=0.02)
    begin = time.monotonic()
    for _ in range(3):
        fetch("")
    assert started[0] - begin >= 0.02
    assert all(b - a >= 0.05 for a, b in zip(started, started[1:]))
    requests = station_requests(_codes(spark, ["AAA"]), "2017-01-01", "2017-02-11", BASE)
    fetched = fetch_responses(requests, lambda url: (200, "{}"), partitions=2, calls_per_second=20).collect()
    times = sorted(r.fetched_at for r in fetched)
    assert len(times) == 6 and (times[-1] - times[0]).total_seconds() >= 0.2
    with pytest.raises(ValueError):
        fetch_responses(requests, calls_per_second=5)
