"""Approximate aggregates against exact answers on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from routeweather.operators import approx
from routeweather.plans.analysis import stored_delay_quantiles
from routeweather.plans.study import Study


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return Study(spark, sf001).clean


def test_distinct_flights_within_five_percent(clean):
    est = approx.approx_airport_distinct_flights(clean)
    exact = (
        clean.where(F.col("op_carrier_fl_num").isNotNull())
        .groupBy("origin", F.year("fl_date").alias("year"), F.month("fl_date").alias("month"))
        .agg(F.countDistinct("op_carrier", "op_carrier_fl_num").alias("exact"))
    )
    rows = est.join(exact, ["origin", "year", "month"], "full_outer").collect()
    assert rows and all(r.exact is not None and r.est_flights is not None for r in rows)
    assert all(abs(r.est_flights - r.exact) <= 0.05 * r.exact for r in rows)


def test_quantiles_within_rank_tolerance(clean):
    got = {(r.origin, r.dest): r for r in approx.approx_route_delay_quantiles(clean).collect()}
    values = {}
    for r in clean.where("arr_delay IS NOT NULL").select("origin", "dest", "arr_delay").collect():
        values.setdefault((r.origin, r.dest), []).append(r.arr_delay)
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key].n == n
        for q, est in ((0.5, got[key].p50), (0.9, got[key].p90)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_routes(clean):
    got = {(r.origin, r.dest): r.est_share for r in approx.approx_heavy_routes(clean).collect()}
    n = clean.count()
    exact = {(r.origin, r.dest): r["count"] / n for r in clean.groupBy("origin", "dest").count().collect()}
    for route, share in exact.items():
        if share >= 0.010:
            assert route in got and abs(got[route] - share) <= 0.001
        if share < 0.009:
            assert route not in got


def test_stored_summaries_answer_any_period(spark, sf0001):
    periods = [("2016-07-04", "2017-01-15"), ("2017-02-01", "2017-02-02")]
    got = stored_delay_quantiles(spark, sf0001, periods).collect()
    clean = Study(spark, sf0001).clean.where("arr_delay IS NOT NULL").collect()
    want = {}
    for start, end in periods:
        for r in clean:
            if start <= r.fl_date.isoformat() <= end:
                want.setdefault((start, end, r.origin, r.dest), []).append(r.arr_delay)
    assert len(got) == len(want)
    for r in got:
        delays = sorted(want[r.sdate.isoformat(), r.edate.isoformat(), r.origin, r.dest])
        assert r.n == len(delays)
        # So few values are kept as they are, so the ranks are exact.
        assert [r.p50, r.p90] == [delays[math.ceil(q * r.n) - 1] for q in (0.5, 0.9)]


def test_merged_summaries_stay_within_their_error(spark):
    # Made-up delays: far more on one route than a summary keeps, most of them equal.
    rows = spark.range(300_000).selectExpr(
        "date_add(date'2017-01-01', int(id % 30)) AS fl_date", "'AAA' AS origin", "'BBB' AS dest",
        "IF(id % 3 = 0, 0.0D, double(id * 7919 % 300000)) AS arr_delay",
    )
    found = approx.period_delay_quantiles(approx.route_day_delay_summaries(rows), "2017-01-01", "2017-01-30").first()
    assert found.n == 300_000
    for value, q in ((found.p50, 0.5), (found.p90, 0.9)):
        below, upto = rows.where(f"arr_delay < {value}").count(), rows.where(f"arr_delay <= {value}").count()
        assert below < upto and below - 3000 < q * found.n < upto + 3000
