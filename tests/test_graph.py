"""Graph jobs against brute-force computations on small invented networks."""

from __future__ import annotations

import numpy as np

from routeweather.operators import graph

# Made-up routes: two components and an airport with no departures.
ROUTES = [("AAA", "BBB")] * 3 + [("BBB", "CCC"), ("CCC", "AAA"), ("CCC", "DDD"), ("EEE", "FFF"), ("FFF", "EEE"), ("AAA", "GGG")]


def _clean(spark):
    return spark.createDataFrame(ROUTES, "origin string, dest string")


def test_components(spark):
    got = {r.faa: (r.component, r.size) for r in graph.connected_components(_clean(spark)).collect()}
    first = {"AAA", "BBB", "CCC", "DDD", "GGG"}
    want = {c: ("AAA", 5) for c in first} | {c: ("EEE", 2) for c in ("EEE", "FFF")}
    assert got == want


def _pagerank(routes, d=0.85):
    nodes = sorted({x for r in routes for x in r})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v in routes:
        w[idx[u], idx[v]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                spread += r[u] * w[u] / out[u]
            else:
                spread += r[u] / n
        r = (1 - d) / n + d * spread
    return dict(zip(nodes, r))


def test_hub_rank(spark):
    rows = graph.hub_rank(_clean(spark)).collect()
    want = _pagerank(ROUTES)
    assert abs(sum(r["rank"] for r in rows) - 1.0) < 1e-9
    for r in rows:
        assert abs(r["rank"] - want[r.faa]) < 1e-9
    degrees = {r.faa: (r.out_flights, r.in_flights) for r in rows}
    assert degrees["AAA"] == (4, 1) and degrees["DDD"] == (0, 1)
