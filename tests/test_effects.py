"""Controlled effects against a dense least-squares solution."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from routeweather.operators.effects import controlled_effects
from routeweather.plans.analysis import controlled_precip_effect
from routeweather.plans.study import Study

SCHEMA = "day int, carrier string, origin string, y double, rain double, wind double"
FACTORS = ["day", "carrier", "origin"]


def flights(n=400, seed=5):
    """Made-up rows whose groups differ a lot in size and level."""
    rng = np.random.default_rng(seed)
    day, carrier, origin = rng.integers(0, 12, n), rng.integers(0, 4, n), rng.integers(0, 30, n) ** 2 // 30
    rain, wind = rng.exponential(1 + day % 3, n), rng.normal(origin, 2)
    y = 3.5 * rain - 1.25 * wind + 40 * day + 7 * carrier - origin**2 + rng.normal(0, 5, n)
    return [
        (int(d), f"X{c}" if c else None, f"A{o}", float(a), float(r), float(w))
        for d, c, o, a, r, w in zip(day, carrier, origin, y, rain, wind)
    ]


def dense(rows, causes=(4, 5)):
    columns = [[r[i] for r in rows] for i in causes]
    for factor in range(3):
        columns += [[float(r[factor] == value) for r in rows] for value in {r[factor] for r in rows}]
    return np.linalg.lstsq(np.array(columns).T, np.array([r[3] for r in rows]), rcond=None)[0][: len(causes)]


def effects(spark, rows, causes=("rain", "wind")):
    found = controlled_effects(spark.createDataFrame(rows, SCHEMA), "y", causes, FACTORS).collect()
    assert [r.term for r in found] == list(causes)
    return [r.effect for r in found], found[0].n


def test_equals_dense_solution(spark):
    rows = flights()
    got, n = effects(spark, [*rows, (1, "X1", "A1", None, 1.0, 1.0), (1, "X1", "A1", 1.0, None, 1.0)])
    assert n == len(rows)
    assert got == pytest.approx(dense(rows), rel=1e-9)


def test_constants_of_a_group_change_nothing(spark):
    rows = flights()
    shifted = [(*r[:3], r[3] + 1e4 * (r[1] == "X2") - 500 * (r[2] == "A3"), *r[4:]) for r in rows]
    assert effects(spark, shifted)[0] == pytest.approx(effects(spark, rows)[0], rel=1e-7)


def test_effects_that_rows_do_not_determine_are_null(spark):
    rows = flights()
    # Rain that depends on the day alone leaves only the wind; twice the rain as wind leaves neither.
    by_day = [(*r[:4], float(r[0] ** 2), r[5]) for r in rows]
    got = effects(spark, by_day)[0]
    assert got[0] is None and got[1] == pytest.approx(dense(by_day, (5,))[0], rel=1e-9)
    assert effects(spark, [(*r[:5], 2 * r[4] + r[0]) for r in rows])[0] == [None, None]
    assert effects(spark, rows[:1]) == ([None, None], 1)
    assert effects(spark, []) == ([None, None], 0)


def test_precipitation_effect_equals_dense_solution(spark, sf0001):
    study = Study(spark, sf0001)
    precip = study.precip.where(F.col("cumulative_pcpn").isNotNull()).collect()
    rain = {(r.date, r.faa): r.cumulative_pcpn for r in precip}
    rows = [
        r for r in study.clean.where("arr_delay IS NOT NULL").collect()
        if (r.fl_date, r.origin) in rain and (r.fl_date, r.dest) in rain
    ]
    columns = [[rain[r.fl_date, r.origin] for r in rows], [rain[r.fl_date, r.dest] for r in rows]]
    for factor in ("fl_date", "op_carrier", "origin", "dest"):
        columns += [[float(r[factor] == value) for r in rows] for value in {r[factor] for r in rows}]
    want = np.linalg.lstsq(np.array(columns).T, np.array([r.arr_delay for r in rows]), rcond=None)[0][:2]
    found = controlled_precip_effect(spark, sf0001).collect()
    assert [(r.term, r.n) for r in found] == [("pcpn_dep", len(rows)), ("pcpn_arr", len(rows))]
    assert [r.effect for r in found] == pytest.approx(want, rel=1e-7)
