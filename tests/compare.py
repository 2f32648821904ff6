"""Comparison of Spark results with DuckDB or pandas results as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("flight_records", "weather_stations", "weather_responses")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        v = float(v)
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts == ts.normalize():
            return ts.date().isoformat()
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        v = v.tolist()
    elif hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, (list, tuple)):
        return "|".join(str(_norm(x, digits)) for x in v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str], digits: int = 9) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (x is pd.NA or x is pd.NaT) else x, digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, digits: int = 9) -> list[tuple]:
    cols = df.columns
    data = [tuple(r) for r in df.collect()]
    pdf = pd.DataFrame(data, columns=cols)
    return rows_of(pdf, cols, digits)


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 9) -> None:
    cols = spark_df.columns
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"expected result lacks columns {missing}"
    got = spark_rows(spark_df, digits)
    want = rows_of(expected, cols, digits)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
