"""Audit, storage and publishing jobs against counts and rows that DuckDB finds in the landed tables."""

from __future__ import annotations

import re

import pytest

from routeweather import schemas
from routeweather.plans import storage
from routeweather.plans.sql import reference_sql
from tests.compare import duckdb_result

REFERENCES = {
    "flights": "flights_dimension", "dates": "dates_dimension",
    "airports": "airports_dimension", "final_dataset": "route_weather_fact",
}


@pytest.fixture(scope="module")
def counts(sf0001):
    return {table: len(duckdb_result(sf0001, reference_sql(name))) for table, name in REFERENCES.items()}


def test_staged_tables_pass_their_checks(spark, sf0001):
    checks = storage.validate_staged_tables(spark, sf0001).collect()
    assert {(r.table, r.check) for r in checks} == {
        *((t, c) for t in ("flights", "final_dataset") for c in ("key_unique", "length", "not_empty")),
        ("dates", "key_unique"), ("dates", "not_empty"), ("airports", "length"), ("airports", "not_empty"),
    }
    assert all(r.ok and r.violations == 0 for r in checks)
